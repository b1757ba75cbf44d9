"""speechlens: text analytics over dated, attributed speeches, written as Spark jobs.

The package is organised by layer:

* ``sources``    reading the speech export (Parquet or headed CSV), ingest and merge
* ``functions``  column expressions: years, tokens, trigrams, sentence splitting
* ``operators``  DataFrame-to-DataFrame building blocks: postings, vocabulary,
                 TF-IDF, top-k per group, similarity joins, sketches, YAKE, LDA,
                 the party classifier
* ``plans``      the analyses users run, each a function ``(spark, data_dir)``
                 returning a DataFrame over the tables in ``data_dir``
* ``streaming``  Structured Streaming versions of ingest and running counts
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
