"""The analyses, each a function ``(spark, data_dir) -> DataFrame`` over the tables in ``data_dir``.

* ``corpus``         counts, profiles, activity grid, word counts, curated-topic usage
* ``vectors``        dense index, postings, vocabulary, TF-IDF vectors, category codes, train/test split
* ``keywords``       slice-local TF-IDF keywords
* ``drift``          divergent years, drift across the 2009 pivot, drift terms, keyword evolution
* ``similarity``     profile similarity joins, LSH variants, near duplicates, party pairs, nearest members
* ``phrases``        trigrams and top phrases, exact and approximate
* ``text_prep``      cleaned text, sentences, sentence tokens
* ``estimates``      sketch-based distinct counts and quantiles
* ``topics``         LDA topics, mixes, quality, topic usage
* ``classify``       party prediction and accuracy
* ``yake_keywords``  YAKE keyphrases per speech and per slice, keyword evolution
* ``ingest``         batch ingest and the streaming jobs
"""
