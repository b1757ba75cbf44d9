"""DataFrame-to-DataFrame building blocks used by the analyses.

* ``relational``  top-k per group, global top-k, dense index, halves, two-level distinct counts
* ``weights``     postings, term statistics, vocabulary, smoothed IDF, document TF-IDF, cosine of pairs
* ``keywords``    slice-local TF-IDF keywords
* ``similarity``  prefix-filtered Jaccard join, Lipschitz-grid Euclidean join, MinHash and projection LSH,
                  blocked cosine
* ``sketches``    mergeable heavy hitters, HLL distinct counts, approximate quantiles
* ``yake``        YAKE keyphrase extraction
* ``topics``      TF-IDF featurizer over a fixed vocabulary and LDA helpers
* ``classify``    party random forest and text-only classifier
"""
