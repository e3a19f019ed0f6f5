"""Item-to-item similarity on Spark.

From (user, item, rating) rows, find every pair of items rated by the same
users and score the pair by Pearson correlation, regularized correlation,
cosine and Jaccard similarity; then rank neighbours and recommend.

Layout:

* ``sources``    reading tables and tab-separated text, writing results
* ``functions``  column expressions (similarity measures, text patterns)
* ``operators``  DataFrame -> DataFrame steps (pairing, scoring, ranking ...)
* ``plans``      end-to-end jobs over the ratings, posts and book-line tables
* ``streaming``  Structured Streaming jobs over the post feed
"""

__version__ = "0.1.0"
