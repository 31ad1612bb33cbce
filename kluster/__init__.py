"""kluster: document clustering on Spark.

The library turns a corpus of text lines (one document per line) into hashed
word-count or TF-IDF vectors and groups them with Lloyd k-means, library
k-means or bisecting k-means.  It reports the total squared error (WSSE) and
each cluster's size, error and top terms, as DataFrames or as a JSON report.

It also carries the jobs around that core: ingesting a raw review delivery log,
merging review versions, preparing the one-review-per-line corpus, profiling,
streaming upkeep and approximate statistics.

Layout:

* ``functions``  column expressions (text cleaning, tokenizing, hashing)
* ``sources``    readers and writers (corpus files, review log, JSON report)
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs that take a folder of tables
* ``streaming``  Structured Streaming versions of the ingest and upkeep jobs
"""

__version__ = "0.1.0"
