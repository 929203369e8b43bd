"""Property-listing analytics on Apache Spark.

The package cleans scraped listings, enriches them with weather, coordinates,
crime news and nearby amenities, computes neighborhood statistics, rankings and
investment scores, trains a random-forest price model with Spark ML, values
tables of valuation requests and answers tables of advisor questions.

Layout:

* ``functions``  column expressions (text, dates, numbers, geometry, hashing)
* ``sources``    readers and writers (parquet tables, CSV, stage tables, feeds)
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      named jobs that read a folder of tables and compose operators
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
