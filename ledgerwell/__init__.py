"""ledgerwell: account-portfolio analytics and measurement-data cleaning on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators built from native
Spark column expressions, plus batch and streaming jobs that read raw tables,
run those operators and publish their results as new table versions.

Subpackages
-----------
functions  exact arithmetic, credit bands and strict date parsing
sources    declared schemas, readers and versioned table publishing
operators  the analytics and cleaning operators
plans      multi-step pipelines (production and demand cleaning, reports)
streaming  Structured Streaming versions of the cleaning jobs
jobs       runnable jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
