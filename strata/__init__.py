"""strata: layered analytics jobs (raw -> bronze -> silver -> gold) on Apache Spark.

Everything is a plain function over DataFrames or a Structured Streaming job:

* ``strata.sources``   -- reading file folders, landing datasets, creating and replacing tables
* ``strata.functions`` -- column expressions shared by many jobs (text clean-up, parsing, codecs)
* ``strata.operators`` -- reusable table operators (keys, change capture, metrics, documents, runs)
* ``strata.plans``     -- the named jobs over the estate's tables, each ``fn(spark, folder)``
* ``strata.streaming`` -- incremental versions of the jobs with checkpoints
"""

__version__ = "0.1.0"
