"""meteoflow: keyed weather readings on Spark.

The library turns landed weather-API responses into reading messages, moves them
through a topic, validates and stores them, and computes the dashboard datasets,
per-city statistics and feed-quality reports over the stored readings, in batch
or with Structured Streaming.

Layout:

* ``functions`` - column expressions (unit conversion, message decoding, time helpers).
* ``operators`` - DataFrame -> DataFrame transforms, grouped by subject.
* ``sources``   - readers and writers for tables, topics, JDBC and the weather API.
* ``plans``     - complete jobs of the form ``job(spark, data_dir) -> DataFrame``.
* ``streaming`` - continuous versions of the ingest and summary jobs.
"""

__version__ = "0.1.0"
