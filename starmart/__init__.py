"""starmart: a Spark-native star-schema builder for incident records.

The library turns a flat table of crime incidents into a dimensional model
(seven dimensions and one fact), computes count reports over it, profiles
and validates the raw data, ingests raw delivery files, follows a case
status change log in batch and as a stream, and publishes the results as SQL
views, CSV or Parquet.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame and SQL API, so Catalyst plans it and it runs unchanged on a
laptop or a cluster.

Sub-packages:

* ``functions``  column expressions (dates, text labels)
* ``operators``  generic DataFrame operators (dimensions, joins, counts,
  ordering, profiling, data quality, status log)
* ``sources``    readers and writers (CSV, Parquet, delivery lines, views)
* ``plans``      the incident model's reports and end-to-end jobs
* ``streaming``  Structured Streaming jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
