"""geotrends: place-based analytics over geotagged short messages on Apache Spark.

Statuses land as files, are stored as flat documents, and are ranked by the hashtags
and words posted near a point. Every operator is a DataFrame or Structured Streaming
transformation built from Spark's own expressions, so Catalyst plans and codegen apply.

Layout:

* ``functions`` -- Column -> Column helpers (ids, tokens, points, key-hash sampling).
* ``operators`` -- DataFrame -> DataFrame building blocks (documents, radius and place
  joins, tokens, rankings, refresh lookups, data checks).
* ``sources``   -- table and stream readers and writers (document store, field maps).
* ``plans``     -- whole batch jobs (reports, refresh, maintenance).
* ``streaming`` -- continuous jobs (ingest, live rankings and counts).
* ``jobs``      -- one callable per job taking ``(spark, root)``, where ``root`` is a
  folder holding the tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
