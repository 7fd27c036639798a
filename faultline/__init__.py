"""Access-log monitoring and analytics on Apache Spark.

The package is layered; each layer depends only on those listed above it:

- ``functions``: column expressions for log formats, UTC time, URLs and IP addresses.
- ``sources`` and ``sinks``: topics, sockets, text archives and date-partitioned tables.
- ``operators``: ``DataFrame -> DataFrame`` transformations.
- ``streaming``: Structured Streaming jobs with checkpoints and idempotent writes.
- ``plans``: predefined jobs over a folder of tables, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
