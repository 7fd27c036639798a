"""Predefined jobs over a folder of tables. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

- ``monitoring``: streaming jobs, run against stored traffic.
- ``lines``: decoding, parsing, rendering, publishing and archiving log lines.
- ``alerting``: alerts from stored requests and alert files, and alert tuning.
- ``traffic``: error frequency, rollups, timelines, sketches and samples.
- ``pages``: page failure detection and root cause analysis.
- ``clients``: sessionization, abuse detection and client models.
- ``delivery``: health checks for the log pipeline.

Jobs that write files use a new folder under ``spark.checkpoint.dir``. Jobs that can be expressed in plain SQL
have a reference query in an adjacent file of the same name, which the tests run in DuckDB; see ``definitions``.
"""
