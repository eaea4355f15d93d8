"""Predefined jobs and reports, each a function that takes ``(spark, data_dir)``.

``data_dir`` contains a snapshot of the logs and an existing archive as Parquet tables (see
``logsilt.sources.tables``). Plans that write output use a new folder under
``spark.checkpoint.dir`` and return the results read back from it.
"""

# Snapshot timestamp: 2024-11-05 06:00:00 UTC.
SNAPSHOT_MS = 1_730_786_400_000
