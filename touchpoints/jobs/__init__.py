"""Ready-made jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables as ``<name>.parquet``. Jobs that store
tables write them under a fresh folder in the shared checkpoint folder.
"""
