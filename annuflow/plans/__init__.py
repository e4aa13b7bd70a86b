"""End-to-end jobs over the raw tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``. Jobs whose
purpose includes writing tables write them into a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""
