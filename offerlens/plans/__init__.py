"""The jobs.  Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (see ``sources.tables``).
Jobs that also write tables take an output folder; without one they write
under a fresh folder in the shared folder of the session
(``spark.checkpoint.dir``).
"""
