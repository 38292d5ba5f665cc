"""End-to-end jobs over a folder of raw-line tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the
raw tables as ``<name>.parquet``, and returns the job's result as a DataFrame.
Jobs that write text outputs write them to a fresh folder under the shared
``spark.checkpoint.dir`` folder and return what they wrote, read back.
"""
