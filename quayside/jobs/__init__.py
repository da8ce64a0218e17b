"""Ready-to-run jobs: each reads the raw tables from a folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet file per
raw table (``order_headers``, ``order_details``, ``sensor_messages``). Jobs that
write (warehouse loads, archives, database sinks) write under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back.
"""
