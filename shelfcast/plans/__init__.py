"""End-to-end jobs that read input tables, write outputs and return a result.

Most take ``(spark, data_dir)``, where ``data_dir`` holds the Parquet input tables. Jobs that write
output also take ``out_dir``, which defaults to a new directory under the session's shared directory.
"""
