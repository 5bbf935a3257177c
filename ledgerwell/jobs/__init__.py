"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the raw tables in
``data_dir`` and returns its result as a DataFrame; jobs that publish tables
write them under the session's shared working folder."""
