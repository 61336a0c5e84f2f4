"""The analytics jobs. Each module holds DataFrame-level functions and, for every job,
a ``*_job(spark, data_dir)`` entry that reads the stored tables and returns the result."""
