"""Jobs: each reads the stored tables under a data folder and runs one
operator chain. Every job has the signature ``job(spark, data_dir, ...)``
and returns a DataFrame; jobs that must persist results also write them.
"""
