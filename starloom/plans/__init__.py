"""Batch jobs. Each takes a session and an input location and returns its result as a DataFrame.

Jobs that write output also take ``out_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path.
"""
