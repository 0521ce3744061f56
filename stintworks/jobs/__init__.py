"""Job entry points. Each takes a session and the source export directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
