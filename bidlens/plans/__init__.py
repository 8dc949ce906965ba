"""Whole jobs.  Each ``job(spark, data_dir, ...)`` reads the input tables of
``data_dir``, runs its operators, performs its sink steps (report tables,
text exports, store upserts) and returns the result as a DataFrame."""
