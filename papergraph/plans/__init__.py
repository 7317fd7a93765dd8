"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults the pipeline uses.  Jobs that store results write under the shared
folder of the session (``spark.checkpoint.dir``) unless given ``out_dir``.
"""
