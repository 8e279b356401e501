"""End-to-end jobs over a folder of project tables, one function per job.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame. Jobs that keep tables,
checkpoints or models write them below the session's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh folder per run.
"""
