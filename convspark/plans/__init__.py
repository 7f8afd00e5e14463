"""Named jobs. Each takes ``(spark, data_dir)``, reads the folder's tables and
returns a DataFrame; parameters of the jobs are keyword arguments with the
defaults used in production."""
