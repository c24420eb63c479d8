"""Entry points: each job takes ``(spark, data_dir)``, reads the claims tables from
``data_dir`` (one ``<table>.parquet`` per table) and returns a lazy DataFrame."""
