"""The jobs.  Each ``*_job(spark, tables_dir)`` reads the tables it needs from a
folder of Parquet tables and returns its result as a DataFrame."""
