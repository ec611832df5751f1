"""End-to-end jobs.

Each job reads its inputs from paths it is given, runs the operators and
returns a DataFrame.  Functions named after a result take ``(spark,
tables_dir)``, where ``tables_dir`` holds one ``<table>.parquet`` per table.
"""
