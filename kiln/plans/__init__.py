"""Jobs bound to tables: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per table. Module-level
``*_SQL`` constants state, in DuckDB SQL over the same tables, what a job returns
where SQL can say it; the tests compare the jobs with them.
"""
