"""The jobs. Each public job is a function of (spark, data_root) returning a
DataFrame; the DataFrame-level building blocks beside them take and return
DataFrames so they compose and can be tested on hand-built rows.

Where a job's result can be stated in SQL, the module also holds that SQL
(for DuckDB over the same tables, registered as views under their names);
the tests compare the job with it.
"""
