"""End-to-end job runs over a directory of archived Parquet tables.

Every public function takes ``(spark, sf_dir)``, replays the tables in ``sf_dir`` through a job, and
returns the job's output. Where the result can be expressed in plain SQL, an equivalent DuckDB query
is defined next to the function as ``<NAME>_SQL``, and the tests compare the two.
"""
