"""Runnable Spark jobs.

Each public function of a job module takes a session and a data directory, reads the tables it needs
and returns a DataFrame. Jobs that write tables take an `output_dir`; rerun a job with the same
directory to resume or continue it. By default they use a new directory under `spark.checkpoint.dir`.

A job module's companion NAME_sql.py defines the same results in plain DuckDB SQL. These reference queries
are written independently of the Spark plans, and the tests validate the jobs against them.
"""
