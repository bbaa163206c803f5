"""Predefined jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
an ``out_dir``; rerunning one with the same directory resumes any unfinished work. If
``out_dir`` is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching job module and is
not designed to scale. The tests validate job output against these queries.
"""
