"""Predefined reports and jobs over one data directory, each a function of ``(spark, data_dir)``.

Plans only wire inputs to operators and jobs. Plans that persist output take a ``work_dir``, where a
rerun resumes the previous run; by default they use a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
