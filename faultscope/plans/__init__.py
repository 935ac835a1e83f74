"""Ready-to-run jobs over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_SQL`` constant next to each job is the equivalent DuckDB query,
and the tests check that both return the same result.
"""
