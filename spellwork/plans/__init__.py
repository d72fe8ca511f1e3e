"""Predefined queries and jobs, grouped by topic, using the job centre's standard settings.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Most queries have an equivalent ``.sql`` file alongside them, which the tests use as a reference implementation.
"""
