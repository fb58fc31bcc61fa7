"""Standard electron studies. Each takes a SparkSession and the directory containing the input tables.

Studies that publish files write to a new directory under ``spark.checkpoint.dir``; call the job in ``cutsmith.plans``
to choose the output path. Each ``*_sql`` module provides equivalent DuckDB SQL queries for the tests.
"""
