"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<table>.parquet`` file or directory per input table. Queries that write data take an
optional ``output_dir``, which defaults to a scratch directory that lasts for the lifetime of the Spark application.

Each module has a matching ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
