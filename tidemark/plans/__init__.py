"""The monitoring pipeline and its reports, composed from operators.

Each report is a function of ``(spark, data_dir)`` that runs with the default settings. The matching ``*_sql``
module provides a reference implementation in plain DuckDB SQL, which the tests compare results against.
"""
