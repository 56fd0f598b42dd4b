"""Jobs and reports, with one package per source system.

In each package, ``queries`` provides entry points with the signature ``(spark, data_dir)``, and
``expected_sql`` defines the equivalent DuckDB SQL that the tests compare results against.
"""
