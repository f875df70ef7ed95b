"""Business logic, organised by domain.

Each module contains pure DataFrame transformations, which write no tables, and queries: functions of
``(spark, data_dir)`` that apply those transformations to a directory of input tables. The ``sql``
modules provide equivalent DuckDB SQL, whose results the tests compare with the queries.
"""
