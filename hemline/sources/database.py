"""Parallel JDBC reads of relational database tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DatabaseTable:
    """Connection and parallelism settings for a JDBC table.

    ``properties`` holds JDBC connection properties, such as ``user`` and ``password``. ``connections``
    limits the number of concurrent read or write tasks. ``split_column`` is an integer or date column used to
    range-partition reads. Tables without one can set ``split_conditions``, predicates in the database's SQL
    dialect: each defines a partition, and an extra partition holds the remaining rows. If neither is set,
    a single task reads the table, which is only suitable for small tables.
    """

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 8
    split_conditions: Sequence[str] = ()


def quoted(column: str) -> str:
    """Quote a column name as an ANSI SQL identifier, preserving its case."""
    return '"' + column.replace('"', '""') + '"'


def _jdbc_options(table: DatabaseTable) -> dict[str, str]:
    return {"preferTimestampNTZ": "true", "fetchsize": "10000", **table.properties}


def _read_jdbc(
    spark: SparkSession, table: DatabaseTable, relation: str, **options: object
) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .options(url=table.url, dbtable=relation, **_jdbc_options(table), **options)
        .load()
    )


def get_column_name_map(spark: SparkSession, table: DatabaseTable) -> dict[str, str]:
    """Map lowercase column names to their exact names in the database."""
    return {name.lower(): name for name in _read_jdbc(spark, table, table.name).columns}


def build_since_predicate(
    spark: SparkSession, table: DatabaseTable, column: str, since: date
) -> str | None:
    """Build a SQL predicate for ``column >= since``, or return None if there is no such date or timestamp column."""
    literals = {
        "date": f"{{d '{since}'}}",
        "timestamp_ntz": f"{{ts '{since} 00:00:00'}}",
    }
    for name, dtype in _read_jdbc(spark, table, table.name).dtypes:
        if name.lower() == column and dtype in literals:
            return f"t.{quoted(name)} >= {literals[dtype]}"
    return None


def _read_jdbc_partitioned(
    spark: SparkSession, table: DatabaseTable, relation: str
) -> DataFrame:
    if table.split_conditions:
        # Assign each row to its first matching condition so that overlaps and nulls cannot duplicate or drop rows.
        cases = " ".join(
            f"WHEN {condition} THEN {index}"
            for index, condition in enumerate(table.split_conditions, 1)
        )
        predicates = [
            f"CASE {cases} ELSE 0 END = {index}"
            for index in range(len(table.split_conditions) + 1)
        ]
        df = spark.read.jdbc(
            table.url, relation, predicates=predicates, properties=_jdbc_options(table)
        )
        return df.coalesce(table.connections)
    if table.split_column is None:
        return _read_jdbc(spark, table, relation)
    column = get_column_name_map(spark, table)[table.split_column.lower()]
    bounds_query = f"(SELECT MIN({quoted(column)}) AS low, MAX({quoted(column)}) AS high FROM {relation}) bounds"
    lower, upper = _read_jdbc(spark, table, bounds_query).first()
    options = {
        "partitionColumn": column,
        "lowerBound": lower,
        "upperBound": upper,
        "numPartitions": table.connections,
    }
    return _read_jdbc(spark, table, relation, **({} if lower is None else options))


def read_database_table(
    spark: SparkSession, table: DatabaseTable, predicate: str | None = None
) -> DataFrame:
    """Read each row of a table exactly once, including rows with a null partition column.

    Numeric and temporal filters are pushed down to the database. String filters are evaluated in Spark, because
    the database may ignore case or trailing spaces. ``predicate`` is a SQL filter that refers to the table
    as ``t``; partition bounds are computed from the matching rows only.
    """
    relation = (
        f"(SELECT * FROM (SELECT * FROM {table.name}) t WHERE {predicate}) chosen"
        if predicate
        else table.name
    )
    df = _read_jdbc_partitioned(spark, table, relation)
    # Spark only pushes down filters on plain column references, so a no-op concat prevents pushdown for strings.
    return df.withColumns(
        {
            name: F.concat(df[name], F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
