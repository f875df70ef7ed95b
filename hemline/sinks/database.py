"""JDBC sink that applies each load to a database table in one transaction.

Spark commits each partition independently, so executors write to a staging table, and the database then
moves the rows into the target in a single transaction. Only standard SQL is used.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.operators.checks import align_to_schema
from hemline.operators.merge import MergeFunction
from hemline.scratch import cached
from hemline.sinks.tables import EmptySnapshotError
from hemline.sources.database import (
    DatabaseTable,
    quoted,
    read_database_table,
    get_column_name_map,
)

STAGING_ATTEMPTS = 3


class DatabaseTarget:
    """An existing database table, written in batches of ``batch_size`` rows.

    The schema and keys are read from the database. Generated and auto-increment columns are never written.
    """

    def __init__(self, spark: SparkSession, table: DatabaseTable, batch_size: int):
        self.spark = spark
        self.table = table
        self.batch_size = batch_size

    def read(self) -> DataFrame:
        """Read the table into a DataFrame."""
        return read_database_table(self.spark, self.table)

    def append(self, df: DataFrame) -> int:
        """Insert ``df`` atomically and return the number of rows inserted."""
        with self._staged(self._aligned(df)) as (staging_table, row_count):
            self._transaction(self._insert_from(staging_table))
        return row_count

    def replace(self, df: DataFrame, allow_empty: bool = False) -> int:
        """Overwrite the table with ``df``, aligned to the target schema, and return the row count."""
        with self._staged(self._aligned(df)) as (staging_table, row_count):
            if row_count == 0 and not allow_empty:
                raise EmptySnapshotError(
                    "The load found no rows; the earlier snapshot stays"
                )
            self._transaction(
                f"DELETE FROM {self.table.name}", self._insert_from(staging_table)
            )
        return row_count

    def merge(
        self, changes_df: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
    ) -> int:
        """Merge ``changes_df`` into the table using ``merge_fn`` and return the table's new row count.

        The database selects the rows matching a changed key using its own collation, which may ignore case or
        trailing spaces. Spark then merges the changes into those rows by exact match. Modified rows are
        updated in place by primary or unique key, and new rows are inserted. A table without such a key
        cannot be referenced by a foreign key, so its matched rows are deleted and replaced by the merge result.
        """
        column_map = get_column_name_map(self.spark, self.table)
        keys_df = (
            changes_df.select(*keys)
            .dropna()
            .distinct()
            .toDF(*(column_map[key.lower()] for key in keys))
        )
        with self._indexed(keys_df, keys_df.columns) as match_sql:
            matched_df = read_database_table(
                self.spark, self.table, f"EXISTS (SELECT 1 {match_sql('t')})"
            )
            with cached(
                merge_fn(
                    matched_df.withColumn("_stored", F.struct("*")), changes_df, keys
                )
            ) as merged_df:
                if self._row_key:
                    self._update_and_insert(merged_df)
                else:
                    with self._staged(self._aligned(merged_df)) as (staging_table, _):
                        delete = f"DELETE FROM {self.table.name} WHERE EXISTS (SELECT 1 {match_sql(self.table.name)})"
                        self._transaction(delete, self._insert_from(staging_table))
        return self._count(self.table.name)

    def _update_and_insert(self, merged_df: DataFrame) -> None:
        stored_row = F.col("_stored")
        value_columns = [name for name in self._writable if name not in self._row_key]
        is_changed = F.struct(*value_columns) != F.struct(
            *(stored_row[name].alias(name) for name in value_columns)
        )
        updates_df = merged_df.filter(stored_row.isNotNull() & is_changed)
        updates_df = updates_df.select(
            *(stored_row[name].alias(name) for name in self._row_key), *value_columns
        )
        with (
            self._indexed(updates_df, self._row_key) as match_sql,
            self._staged(self._aligned(merged_df.filter(stored_row.isNull()))) as (
                inserts_table,
                _,
            ),
        ):
            from_sql = match_sql(self.table.name)
            assignments = ", ".join(
                f"{quoted(name)} = (SELECT s.{quoted(name)} {from_sql})"
                for name in value_columns
            )
            update = f"UPDATE {self.table.name} SET {assignments} WHERE EXISTS (SELECT 1 {from_sql})"
            self._transaction(
                *([update] if value_columns else []), self._insert_from(inserts_table)
            )

    @contextmanager
    def _indexed(
        self, df: DataFrame, keys: Sequence[str]
    ) -> Iterator[Callable[[str], str]]:
        """Stage ``df``, index it on ``keys`` and yield a builder for a correlated subquery's FROM/WHERE clauses."""
        with self._staged(df, self._comparable_types(df.select(*keys))) as (
            staging_table,
            _,
        ):
            self._transaction(
                f"CREATE INDEX {staging_table}_ix ON {staging_table} ({', '.join(map(quoted, keys))})"
            )

            def build_match_sql(outer_table: str) -> str:
                join_condition = " AND ".join(
                    f"s.{key} = {outer_table}.{key}" for key in map(quoted, keys)
                )
                return f"FROM {staging_table} s WHERE {join_condition}"

            yield build_match_sql

    @cached_property
    def _writable(self) -> list[str]:
        """The columns that are neither generated nor auto-increment."""
        columns = self._described(
            "getColumns", ["COLUMN_NAME", "IS_GENERATEDCOLUMN", "IS_AUTOINCREMENT"], "%"
        )
        generated_columns = {name for name, *flags in columns if "YES" in flags}
        return [
            name
            for name in get_column_name_map(self.spark, self.table).values()
            if name not in generated_columns
        ]

    @cached_property
    def _row_key(self) -> list[str]:
        """The primary key columns, falling back to the first unique index. Empty if neither exists."""
        if primary_key := self._described("getPrimaryKeys", ["COLUMN_NAME"]):
            return [name for (name,) in primary_key]
        unique = [
            row
            for row in self._described(
                "getIndexInfo", ["INDEX_NAME", "COLUMN_NAME"], True, True
            )
            if all(row)
        ]
        return [name for index_name, name in unique if index_name == unique[0][0]]

    def _described(
        self, method_name: str, fields: Sequence[str], *args: object
    ) -> list[list[str]]:
        """Call a JDBC ``DatabaseMetaData`` method for this table and return ``fields`` from each result row."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            fold_case = str.upper if metadata.storesUpperCaseIdentifiers() else str
            fold_case = (
                str.lower if metadata.storesLowerCaseIdentifiers() else fold_case
            )
            parts = [
                exact or fold_case(bare)
                for exact, bare in re.findall(
                    r'["\[](.*?)["\]]|([^.]+)', self.table.name
                )
            ]
            catalog, schema, table_name = [None, connection.getSchema()][
                : 3 - len(parts)
            ] + parts
            with closing(
                getattr(metadata, method_name)(catalog, schema, table_name, *args)
            ) as result_set:
                rows = [
                    list(map(result_set.getString, ["TABLE_NAME", *fields]))
                    for _ in iter(result_set.next, False)
                ]
        # Some metadata methods treat the table name as a LIKE pattern, where an underscore matches any character.
        return [
            values for table, *values in rows if table.lower() == table_name.lower()
        ]

    def _aligned(self, df: DataFrame) -> DataFrame:
        return align_to_schema(df, self.read().select(*self._writable).schema)

    @staticmethod
    def _comparable_types(keys: DataFrame) -> dict[str, str]:
        """Return write options that store string keys as VARCHAR, as Spark's default text types cannot be indexed."""
        string_columns = [name for name, dtype in keys.dtypes if dtype == "string"]
        if not string_columns:
            return {}
        max_lengths = keys.agg(
            *(F.max(F.octet_length(name)) for name in string_columns)
        ).first()
        column_types = (
            f"`{name}` VARCHAR({length or 1})"
            for name, length in zip(string_columns, max_lengths)
        )
        return {"createTableColumnTypes": ", ".join(column_types)}

    def _insert_from(self, staging_table: str) -> str:
        columns = ", ".join(map(quoted, self._writable))
        return f"INSERT INTO {self.table.name} ({columns}) SELECT {columns} FROM {staging_table}"

    @contextmanager
    def _staged(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> Iterator[tuple[str, int]]:
        """Write ``df`` to a new staging table, yield its name and row count, and drop it on exit.

        If an executor is lost just after committing, its partition is written twice. The row counts then
        differ, and the write is retried with a new staging table.
        """
        with cached(df):
            row_count = df.count()
            for _ in range(STAGING_ATTEMPTS):
                staging_table = f"hemline_stage_{uuid.uuid4().hex[:12]}"
                try:
                    self._write(df, staging_table, options or {})
                    if self._count(staging_table) == row_count:
                        yield staging_table, row_count
                        return
                finally:
                    # The staging table may not exist if the write failed early.
                    with suppress(Py4JJavaError):
                        self._transaction(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Could not stage exactly {row_count} rows for {self.table.name}"
        )

    def _write(
        self, df: DataFrame, staging_table: str, options: Mapping[str, str]
    ) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.table.connections, **options
        )
        writer.jdbc(
            self.table.url, staging_table, properties=dict(self.table.properties)
        )

    def _connect(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.table.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.table.url, properties))

    def _count(self, table_name: str) -> int:
        with (
            self._connect() as connection,
            closing(connection.createStatement()) as statement,
        ):
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table_name}")
            result_set.next()
            return result_set.getLong(1)

    def _transaction(self, *sql_statements: str) -> None:
        with (
            self._connect() as connection,
            closing(connection.createStatement()) as statement,
        ):
            connection.setAutoCommit(False)
            try:
                for sql in sql_statements:
                    statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
