"""Tests for JDBC sources and targets, using the Derby database embedded in the Spark JVM."""

import json
import uuid
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from hemline.jobs import sql
from hemline.jobs.run import Run
from hemline.operators.merge import update_matched, upsert, upsert_columns
from hemline.sinks.database import DatabaseTarget
from hemline.sinks.tables import EmptySnapshotError
from hemline.sources.database import DatabaseTable, read_database_table
from hemline.sources.tables import read_table
from tests.compare import assert_same_rows

EXISTING_ROWS = [
    ("a", 1, "keep"),
    ("A", 2, "keep"),
    ("a ", 3, "keep"),
    ("b", None, "keep"),
    (None, 90, None),
]
CHANGES_SCHEMA = "price bigint, code string"


@pytest.fixture
def url(spark):
    """Create a database whose collation ignores case and trailing spaces, and return its JDBC URL."""
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    create_options = "create=true;territory=en_US;collation=TERRITORY_BASED:PRIMARY"
    spark._jvm.java.sql.DriverManager.getConnection(
        f"{jdbc_url};{create_options}"
    ).close()
    return jdbc_url


@pytest.fixture
def target(spark, url, table):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        columns = "code VARCHAR(20), price BIGINT CHECK (price >= 0), note VARCHAR(20)"
        connection.createStatement().executeUpdate(
            f"CREATE TABLE shop.prices ({columns})"
        )
    prices = DatabaseTarget(
        spark,
        DatabaseTable(url, "shop.prices", split_column="price", connections=3),
        batch_size=2,
    )
    prices.append(table("code string, price bigint, note string", EXISTING_ROWS))
    return prices


def list_table_names(spark, url):
    query = DatabaseTable(
        url,
        "(SELECT tablename FROM sys.systables WHERE CAST(tabletype AS CHAR) = 'T') names",
    )
    return [name for (name,) in read_database_table(spark, query).collect()]


def test_partitioned_read_returns_each_row_once(target):
    assert target.read().rdd.getNumPartitions() == 3
    assert_same_rows(target.read(), EXISTING_ROWS)


def test_overlapping_and_incomplete_partition_predicates_return_each_row_once(
    spark, target
):
    source = replace(target.table, split_conditions=["price < 3", "code LIKE 'a%'"])
    assert sorted(read_database_table(spark, source).rdd.glom().map(len).collect()) == [
        1,
        2,
        2,
    ]
    assert_same_rows(read_database_table(spark, source), EXISTING_ROWS)


def test_date_filtered_read_is_evenly_partitioned(spark, url, table):
    history = [
        (row_id, "A", "1", 1, datetime(2024, 1, 1 + row_id // 40))
        for row_id in range(400)
    ]
    schema = "id bigint, mdk string, warehouse_number string, initial_status bigint, end_period timestamp_ntz"
    table(schema, history).write.jdbc(url, "balances")
    source = DatabaseTable(url, "balances", split_column="id", connections=4)
    run = Run.for_query(spark, "", databases={"store_balances": source})
    last_day_df = run.source("store_balances", since=date(2024, 1, 10))
    partition_sizes = last_day_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 40 and max(partition_sizes) <= 12


@pytest.mark.parametrize(
    "key", ["id INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY", "UNIQUE (code)"]
)
def test_upsert_preserves_child_rows_and_generated_columns(spark, url, table, key):
    column, sql_type = ("id", "INT") if "IDENTITY" in key else ("code", "VARCHAR(9)")
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in (
            f"CREATE TABLE prices (code VARCHAR(9) NOT NULL, price INT, twice GENERATED ALWAYS AS (2 * price), {key})",
            f"CREATE TABLE links (target {sql_type} REFERENCES prices ({column}) ON DELETE CASCADE)",
            "INSERT INTO prices (code, price) VALUES ('a', 1), ('b', 2)",
            f"INSERT INTO links SELECT {column} FROM prices",
        ):
            connection.createStatement().executeUpdate(statement)
    prices = DatabaseTarget(spark, DatabaseTable(url, "prices"), batch_size=2)
    prices.merge(table(CHANGES_SCHEMA, [(10, "a"), (30, "c")]), ["code"], upsert)
    with pytest.raises(Py4JJavaError, match="NULL"):
        prices.merge(table(CHANGES_SCHEMA, [(99, "a"), (99, None)]), ["code"], upsert)
    assert_same_rows(
        prices.read().drop("id"), [("a", 10, 20), ("b", 2, 4), ("c", 30, 60)]
    )
    assert read_database_table(spark, DatabaseTable(url, "links")).count() == 2


def test_string_filters_match_exactly_regardless_of_collation(target):
    assert_same_rows(target.read().filter(F.col("code") == "a"), EXISTING_ROWS[:1])
    assert_same_rows(target.read().filter(F.col("code") != "a"), EXISTING_ROWS[1:4])


@pytest.mark.parametrize(
    ("how", "changed"),
    [
        (upsert, [("a", 10, None), ("B", 20, None)]),
        (upsert_columns, [("a", 10, "keep"), ("B", 20, None)]),
        (update_matched, [("a", 10, "keep")]),
    ],
)
def test_merge_matches_keys_exactly_regardless_of_collation(
    spark, url, target, table, how, changed
):
    row_count = target.merge(
        table(CHANGES_SCHEMA, [(10, "a"), (20, "B")]), ["code"], how
    )
    assert_same_rows(target.read(), changed + EXISTING_ROWS[1:])
    assert row_count == len(changed + EXISTING_ROWS[1:])
    assert list_table_names(spark, url) == ["PRICES"]


def test_failed_or_empty_load_leaves_target_unchanged(spark, url, target, table):
    invalid_df = table(CHANGES_SCHEMA, [(10, "a"), (-1, "b")])
    with pytest.raises(Py4JJavaError, match="check constraint"):
        target.replace(invalid_df)
    with pytest.raises(Py4JJavaError, match="check constraint"):
        target.merge(invalid_df, ["code"], upsert)
    with pytest.raises(EmptySnapshotError):
        target.replace(table(CHANGES_SCHEMA, []))
    assert_same_rows(target.read(), EXISTING_ROWS)
    assert list_table_names(spark, url) == ["PRICES"]


def test_restages_when_task_retry_writes_duplicates(target, table, monkeypatch):
    original_write = DatabaseTarget._write
    duplicate_counts = iter([1, 0])

    def write_with_task_retry(self, df, *args):
        original_write(self, df.union(df.limit(next(duplicate_counts))), *args)

    monkeypatch.setattr(DatabaseTarget, "_write", write_with_task_retry)
    target.replace(table(CHANGES_SCHEMA, [(10, "x"), (20, "y")]))
    assert_same_rows(target.read(), [("x", 10, None), ("y", 20, None)])


def test_repr_omits_credentials():
    # The password is a dummy value.
    assert "made-up" not in repr(
        DatabaseTable("jdbc:any;password=made-up", "prices", {"password": "made-up"})
    )
