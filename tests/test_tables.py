"""Tests that writes to Parquet and JDBC tables are atomic, isolated and recorded exactly once."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook.jobs.staging import LOAD_RECORD_SCHEMA, create_and_load
from ratebook.sources import parquet_table
from ratebook.sources.catalog_table import CatalogTable
from ratebook.sources.database import Database, private_database
from ratebook.sources.jdbc_table import JdbcTable
from ratebook.sources.parquet_table import ParquetTable
from ratebook.sources.table import ConcurrentWriteError, append_new
from tests.helpers import make_df, collect_sorted_rows

SCHEMA = "source_id bigint, periodo int, label string"
NOTE_SCHEMA = "note string"


@pytest.fixture
def database(spark):
    with private_database(spark) as db:
        yield db


@pytest.fixture(params=["parquet", "database"])
def open_table(request, spark, tmp_path):
    """Return a factory that reopens the same table on each call to simulate separate runs."""
    if request.param == "parquet":
        return lambda schema=SCHEMA: ParquetTable(spark, f"{tmp_path}/rates", schema)
    database = request.getfixturevalue("database")
    return lambda schema=SCHEMA: JdbcTable(database, "rates", schema)


@pytest.fixture
def rates(spark):
    return lambda *rows: make_df(spark, SCHEMA, rows)


@pytest.fixture
def note(spark):
    return lambda text: make_df(spark, NOTE_SCHEMA, [(text,)])


def test_missing_table_reads_as_empty(open_table):
    table = open_table()
    assert not table.exists()
    assert table.read().dtypes == [
        ("source_id", "bigint"),
        ("periodo", "int"),
        ("label", "string"),
    ]
    assert table.read().isEmpty()
    assert table.greatest("periodo", by="source_id").isEmpty()
    assert table.receipts(NOTE_SCHEMA).isEmpty()


def test_appends_accumulate_and_empty_append_is_noop(open_table, rates, note):
    assert (
        open_table().append(rates((1, 202401, "ñ"), (1, 202402, None)), note("first"))
        == 2
    )
    assert open_table().append(rates(), note("nothing")) == 0
    assert (
        open_table().append(rates((2, None, ""), (None, 202403, "x")), note("second"))
        == 2
    )
    table = open_table()
    assert collect_sorted_rows(table.read()) == [
        (None, 202403, "x"),
        (1, 202401, "ñ"),
        (1, 202402, None),
        (2, None, ""),
    ]
    assert collect_sorted_rows(table.greatest("periodo", by="source_id")) == [
        (None, 202403),
        (1, 202402),
        (2, None),
    ]
    assert collect_sorted_rows(table.receipts(NOTE_SCHEMA)) == [("first",), ("second",)]


@pytest.mark.parametrize("failing", ["rows", "receipt"])
def test_failed_append_commits_nothing(spark, open_table, rates, note, failing):
    open_table().append(rates((1, 202401, "a")), note("first"))
    label = F.when(F.col("id") < 99, "b").otherwise(F.raise_error("disk full"))
    failing_df = spark.range(0, 100, numPartitions=8).select(
        F.col("id").alias("source_id"),
        F.lit(202402).alias("periodo"),
        label.alias("label"),
    )
    with pytest.raises(Exception, match="disk full"):
        if failing == "rows":
            open_table().append(failing_df, note("second"))
        else:
            open_table().append(
                rates((1, 202402, "b")), failing_df.select(F.col("label").alias("note"))
            )
    assert collect_sorted_rows(open_table().read()) == [(1, 202401, "a")]
    assert collect_sorted_rows(open_table().receipts(NOTE_SCHEMA)) == [("first",)]


@pytest.mark.parametrize("exists", [False, True])
def test_only_one_concurrent_writer_commits(open_table, rates, exists):
    if exists:
        open_table().append(rates((0, 202312, "old")))
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rates((1, 202401, "one")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rates((1, 202401, "two")))
    assert collect_sorted_rows(open_table().read().filter("source_id = 1")) == [
        (1, 202401, "one")
    ]


def test_upsert_replaces_all_rows_for_matching_keys_only(open_table, rates):
    keys = ["source_id", "periodo"]
    open_table().upsert(rates((1, 202401, "a"), (1, None, "n")), keys)
    open_table().append(rates((1, 202402, "b"), (1, 202402, "c"), (2, 202402, "d")))
    open_table().upsert(
        rates((1, 202402, "e"), (1, 202402, "e"), (3, 202401, "f")), keys
    )
    open_table().upsert(rates((3, 202401, "g")), keys)
    assert (
        "".join(label for [label] in collect_sorted_rows(open_table().read(), "label"))
        == "adeegn"
    )


def test_append_new_skips_existing_keys(open_table, rates):
    append_new(open_table(), rates((1, 202401, "a")), ["periodo"])
    append_new(open_table(), rates((1, 202401, "b"), (1, 202402, "c")), ["periodo"])
    assert collect_sorted_rows(open_table().read()) == [
        (1, 202401, "a"),
        (1, 202402, "c"),
    ]


def test_staging_table_schema_is_fixed_on_first_load(spark, open_table):
    schema = "ruc bigint, monto double, visto timestamp_ntz"
    seen_at = datetime(2024, 9, 8, 0, 30, 0, 123456)
    assert (
        create_and_load(make_df(spark, schema, [(12, 1.5, seen_at)]), open_table(None))
        == 1
    )
    assert (
        create_and_load(
            make_df(spark, schema, [(None, 2.125, None)] * 2), open_table(None)
        )
        == 2
    )
    with pytest.raises(Exception, match="does not fit"):
        create_and_load(
            make_df(spark, schema, [(1, 1.0, None), (2, 1e9, None)]), open_table(None)
        )
    stored_rows = collect_sorted_rows(open_table(None).read())
    assert stored_rows == [
        *[(None, Decimal("2.13"), None)] * 2,
        ("12", Decimal("1.5"), seen_at),
    ]
    assert collect_sorted_rows(open_table(None).receipts(LOAD_RECORD_SCHEMA)) == [
        (1, 1),
        (2, 2),
    ]


def test_catalog_table_schema_is_fixed_on_first_load(spark):
    table = CatalogTable(spark, "typed_once")
    schema = "glosa string, cuotas int"
    assert table.receipts(LOAD_RECORD_SCHEMA).isEmpty()
    assert create_and_load(make_df(spark, schema, [("a", 200)]), table) == 1
    assert create_and_load(make_df(spark, "CUOTAS int", [(3,), (None,)]), table) == 2
    for overflow_row in [("a" * 12, 1), ("a", 256)]:
        with pytest.raises(Exception, match="does not fit"):
            create_and_load(make_df(spark, schema, [("b", 1), overflow_row]), table)
    assert collect_sorted_rows(spark.table("typed_once")) == [
        (None, None),
        (None, 3),
        ("a", 200),
    ]
    assert collect_sorted_rows(table.receipts(LOAD_RECORD_SCHEMA)) == [(1, 1), (2, 2)]


def test_explicit_types_are_applied_to_empty_input(spark, open_table):
    empty_df = make_df(spark, "x double", [])
    assert create_and_load(empty_df, open_table(None), {"x": "DECIMAL(12,4)"}) == 0
    assert [data_type for _, data_type in open_table(None).read().dtypes] == [
        "decimal(12,4)"
    ]


def test_ignores_uncommitted_files_from_killed_writer(spark, tmp_path, rates):
    ParquetTable(spark, str(tmp_path), SCHEMA).append(rates((1, 202401, "a")))
    rates((1, 209901, "half")).write.parquet(f"{tmp_path}/_pending-killed/rows")
    assert collect_sorted_rows(ParquetTable(spark, str(tmp_path), SCHEMA).read()) == [
        (1, 202401, "a")
    ]


def test_upsert_rewrites_only_affected_partition(spark, tmp_path, rates):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, partition="periodo")
    february_rows = (1, 202402, "wrong"), (2, 202402, "kept")
    table.append(rates((1, 202401, "old"), *february_rows, (1, None, "n")))
    snapshot_df = table.read()
    table.upsert(rates((1, 202402, "right")), ["source_id", "periodo"])
    rewritten_df = spark.read.parquet(f"{tmp_path}/000002/rows")
    assert collect_sorted_rows(rewritten_df, "label") == [("kept",), ("right",)]
    assert collect_sorted_rows(table.read(), "label") == [
        ("kept",),
        ("n",),
        ("old",),
        ("right",),
    ]
    assert collect_sorted_rows(snapshot_df, "label") == [
        ("kept",),
        ("n",),
        ("old",),
        ("wrong",),
    ]


def test_delete_removes_all_rows_for_matching_keys(open_table, rates, note):
    open_table().append(rates((1, 202401, "a"), (1, 202402, "b"), (2, 202402, "c")))
    open_table().delete(rates((1, 202401, "a")), ["source_id"], note("gone"))
    assert collect_sorted_rows(open_table().read()) == [(2, 202402, "c")]
    assert collect_sorted_rows(open_table().receipts(NOTE_SCHEMA)) == [("gone",)]


def test_commits_are_compacted_into_fewer_directories(
    spark, tmp_path, rates, note, monkeypatch
):
    def reopen_table():
        return ParquetTable(spark, str(tmp_path), SCHEMA, partition="periodo")

    monkeypatch.setattr(parquet_table, "FOLD_EVERY", 3)
    for version in range(1, 11):
        if version == 5:
            reopen_table().upsert(rates((1, 1, "corrected")), ["periodo"], note("5"))
        else:
            reopen_table().append(rates((1, version, "a")), note(str(version)))
    table = reopen_table()
    assert (table.version, table.n_folders) == (10, 3)
    unchanged_rows = [(1, version, "a") for version in (2, 3, 4, 6, 7, 8, 9, 10)]
    assert collect_sorted_rows(table.read()) == [(1, 1, "corrected"), *unchanged_rows]
    assert collect_sorted_rows(table.read(after=7)) == unchanged_rows[-3:]
    assert collect_sorted_rows(table.receipts(NOTE_SCHEMA, after=7)) == [
        ("10",),
        ("8",),
        ("9",),
    ]


def test_upsert_rolls_back_when_database_rejects_insert(database, rates, note):
    JdbcTable(database, "rates").append(rates((1, 202401, "a")), note("first"))
    with pytest.raises(Exception, match="truncation"):
        overflow_df = rates((1, 202401, "b"), (1, 202402, "c" * 99))
        JdbcTable(database, "rates").upsert(overflow_df, ["periodo"], note("second"))
    assert collect_sorted_rows(JdbcTable(database, "rates").read()) == [
        (1, 202401, "a")
    ]
    staging_tables_query = (
        "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'STAGING%'"
    )
    assert database.numbers(staging_tables_query) == [0]


def test_rows_staged_twice_by_retried_task_are_loaded_once(
    database, rates, monkeypatch
):
    original_insert = JdbcTable._insert
    insert_counts = iter([2, 1])

    def flaky_insert(table, df, table_name):
        for _ in range(next(insert_counts)):
            original_insert(table, df, table_name)

    monkeypatch.setattr(JdbcTable, "_insert", flaky_insert)
    JdbcTable(database, "rates").append(rates((1, 202401, "a")))
    assert collect_sorted_rows(JdbcTable(database, "rates").read()) == [
        (1, 202401, "a")
    ]


def test_load_rolls_back_when_zombie_task_stages_rows_after_count(
    database, rates, monkeypatch
):
    original_stage = JdbcTable._stage

    def stage_with_late_insert(table, df, *args):
        staging_table = original_stage(table, df, *args)
        table._insert(df, staging_table)
        return staging_table

    monkeypatch.setattr(JdbcTable, "_stage", stage_with_late_insert)
    with pytest.raises(RuntimeError, match="unexpected 2 rows"):
        JdbcTable(database, "rates").append(rates((1, 202401, "a")))
    assert not database.has_table("rates")


def test_jdbc_table_uses_closest_supported_types_without_data_loss(spark, database):
    rows = [("📈" * 100, "x" * 5000, 1e33, 1e40, 200)]
    schema = "emoji string, long string, large double, huge double, small int"
    JdbcTable(database, "odd").append(make_df(spark, schema, rows))
    assert collect_sorted_rows(JdbcTable(database, "odd", schema).read()) == rows


def test_unreachable_database_raises_instead_of_reading_as_empty(spark, database):
    with pytest.raises(Exception, match="not found"):
        JdbcTable(Database(spark, "jdbc:derby:memory:absent"), "rates", SCHEMA).read()
