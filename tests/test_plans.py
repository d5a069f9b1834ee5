"""Tests for query plan properties that matter at scale and for required cluster configuration."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratebook import balance, cli
from ratebook.operators import logs
from ratebook.plans.catalog import QUERIES
from ratebook.scratch import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from ratebook.sources.datasets import read_table
from ratebook.sources.parquet_table import ParquetTable
from ratebook.sources.table import exclude_existing_keys
from tests.helpers import get_physical_plan, collect_sorted_rows, settings


@pytest.mark.parametrize(
    "name", ["segment_rates", "other_rates", "assemble_records", "widen_records"]
)
def test_large_inputs_are_scanned_once_without_shuffling_html(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr(balance, "SMALL_BYTES_PER_CORE", 0)
    plan_nodes = re.findall(
        "Exchange|MapInArrow|EvalPython|Join|FileScan",
        get_physical_plan(QUERIES[name](spark, small_dir)),
    )
    assert plan_nodes == ["Exchange", "MapInArrow", "FileScan"]


def test_records_are_assembled_once_and_unused_columns_are_pruned(spark, small_dir):
    plan = get_physical_plan(QUERIES["other_rates"](spark, small_dir))
    assert len(re.findall(r"transform\(array\(tables#", plan)) == 1
    assert "sort_array" not in plan


def test_last_lines_applies_group_limit_before_shuffle(
    spark, small_dir, many_partitions
):
    plan = get_physical_plan(
        logs.last_lines(read_table(spark, small_dir, "run_log_lines"))
    )
    plan_nodes = re.findall("Exchange|WindowGroupLimit|FileScan", plan)
    assert plan_nodes == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
        "FileScan",
    ]


def test_log_text_is_shuffled_once_and_entries_can_span_blocks(
    spark, small_dir, monkeypatch
):
    lines_df = read_table(spark, small_dir, "run_log_lines")
    entries_df = logs.log_entries(lines_df)
    expected = collect_sorted_rows(entries_df)
    final_plan = get_physical_plan(entries_df).split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1
    assert final_plan.count("- Exchange") == 2
    monkeypatch.setattr(logs, "LINES_PER_BLOCK", 2)
    assert collect_sorted_rows(logs.log_entries(lines_df)) == expected


@pytest.mark.parametrize(("n_rows", "limit"), [(50, 10), (60, 10), (60, 9)])
def test_deduplication_does_not_shuffle_unique_rows(spark, monkeypatch, n_rows, limit):
    monkeypatch.setattr(balance, "BROADCAST_KEYS", limit)
    deduplicated_df = balance.deduplicate_by_keys(
        spark.range(n_rows).select((F.col("id") % 50).alias("key")), ["key"]
    )
    assert collect_sorted_rows(deduplicated_df) == [(key,) for key in range(50)]
    assert ("Exchange" in get_physical_plan(deduplicated_df)) == (n_rows > 50)
    assert ("LeftAnti" in get_physical_plan(deduplicated_df)) == (
        0 < n_rows - 50 <= limit
    )


def test_incoming_key_range_is_pushed_down_to_history_scan(spark, tmp_path):
    history = ParquetTable(spark, str(tmp_path), "id bigint")
    history.append(spark.range(1_000))
    new_rows_df = exclude_existing_keys(spark.range(998, 1_002), history.read(), ["id"])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            "GreaterThanOrEqual(id,998), LessThanOrEqual(id,1001)"
            in get_physical_plan(new_rows_df)
        )
    assert collect_sorted_rows(new_rows_df) == [(1_000,), (1_001,)]
    null_key_df = spark.range(1).select(F.lit(None).cast("bigint").alias("id"))
    assert collect_sorted_rows(
        exclude_existing_keys(null_key_df, history.read(), ["id"])
    ) == [(None,)]


def test_join_skewed_aggregate_splits_skewed_partition(spark, many_partitions):
    skewed_df = spark.range(0, 200_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 1000).alias("key"), "id"
    )
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, small_thresholds):
        joined_df = balance.join_skewed_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("key_type", "limit", "is_broadcast"),
    [("bigint", 10, True), ("bigint", 9, False), ("string", 10, False)],
)
def test_keys_are_broadcast_only_when_fixed_width_and_within_limit(
    spark, many_partitions, monkeypatch, key_type, limit, is_broadcast
):
    monkeypatch.setattr(balance, "BROADCAST_KEYS", limit)
    df = spark.range(100).withColumn(
        "key", F.nullif(F.col("id") % 25, F.lit(24)).cast(key_type)
    )
    keys = balance.KeySet(df.filter("id < 10"), ["key"])
    assert (keys.keep(df).count(), keys.drop(df).count()) == (40, 60)
    assert ("Broadcast" in get_physical_plan(keys.drop(df))) == is_broadcast


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_path(spark)
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_forwards_options_to_query(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "fetch_pages",
            "--data-dir",
            small_dir,
            "--max-attempts",
            "1",
            "--save",
            f"{tmp_path}/polls",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/polls").agg(F.max("attempts")).first()[0] == 1
    )


def test_cli_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in QUERIES)
