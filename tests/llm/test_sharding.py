import math
import zlib

import pyarrow.parquet as pq

from ratebook.llm.queries import document_shards
from ratebook.llm.sharding import assign_shards, write_shards
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    read_sample_rows,
    with_clashing_columns,
)

METADATA_SCHEMA = "doc_id long, size long, x double, y double, kind string"


def assert_contiguous_slots(shards):
    for _, slots in shards.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_partitions_grid_into_quadrants_of_target_size(spark):
    rows = [(8 * x + y, 10, float(x), 1000.0 * y) for x in range(8) for y in range(8)]
    shards = assign_shards(
        make_df(spark, METADATA_SCHEMA, rows), ["x", "y"], target_bytes=160
    ).toPandas()
    assert (shards.shard == 2 * (shards.x >= 4) + (shards.y >= 4000)).all()
    assert_contiguous_slots(shards)


def test_shards_stay_balanced_with_ties_edge_cases_and_skewed_group(
    spark, many_partitions
):
    rows = [
        (doc_id, 1 + doc_id % 9, 1.0, None, f"kind {doc_id % 400}")
        for doc_id in range(1200)
    ]
    rows += [(doc_id, 5, 1.0, None, "hot") for doc_id in range(1200, 1800)]
    rows += [(None, None, None, None, None), (-1, 3, math.nan, math.inf, "")] * 2
    metadata_df = with_clashing_columns(make_df(spark, METADATA_SCHEMA, rows))
    shards = assign_shards(metadata_df, ["x", "y"], n_shards=3, group="kind").toPandas()
    assert len(shards) == len(rows)
    sizes = shards.groupby("shard")["size"].sum()
    assert list(sizes.index) == [0, 1, 2]
    assert sizes.max() < 1.05 * sizes.min()
    assert shards[shards.kind != "hot"].groupby("kind").shard.nunique().max() == 1
    assert_contiguous_slots(shards)
    assert_extra_columns_preserved(shards.to_dict("records"))


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            make_df(spark, METADATA_SCHEMA, []), ["x", "kind"], n_shards=2
        ).collect()
        == []
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    documents_df = create_documents_df(
        spark, [(doc_id, str(doc_id)) for doc_id in range(6)]
    )
    assignments = [(doc_id, doc_id % 2, 2 - doc_id // 2) for doc_id in range(6)]
    shards_df = make_df(spark, "doc_id long, shard int, slot long", assignments)
    write_shards(documents_df, shards_df, f"{tmp_path}/s")
    [path] = tmp_path.glob("s/shard=1/*.parquet")
    assert pq.read_table(path)["text"].to_pylist() == ["5", "3", "1"]


def test_large_shard_is_written_by_multiple_tasks(spark, many_partitions, tmp_path):
    documents_df = create_documents_df(
        spark, [(doc_id, str(doc_id)) for doc_id in range(800)]
    )
    assignments = [(doc_id, 0, 799 - doc_id) for doc_id in range(800)]
    shards_df = make_df(spark, "doc_id long, shard int, slot long", assignments)
    write_shards(documents_df, shards_df, f"{tmp_path}/s")
    tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("s/shard=0/*.parquet"))
    ]
    assert max(map(len, tables)) < 200
    assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
        range(800)
    )


def test_query_produces_sixteen_balanced_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    shards = document_shards(spark, sample_dir).toPandas()
    assert sorted(zip(shards.doc_id, shards["size"], shards.text_crc32)) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = shards.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16))
    assert (sizes - sizes.mean()).abs().max() <= shards["size"].max()
    assert_contiguous_slots(shards)
