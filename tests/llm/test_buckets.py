import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm import buckets
from ratebook.llm.buckets import map_buckets, pack_records, unpack_records
from tests.helpers import collect_sorted_rows, settings


@pytest.mark.parametrize("max_tasks", [3, 100])
def test_map_buckets_passes_one_complete_bucket_per_call(spark, monkeypatch, max_tasks):
    monkeypatch.setattr(buckets, "MAX_TASKS", max_tasks)
    values = np.arange(1_000)
    batches = [
        pack_records("value", chunk % 10, chunk) for chunk in np.split(values, 5)
    ]
    packed = spark.createDataFrame(pa.Table.from_batches(batches))

    def aggregate_bucket(bucket):
        [unpacked] = unpack_records(bucket, "value", 1)
        return [pa.record_batch({"least": [unpacked.min()], "total": [unpacked.sum()]})]

    # Buckets span Arrow batch boundaries, and two of the twelve buckets are empty.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        totals = map_buckets(packed, 12, aggregate_bucket, "least long, total long")
        assert collect_sorted_rows(totals) == [
            (start, values[start::10].sum()) for start in range(10)
        ]
        assert totals.rdd.getNumPartitions() == min(max_tasks, 12)
