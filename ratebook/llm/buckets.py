"""Compact shuffles for large numbers of small integer records, such as one per n-gram.

As Spark rows, such records take several times the size of their source text. Instead, a task packs
each chunk's records into one compressed value per bucket, and Spark partitions those by bucket.
The number of buckets scales with the input, which keeps their size bounded.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ratebook.llm.arrays import changes

PACKED_SCHEMA = "bucket int, kind string, records binary"
RECORDS_PER_BUCKET = 1_000_000

# One task per bucket up to this limit. Beyond it, a task processes several buckets sequentially.
MAX_TASKS = 100_000

# Estimates word counts from bytes. With only one-letter words, buckets are 2.5x their target size.
BYTES_PER_WORD = 5


def choose_bucket_count(df: DataFrame, n_records: float) -> int:
    """Return the bucket count for ``n_records``, at least the session's shuffle partition count."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, 1 + int(n_records // RECORDS_PER_BUCKET))


def pack_records(
    kind: str, buckets: np.ndarray | int, *fields: np.ndarray
) -> pa.RecordBatch:
    """Compress records of 64-bit fields into one ``PACKED_SCHEMA`` row per non-empty bucket."""
    buckets = np.broadcast_to(buckets, len(fields[0]))
    # Downcast first: NumPy uses radix sort for a stable sort of narrow integers.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(buckets[order]))
    # Group bytes by significance, so that constant byte planes compress to almost nothing.
    planes = np.vstack(
        [field[order].view(np.uint8).reshape(-1, 8).T.copy() for field in fields]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    records = [compress(part.tobytes()) for part in np.hsplit(planes, starts)[1:]]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[order[starts]], pa.int32()),
            "kind": pa.repeat(kind, len(starts)),
            "records": pa.array(records, pa.binary()),
        }
    )


def unpack_records(bucket: pa.Table, kind: str, n_fields: int) -> list[np.ndarray]:
    """Decompress a bucket's records of the given kind into one array per field."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [
        np.frombuffer(decompress(part), np.uint8).reshape(8 * n_fields, -1)
        for part in bucket["records"].filter(pc.equal(bucket["kind"], kind)).to_pylist()
    ]
    planes = np.hstack([np.empty((8 * n_fields, 0), np.uint8), *parts])
    parts.clear()
    return [
        field.T.copy().view(np.int64).ravel() for field in np.vsplit(planes, n_fields)
    ]


def forward_records(bucket: pa.Table, *kinds: str) -> list[pa.RecordBatch]:
    """Return a bucket's rows of the given kinds, still compressed, for the next shuffle."""
    return bucket.filter(pc.is_in(bucket["kind"], pa.array(kinds))).to_batches()


def map_buckets(
    packed: DataFrame,
    n_buckets: int,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Shuffle ``PACKED_SCHEMA`` rows by bucket, and apply ``func`` to each non-empty bucket."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            _split_by_bucket(batches), key=lambda batch: batch["bucket"][0].as_py()
        ):
            yield from func(pa.Table.from_batches(list(group)))

    n_tasks = min(n_buckets, MAX_TASKS)
    partitioned = packed.repartitionById(n_tasks, packed["bucket"] % n_tasks)
    if n_tasks < n_buckets:
        partitioned = partitioned.sortWithinPartitions("bucket")
    return partitioned.mapInArrow(process_partition, schema)


def _split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at bucket boundaries."""
    for batch in batches:
        starts = np.flatnonzero(changes(batch["bucket"].to_numpy())).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )
