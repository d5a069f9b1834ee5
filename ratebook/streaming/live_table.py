"""Tables maintained incrementally by a streaming aggregation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratebook.sources.parquet_table import ParquetTable


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint_dir`` on restart.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped. Without one it
    processes all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@dataclass(frozen=True)
class LiveTable:
    """An aggregation whose updated rows are upserted into a table after every micro-batch.

    The table is merge-on-read: a batch appends only its updated rows, and reads select the latest
    version of each key. Write cost scales with the rows updated, and replays are idempotent.

    Attributes:
        aggregate: aggregates a batch or streaming input into one row per key.
        keys: the columns that uniquely identify a row.
        schema: the schema of the aggregated rows.
        partition: a SQL expression over the keys that colocates rows that are updated together.
        fold_after: the number of batches after which updated partitions are compacted.
    """

    aggregate: Callable[..., DataFrame]
    keys: tuple[str, ...]
    schema: str
    partition: str = "0"
    fold_after: int = 30

    def follow(
        self,
        stream_df: DataFrame,
        base_dir: str,
        interval: str | None = None,
        **options: object,
    ) -> StreamingQuery:
        """Start a query that keeps the table in ``base_dir`` up to date; see :func:`start`.

        ``options`` are passed to ``aggregate`` and must stay the same across restarts.
        """

        def upsert_batch(updates_df: DataFrame, _: int) -> None:
            table = self._open(stream_df.sparkSession, base_dir)
            table.append(updates_df.withColumn("version", F.lit(table.version + 1)))
            compacted_version = table.notes.get("folded", 0)
            if table.version - compacted_version > self.fold_after:
                table.notes["folded"] = table.version + 1
                table.rewrite(table.read(after=compacted_version), self._newest)

        writer = self.aggregate(stream_df, **options).writeStream.outputMode("update")
        return start(
            writer.foreachBatch(upsert_batch), f"{base_dir}/progress", interval
        )

    def read(self, spark: SparkSession, base_dir: str) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._newest(self._open(spark, base_dir).read()).drop("version")

    def _open(self, spark: SparkSession, base_dir: str) -> ParquetTable:
        return ParquetTable(
            spark, f"{base_dir}/table", f"{self.schema}, version int", self.partition
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            F.max_by(values, "version").alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*")
