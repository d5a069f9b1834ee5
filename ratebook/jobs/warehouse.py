"""Schemas and storage for the tables that the jobs maintain."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.polls import POLL_SCHEMA
from ratebook.scratch import new_scratch_path
from ratebook.sources.database import Database
from ratebook.sources.datasets import SCHEMAS, has_table, read_table
from ratebook.sources.jdbc_table import JdbcTable
from ratebook.sources.mapped_table import MappedTable
from ratebook.sources.parquet_table import ParquetTable
from ratebook.sources.table import Table
from ratebook.targets import TARGETS, RateTables, Target, transform_and_union
from ratebook.together import run_concurrently

OUTBOX = "mail_outbox"

# Tables that other systems read or write, mapped to the input table each can be seeded from.
RATE_TABLES = {target.name: target.dataset for target in TARGETS}
SHARED_TABLES = {**RATE_TABLES, OUTBOX: "mail_outbox"}

FAILURE_SCHEMA = "failed_at timestamp_ntz, error_type string, error_text string"

TABLE_SCHEMAS = {
    **{name: SCHEMAS[dataset] for name, dataset in SHARED_TABLES.items()},
    **{f"failed_{target.name}": FAILURE_SCHEMA for target in TARGETS},
    "fetch_responses": SCHEMAS["fetch_responses"],
    "landed_polls": POLL_SCHEMA,
    "poll_outcomes": """
        poll_id bigint, source_id bigint, status string, failure string, periodo int,
        segment_rows bigint, other_rows bigint, tables_loaded string, mail string,
        offered bigint""",
    "handled_pages": "page_id bigint",
    "owed_mail": """
        run_id bigint, source_id bigint, queued_at timestamp_ntz, subject string, body string""",
    "quarantine": """
        page_id bigint, source_id bigint, url string, fetched_at timestamp_ntz, reason string,
        html string""",
    "scrape_runs": SCHEMAS["scrape_runs"],
    "run_loads": SCHEMAS["run_loads"],
    "run_errors": SCHEMAS["run_errors"],
}

# Each change to a rate table is recorded as one row per affected source and month.
CHANGE_RECORD_SCHEMA = """
    action string, source_id bigint, page_id bigint, periodo int, deleted bigint, inserted bigint"""


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables, some of which may be stored in a SQL database instead.

    Attributes:
        spark: the session used for reads and writes.
        folder: the root path of the tables, on storage accessible to all executors.
        database: the database for the rate tables and the mail queue, if not in the folder.
        mail_database: the database for the mail queue, if separate from the rate tables.
        column_names: for each existing table with custom column names, a mapping from the jobs'
            column names to the table's.
    """

    spark: SparkSession
    folder: str
    database: Database | None = None
    mail_database: Database | None = None
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str | None, database: Database | None = None
    ) -> "Warehouse":
        """Open the warehouse in ``folder``, or at a new scratch path if none is given."""
        return cls(spark, folder or new_scratch_path(spark), database)

    def files(self, name: str) -> ParquetTable:
        """Open a Parquet table in the folder. Rate tables are partitioned by month."""
        period_column = self.column_names.get(name, {}).get("periodo", "periodo")
        partition = period_column if name in RATE_TABLES else "0"
        return ParquetTable(
            self.spark, f"{self.folder}/{name}", self._schema_of(name), partition
        )

    def _schema_of(self, name: str) -> str | None:
        return None if name in self.column_names else TABLE_SCHEMAS.get(name)

    def _database_of(self, name: str) -> Database | None:
        if name == OUTBOX:
            return self.mail_database or self.database
        return self.database if name in RATE_TABLES else None

    def table(self, name: str) -> Table:
        """Open a table from its JDBC or Parquet backend, applying any column mapping."""
        database = self._database_of(name)
        table = (
            JdbcTable(database, name, self._schema_of(name))
            if database
            else self.files(name)
        )
        if name in self.column_names:
            return MappedTable(table, TABLE_SCHEMAS[name], self.column_names[name])
        return table

    def seed(self, data_dir: str, names: Iterable[str]) -> "Warehouse":
        """Seed each named shared table that does not exist yet from ``data_dir``, if it is there.

        Tables that are stored in a database or have custom column names are skipped.
        """

        def seed_table(name: str) -> None:
            table = self.files(name)
            dataset = SHARED_TABLES[name]
            if self._database_of(name) or name in self.column_names or table.exists():
                return
            if has_table(self.spark, data_dir, dataset):
                table.append(read_table(self.spark, data_dir, dataset))

        run_concurrently(self.spark, [partial(seed_table, name) for name in names])
        return self

    def publish(self, reports: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite the table named after each report, and read the tables back."""

        def overwrite(name: str, df: DataFrame) -> DataFrame:
            table = ParquetTable(self.spark, f"{self.folder}/{name}", df.schema)
            table.replace(df)
            return table.read()

        return run_concurrently(
            self.spark, [partial(overwrite, *report) for report in reports.items()]
        )

    def rates(self) -> RateTables:
        """Read the current contents of both rate tables."""
        return {target: self.table(target.name).read() for target in TARGETS}

    def rate_versions(self) -> dict[Target, int]:
        """Return the Parquet rate tables' versions, to pass to :meth:`rates_since` later."""
        return {target: self.files(target.name).version for target in TARGETS}

    def rates_since(self, versions: Mapping[Target, int]) -> RateTables:
        """Read the rows written to the Parquet rate tables after the given versions."""
        return {
            target: self.files(target.name).read(after)
            for target, after in versions.items()
        }

    def changes(self, after: Mapping[str, int] | None = None) -> DataFrame:
        """Return the change records of every load and repair, tagged with ``target_name``.

        ``after`` maps table names to versions; changes up to and including those versions are
        skipped. It applies only to Parquet tables.
        """

        def read_change_records(name: str) -> DataFrame:
            if self._database_of(name):
                return self.table(name).receipts(CHANGE_RECORD_SCHEMA)
            return self.files(name).receipts(
                CHANGE_RECORD_SCHEMA, (after or {}).get(name, 0)
            )

        return transform_and_union(
            {target: read_change_records(target.name) for target in TARGETS},
            lambda df, _: df,
        )

    @contextmanager
    def changing(self, target: Target) -> Iterator[Table]:
        """Open a rate table for writing. Errors are logged to ``failed_<name>`` and re-raised."""
        try:
            yield self.table(target.name)
        except Exception as error:
            failure = {
                "failed_at": [datetime.now(UTC).replace(tzinfo=None)],
                "error_type": [type(error).__name__],
                "error_text": [str(error).encode(errors="replace").decode()],
            }
            failures = self.files(f"failed_{target.name}")
            # Use Arrow: a list of rows would start a second Python worker pool on every executor.
            failures.append(
                self.spark.createDataFrame(pa.table(failure), FAILURE_SCHEMA)
            )
            raise
