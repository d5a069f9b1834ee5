"""A JDBC table with atomic writes, using a staging table and a single transaction.

Spark commits JDBC writes per partition, so a failure would leave a partial load. To avoid this,
executors batch-insert into a staging table in parallel, and a single transaction then copies the
rows into the target table.
"""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ratebook.operators import columns
from ratebook.operators.storage_types import (
    conform_to_schema,
    infer_sql_types,
    get_sql_types,
    storage_schema,
)
from ratebook.scratch import materialize
from ratebook.sources.database import Database, quoted
from ratebook.sources.table import ConcurrentWriteError, empty_dataframe

STAGING_ATTEMPTS = 3


class JdbcTable:
    """A :class:`~ratebook.sources.table.Table` in a :class:`~ratebook.sources.database.Database`.

    A missing table is created on the first append and never altered. Storage types come from column
    metadata or are inferred. Inference never narrows ID columns, since IDs grow. Receipts are
    written to ``<name>_RECEIPTS``. Each commit inserts the next version into ``<name>_VERSIONS`` as
    an optimistic lock, so only one of two concurrent runs can commit. If a Spark ``schema`` is
    given, reads use its column names and types.
    """

    def __init__(
        self, database: Database, name: str, schema: str | None = None
    ) -> None:
        name = database.table_names.get(name, name)
        self._database = database
        self._name = name
        self._schema = schema
        self._receipts = f"{name}_receipts"
        self._versions = f"{name}_versions"
        self.version = self._stored_version()

    def _stored_version(self) -> int:
        if not self._database.has_table(self._versions):
            return 0
        versions = self._database.qualified(self._versions)
        return self._database.numbers(f'SELECT MAX("VERSION") FROM {versions}')[0]

    def exists(self) -> bool:
        return self._database.has_table(self._name)

    def read(self) -> DataFrame:
        return self._read(self._name, self._schema)

    def limits(self) -> StructType | None:
        return self._database.stored_schema(self._name) if self.exists() else None

    def receipts(self, schema: str) -> DataFrame:
        return self._read(self._receipts, schema)

    def greatest(self, column: str, by: str) -> DataFrame:
        """Return the maximum of ``column`` grouped by ``by``, pushed down to the database."""
        table_schema = (
            StructType.fromDDL(self._schema) if self._schema else self.read().schema
        )
        fields = {field.name.lower(): field for field in table_schema}
        schema = StructType().add(fields[by.lower()])
        schema.add("greatest", fields[column.lower()].dataType)
        if not self.exists():
            return empty_dataframe(self._database.spark, schema)
        query = (
            f'SELECT {quoted(by)}, MAX({quoted(column)}) AS "GREATEST" '
            f"FROM {self._database.qualified(self._name)} GROUP BY {quoted(by)}"
        )
        return self._database.reader().option("query", query).load().to(schema)

    def _read(self, name: str, schema: str | None) -> DataFrame:
        database = self._database
        table = self._database.qualified(name)
        if schema and not database.has_table(name):
            return empty_dataframe(database.spark, schema)
        reader = database.reader().option("dbtable", table)
        int_cols = [
            name for name, dtype in reader.load().dtypes if dtype.endswith("int")
        ]
        if int_cols:
            # Prefer page_id: unlike source_id, it spreads a high-volume source across partitions.
            partition_col = quoted(
                "page_id" if "page_id" in map(str.lower, int_cols) else int_cols[0]
            )
            low, high = database.numbers(
                f"SELECT MIN({partition_col}), MAX({partition_col}) FROM {table}"
            )
            options = {
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": database.connections,
            }
            reader = reader.options(partitionColumn=partition_col, **options)
        df = reader.load()
        return df.to(StructType.fromDDL(schema)) if schema else df

    def append(self, df: DataFrame, receipt: DataFrame | None = None) -> int:
        return self._commit(df, (), receipt)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        self._commit(df, keys, receipt)

    def delete(
        self, df: DataFrame, keys: Sequence[str], receipt: DataFrame | None = None
    ) -> None:
        self._commit(df, keys, receipt, inserts=False)

    def _commit(
        self,
        df: DataFrame,
        keys: Sequence[str],
        receipt: DataFrame | None,
        inserts: bool = True,
    ) -> int:
        database = self._database
        table = self._database.qualified(self._name)
        exists = self.exists()
        declared_types = get_sql_types(df.schema)
        df = materialize(df)
        n_rows = df.count()
        if n_rows == 0 and (exists or not declared_types):
            return 0

        statements = self._claim_version()
        if exists:
            schema = database.reader().option("dbtable", table).load().schema
        else:
            sql_types = (
                declared_types
                if len(declared_types) == len(df.columns)
                else _infer_initial_types(df)
            )
            schema = storage_schema(
                {name: database.nearest_type(sql_types[name]) for name in sql_types}
            )
            statements.append(f"CREATE TABLE {table} ({database.definition(schema)})")

        with ExitStack() as cleanup:
            staging_table = self._stage(conform_to_schema(df, schema), n_rows, cleanup)
            if keys:
                statements.append(_delete_matching_sql(table, staging_table, keys))
            insert_counts = (
                {_insert_from_staging_sql(staging_table, table, schema.names): n_rows}
                if inserts
                else {}
            )
            if receipt is not None:
                insert_counts |= self._stage_receipt(receipt, cleanup)
            self._transact([*statements, *insert_counts], insert_counts)
        return n_rows

    def _claim_version(self) -> list[str]:
        versions = self._database.qualified(self._versions)
        ddl = (
            []
            if self.version
            else [f'CREATE TABLE {versions} ("VERSION" BIGINT PRIMARY KEY)']
        )
        return [*ddl, f"INSERT INTO {versions} VALUES ({self.version + 1})"]

    def _transact(
        self, statements: Sequence[str], expected_counts: Mapping[str, int]
    ) -> None:
        try:
            self._database.transact(statements, expected_counts)
        except Py4JJavaError as error:
            if self._stored_version() != self.version:
                message = f"{self._name} has changed since version {self.version}"
                raise ConcurrentWriteError(message) from error
            raise
        self.version += 1

    def _stage_receipt(self, receipt: DataFrame, cleanup: ExitStack) -> dict[str, int]:
        """Stage a receipt and return its INSERT statement mapped to the expected row count."""
        receipts = self._database.qualified(self._receipts)
        n_rows = receipt.count()
        if not self._database.has_table(self._receipts):
            self._insert(receipt.limit(0), receipts)
        return {
            _insert_from_staging_sql(
                self._stage(receipt, n_rows, cleanup), receipts, receipt.columns
            ): n_rows
        }

    def _stage(self, df: DataFrame, n_rows: int, cleanup: ExitStack) -> str:
        """Write ``df`` to a new staging table, which ``cleanup`` will drop, and return its name.

        The row count is verified because a task retried after committing inserts duplicates.
        """
        for _ in range(STAGING_ATTEMPTS):
            name = f"staging_{uuid.uuid4().hex}"
            staging_table = self._database.qualified(name)
            cleanup.callback(self._drop_staging, name)
            self._insert(df, staging_table)
            if self._database.numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                n_rows
            ]:
                return staging_table
        raise RuntimeError(f"Could not stage exactly {n_rows} rows for {self._name}")

    def _drop_staging(self, name: str) -> None:
        if self._database.has_table(name):
            self._database.transact([f"DROP TABLE {self._database.qualified(name)}"])

    def _insert(self, df: DataFrame, table: str) -> None:
        database = self._database
        upper_cols = [
            columns.quoted_col(name).alias(name.upper(), metadata={})
            for name in df.columns
        ]
        options = {
            "batchsize": database.batch_size,
            "numPartitions": database.connections,
        }
        writer = df.select(*upper_cols).write.options(**options)
        writer.jdbc(database.url, table, "append", dict(database.properties))


def _infer_initial_types(df: DataFrame) -> dict[str, str]:
    id_cols = [
        name
        for name, dtype in df.dtypes
        if name.lower().endswith("_id") and dtype == "bigint"
    ]
    return infer_sql_types(df) | dict.fromkeys(id_cols, "BIGINT")


def _delete_matching_sql(table: str, staging_table: str, keys: Sequence[str]) -> str:
    condition = " AND ".join(f"s.{key} = {table}.{key}" for key in map(quoted, keys))
    return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} s WHERE {condition})"


def _insert_from_staging_sql(
    staging_table: str, table: str, column_names: Sequence[str]
) -> str:
    column_list = ", ".join(map(quoted, column_names))
    return (
        f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
    )
