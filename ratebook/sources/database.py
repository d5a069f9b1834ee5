"""SQL identifier quoting, type mapping and operations that Spark's JDBC source does not support."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from ratebook.operators.storage_types import (
    COUNTS_UTF16_KEY,
    MAX_PRECISION,
    NOT_NULL,
    SQL_TYPE_KEY,
    get_sql_types,
    parse_sql_type,
)

BATCH_SIZE = 10_000

# Storage types use SQL Server names. Map them to the closest equivalents in other dialects.
TYPE_NAMES = {
    "derby": {"TINYINT": "SMALLINT", "DATETIME": "TIMESTAMP", "VARCHAR(MAX)": "CLOB"},
    "postgresql": {
        "TINYINT": "SMALLINT",
        "DATETIME": "TIMESTAMP",
        "VARCHAR(MAX)": "TEXT",
    },
}
DERBY_MAX_PRECISION = 31

# The SQLSTATE that Derby raises when a database is dropped successfully.
DATABASE_DROPPED_SQLSTATE = "08006"


def quoted(name: str) -> str:
    """Quote and escape a SQL identifier. All identifiers are normalized to upper case."""
    return '"' + name.upper().replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A SQL database. Its JDBC driver must be on Spark's classpath.

    Attributes:
        spark: the session used for reads and writes.
        url: the JDBC URL.
        schema: the schema containing the tables, or None for the connection's default.
        properties: connection properties, such as ``user`` and ``password``.
        table_names: a mapping from job table names to database table names, where they differ.
        connections: the maximum number of connections per read or write.
        batch_size: the number of rows per insert batch.
    """

    spark: SparkSession
    url: str
    schema: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    batch_size: int = BATCH_SIZE

    def qualified(self, table: str) -> str:
        """Return the quoted table name, qualified with the schema if one is set."""
        return ".".join(quoted(part) for part in (self.schema, table) if part)

    @property
    def product(self) -> str:
        """The database product name from the JDBC URL."""
        return self.url.split(":")[1]

    def nearest_type(self, sql_type: str) -> str:
        """Return this database's closest storage type that can hold values of ``sql_type``."""
        if sql_type.endswith(NOT_NULL):
            return self.nearest_type(sql_type.removesuffix(NOT_NULL)) + NOT_NULL
        (name, sizes), is_derby = parse_sql_type(sql_type), self.product == "derby"
        if name == "DECIMAL" and sizes[0] > (
            DERBY_MAX_PRECISION if is_derby else MAX_PRECISION
        ):
            return "FLOAT"
        if name == "VARCHAR" and sizes and is_derby:
            # Derby measures length in UTF-16 code units, and a character can take two.
            return f"VARCHAR({2 * sizes[0]})"
        return sql_type.upper()

    def definition(self, schema: StructType) -> str:
        """Build the ``CREATE TABLE`` column definitions for a storage schema."""
        type_map = TYPE_NAMES.get(self.product, {})
        columns = (
            (name, *dtype.partition(NOT_NULL))
            for name, dtype in get_sql_types(schema).items()
        )
        return ", ".join(
            f"{quoted(name)} {type_map.get(dtype, dtype)}{constraint}"
            for name, dtype, constraint, _ in columns
        )

    def stored_schema(self, name: str) -> StructType:
        """Return a table's storage schema, including constraints that Spark types omit."""
        table = self.qualified(name)
        schema = self.reader().option("dbtable", table).load().schema
        with self._connect() as connection:
            query = f"SELECT * FROM {table} WHERE 1 = 0"
            with closing(
                connection.createStatement().executeQuery(query)
            ) as result_set:
                metadata = result_set.getMetaData()
                for index, column in enumerate(schema, start=1):
                    type_name = metadata.getColumnTypeName(index).upper()
                    sql_type = column.dataType.simpleString()
                    if "CHAR" in type_name:
                        sql_type = f"VARCHAR({metadata.getPrecision(index)})"
                    elif type_name == "TINYINT":
                        sql_type = type_name
                    sql_type += "" if metadata.isNullable(index) else NOT_NULL
                    counts_utf16 = self.product == "derby" or type_name.startswith("N")
                    column.metadata = {
                        SQL_TYPE_KEY: sql_type,
                        COUNTS_UTF16_KEY: counts_utf16,
                    }
        return schema

    def reader(self) -> DataFrameReader:
        """Return a JDBC reader. The caller must set the ``dbtable`` or ``query`` option."""
        return self.spark.read.format("jdbc").options(
            **self.properties,
            url=self.url,
            fetchsize=self.batch_size,
            preferTimestampNTZ=True,
            # Derby cannot compare CLOB values.
            pushDownPredicate=self.product != "derby",
        )

    def _connect(self) -> closing:
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def has_table(self, name: str) -> bool:
        """Check the catalog for a table. Lookup failures raise instead of returning False."""
        with self._connect() as connection:
            catalog = connection.getMetaData()
            pattern = name.upper().replace("_", catalog.getSearchStringEscape() + "_")
            schema = self.schema.upper() if self.schema else connection.getSchema()
            with closing(catalog.getTables(None, schema, pattern, None)) as result_set:
                return result_set.next()

    def numbers(self, query: str) -> list[int]:
        """Run a query that returns a single row of integers. NULL is read as 0."""
        with self._connect() as connection:
            with closing(connection.createStatement().executeQuery(query)) as row:
                row.next()
                return [
                    row.getLong(i + 1)
                    for i in range(row.getMetaData().getColumnCount())
                ]

    def transact(
        self,
        statements: Sequence[str],
        expected_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Run statements in one transaction.

        Roll back if a statement in ``expected_counts`` affects an unexpected number of rows.
        """
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    n_rows = connection.createStatement().executeUpdate(statement)
                    if n_rows != (expected_counts or {}).get(statement, n_rows):
                        raise RuntimeError(
                            f"An unexpected {n_rows} rows changed by: {statement}"
                        )
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@contextmanager
def private_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database for trial loads, and drop it on exit.

    The database is embedded and visible only to this process, so it requires a local session.
    """
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:ratebook{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").transact([])
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").transact([])
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DATABASE_DROPPED_SQLSTATE:
                raise
