"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.plans.statements import resolve_dependencies
from ratebook.sources.datasets import SCHEMAS


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Dicts may omit columns.

    ``schema`` is either a dataset name or a DDL string.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from ``schema`` and ``rows``; see :func:`make_arrow_table`."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def write_tables(data_dir, **tables):
    """Write every dataset to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def create_mail_queue(database, name):
    """Create an empty mail queue table, which is normally created by an external system."""
    columns = ("NOMBRE_PERSONA", "USUARIO_PERSONA", "ASUNTO_CORREO", "CUERPO_CORREO")
    varchar_ddl = ", ".join(f"{column} VARCHAR(4000)" for column in columns)
    columns_ddl = f"{varchar_ddl}, ENVIADO INT, FECHA_INGRESO_EN_COLA TIMESTAMP"
    database.transact([f"CREATE TABLE {name} ({columns_ddl})"])


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    results = dict(df.select("position", column_fn(df["value"])).collect())
    return [results[position] for position in range(len(values))]


def _to_tuples(value):
    if isinstance(value, dict):
        return tuple(map(_to_tuples, value.values()))
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if value is None or value != value:
        return 0, repr(value)
    return 1, float(f"{value:.9g}") if isinstance(value, float) else value


def collect_sorted_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        map(_to_tuples, table.select(columns or table.column_names).to_pylist()),
        key=_sort_key,
    )


def _values_match(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(_to_tuples, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\ngot    {actual_row!r:.900}\nwanted {expected_row!r:.900}"
    assert len(actual) == len(expected)


class DuckDbRunner:
    """Runs SQL statements in DuckDB over a data directory, materializing each result for reuse."""

    def __init__(self, data_dir, statements):
        self.statements = statements
        self.connection = duckdb.connect()
        for name in SCHEMAS.keys() - statements.keys():
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )

    def __getitem__(self, name):
        for step in [*resolve_dependencies(name, self.statements), name]:
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {self.statements[step]}"
            )
        return self.connection.sql(f"FROM {name}").to_arrow_table()

    def assert_matches(self, name, actual_df):
        expected = self[name]
        assert actual_df.columns == expected.column_names
        assert_same_rows(collect_sorted_rows(actual_df), collect_sorted_rows(expected))
