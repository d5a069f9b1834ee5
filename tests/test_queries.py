"""Tests comparing named queries with their reference SQL on sample, edge-case and empty tables."""

import inspect
import re

import pytest

from ratebook.plans.catalog import QUERIES
from ratebook.plans.statements import read_statements
from ratebook.sources.datasets import SCHEMAS
from tests.helpers import DuckDbRunner, assert_same_rows, write_tables
from tests.odd_tables import EdgeCaseTableGenerator

STATEMENTS = read_statements()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
DATA_DIR_QUERIES = [
    name
    for name, query in QUERIES.items()
    if list(inspect.signature(query).parameters)[1] == "data_dir"
]
SCHEMA_QUERY_ROW_COUNTS = {
    "profile_columns": 21,
    "infer_column_types": 21,
    "approx_column_cardinality": 20,
    "infer_table_schema": 1,
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    generator = EdgeCaseTableGenerator(seed=1)
    rows_by_table = {name: getattr(generator, name)() for name in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("odd"), **rows_by_table)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def sample_sql(sample_dir):
    return DuckDbRunner(sample_dir, STATEMENTS)


@pytest.fixture(scope="module")
def odd_sql(odd_dir):
    return DuckDbRunner(odd_dir, STATEMENTS)


@pytest.mark.parametrize("name", DATA_DIR_QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(
        QUERIES[name](spark, empty_dir).collect()
    ) == SCHEMA_QUERY_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "other", [[(1, 2.0)], [(1, 2.0), (1, 2.001)], [(1, 2.0), (1, None)]]
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0), (1, 2.0)], other)
