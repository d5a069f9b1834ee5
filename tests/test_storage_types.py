"""Tests for column profiling, type inference and type conversion."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from ratebook.operators.columns import clean_text_columns, normalize_column_names
from ratebook.operators.storage_types import (
    conform_to_schema,
    infer_column_types,
    infer_ddl,
    infer_sql_types,
    storage_schema,
)
from tests.helpers import make_df, collect_sorted_rows, settings

# All identification numbers are synthetic.
BOUNDARY_CASES = {
    "RUC_CLIENTE bigint": ([9900000000001], "VARCHAR(20)"),
    "estructura int": ([1, 2], "VARCHAR(20)"),
    "Cedula string": (["0" * 21], "VARCHAR(21)"),
    "pasaporte string": (["x" * 4001], "VARCHAR(MAX)"),
    "identificacion decimal(30,0)": ([Decimal("1" * 25)], "VARCHAR(25)"),
    "FECHA_CARGA_2 int": ([1], "DATETIME"),
    "day date": ([date(2024, 1, 1)], "DATETIME"),
    "byte int": ([0, 255], "TINYINT"),
    "no_integers bigint": ([], "TINYINT"),
    "signed int": ([-1, 1], "SMALLINT"),
    "short int": ([-32768, 32767], "SMALLINT"),
    "wider int": ([0, 32768], "INT"),
    "widest bigint": ([0, 2**31], "BIGINT"),
    "hidden_digits double": ([1.2345, 10.5], "DECIMAL(10,2)"),
    "four_places double": ([-10.1234, math.nan, math.inf], "DECIMAL(10,4)"),
    "large double": ([123456789.125], "DECIMAL(12,3)"),
    "carried double": ([99999999.99996], "DECIMAL(11,2)"),
    "huge double": ([1e40], "DECIMAL(43,2)"),
    "long_decimal decimal(38,6)": ([Decimal("1" * 20 + ".123449")], "DECIMAL(24,4)"),
    "no_fractions double": ([math.nan], "DECIMAL(10,2)"),
    "blank string": ([""], "VARCHAR(50)"),
    "`with.dot` string": (["📈" * 22], "VARCHAR(36)"),
    "longest_sized string": (["x" * 4000], "VARCHAR(4810)"),
    "too_long string": (["x" * 4001], "VARCHAR(MAX)"),
    "flag boolean": ([True], "VARCHAR(MAX)"),
    "items array<string>": ([["a", None]], "VARCHAR(MAX)"),
}


@pytest.fixture(scope="module")
def boundaries(spark):
    columns = [(values + [None] * 3)[:3] for values, _ in BOUNDARY_CASES.values()]
    return make_df(spark, ", ".join(BOUNDARY_CASES), list(zip(*columns)))


def test_infers_types_for_boundary_values(boundaries):
    inferred = [
        sql_type
        for _, sql_type in collect_sorted_rows(
            infer_column_types(boundaries), "ordinal", "sql_type"
        )
    ]
    assert dict(zip(BOUNDARY_CASES, inferred)) == {
        name: case[1] for name, case in BOUNDARY_CASES.items()
    }


def test_rows_conform_to_their_inferred_schema(boundaries):
    schema = storage_schema(infer_sql_types(boundaries))
    [row] = conform_to_schema(boundaries, schema).filter("flag = 'true'").collect()
    assert (row.RUC_CLIENTE, row.day) == ("9900000000001", datetime(2024, 1, 1))
    assert (row.hidden_digits, row.huge, row.FECHA_CARGA_2) == (
        Decimal("1.23"),
        None,
        None,
    )
    assert row["items"] == '["a",null]'


def test_generates_create_table_ddl(spark):
    df = make_df(spark, "`a]b` int, nombre string", [(1, "x")])
    assert infer_ddl(df, "dbo", "tasas").first().ddl.split("\n") == [
        "CREATE TABLE [dbo].[TASAS] (",
        "    [A]]B] TINYINT NULL,",
        "    [NOMBRE] VARCHAR(11) NULL",
        ");",
    ]


def test_rounds_half_away_from_zero_using_decimal_representation(spark):
    df = make_df(spark, "x double", [(1.005,), (-2.675,), (0.004999,), (math.nan,)])
    actual = collect_sorted_rows(
        conform_to_schema(df, storage_schema({"X": "DECIMAL(10,2)", "absent": "INT"}))
    )
    assert actual == [
        (None, None),
        *((Decimal(text), None) for text in ("-2.68", "0", "1.01")),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("schema", "value", "declared"),
    [
        ("x string", "abcd", "VARCHAR(3)"),
        ("x int", 256, "TINYINT"),
        ("x int", 40000, "SMALLINT"),
        ("x double", 1e8, "DECIMAL(10,2)"),
    ],
)
def test_rejects_value_that_overflows_declared_type(
    spark, ansi, schema, value, declared
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="does not fit"):
            conform_to_schema(
                make_df(spark, schema, [(value,)]), storage_schema({"x": declared})
            ).collect()


def test_rejects_unknown_columns_and_unsupported_types(spark):
    with pytest.raises(ValueError, match="no columns named"):
        conform_to_schema(
            make_df(spark, "x int, y int", []), storage_schema({"x": "INT"})
        )
    with pytest.raises(ValueError, match="Unsupported"):
        storage_schema({"x": "GEOGRAPHY"})


def test_clean_text_columns_changes_only_string_columns(spark):
    df = make_df(
        spark, "`a.b` string, n double, items array<string>", [(" x* ", 1.5, [" x* "])]
    )
    assert collect_sorted_rows(clean_text_columns(df)) == [("X", 1.5, (" x* ",))]


def test_normalizes_column_names_and_rejects_empty_or_duplicate_results(spark):
    df = make_df(spark, "`% anual` int, `Tasa Máx. 2` int", [(1, 2)])
    assert normalize_column_names(df).columns == ["ANUAL", "TASA_MAX"]
    for invalid_schema in ("Valor1 int, Valor2 int", "`2024` int"):
        with pytest.raises(ValueError, match="empty or repeated"):
            normalize_column_names(make_df(spark, invalid_schema, []))
