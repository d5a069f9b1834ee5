"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = {
    "aa": "ka lo mi nu ta ri po se".split(),
    "bb": "sch ürg ent wach öff zig brü keit".split(),
    "cc": "ção lhe que inh dez vão nhe eux".split(),
}

# Column names that the operators use for output or intermediate results.
CLASHING_COLUMNS = """bucket cell copy doc draw fields fitted group item keys later_id piece place repeats
    repeats_of row value weight""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " two\twords\n",
    "12 345 -- 6",
    "no\u00a0break\u2003here \x1c\x85 \x00 🙂 İß",
    "again " * 70,
    "x" * 100_000,
]


def generate_text(seed, n_words, language="aa"):
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace up to ``n_edits`` randomly chosen words with placeholder words."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["xa", "xo", "xu"])
    return " ".join(words)


def create_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text, ...) tuples, plus clashing columns."""
    documents = make_df(spark, "documents", list(rows)).repartition(3)
    return with_clashing_columns(documents)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def assert_extra_columns_preserved(rows):
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"mine"}


def read_sample_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql_path):
    """Run a SQL file against ``documents`` in DuckDB and return the result rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.sql(sql_path.read_text(encoding="utf-8")).fetchall()
