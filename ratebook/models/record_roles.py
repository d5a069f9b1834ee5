"""Classification of record roles by content, so that pages with shifted rows can be labelled.

Accepted pages provide the training labels, since their roles follow from row positions. A naive
Bayes model learns the words and value patterns of each role, without using position as a feature.
"""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.numbers import read_number
from ratebook.layout import STANDARD_LAYOUT, Layout
from ratebook.operators.bulletins import parse_rates
from ratebook.operators.records import find_rate_records, first_value, deduplicate_pages
from ratebook.scratch import materialize

DEFAULT_ROLE = "note"
N_HASHED_FEATURES = 2**15

# The model's only inputs: the first value's type, the key, and the values with digits masked.
CONTENT = ["opening", "key", "values"]


def _role_from_layout(layout: Layout) -> Column:
    positions = layout.positions
    row_idx = F.col("record.row_idx")
    in_maximum = F.col("table_idx") == layout.maximum_table
    header_idx = F.when(in_maximum, positions.maximum_header).otherwise(
        positions.reference_header
    )
    return (
        F.when(in_maximum & (row_idx == 0), "heading")
        .when(row_idx == header_idx, "header")
        .when(~in_maximum & (row_idx == positions.term_pairs), "term_pairs")
        .when(~in_maximum & (row_idx == positions.other_pairs), "other_pairs")
        .when(
            (row_idx >= header_idx + layout.header_gap)
            & (F.col("opening") == "number"),
            "rate",
        )
        .otherwise(DEFAULT_ROLE)
    )


def _feature_tokens() -> Column:
    """Tokenize ``CONTENT``, masking digits and prefixing each word with the first value's type."""

    def tokenize(col_name: str) -> Column:
        masked = F.regexp_replace(F.lower(col_name), "[0-9]", "9")
        words = F.regexp_extract_all(masked, F.lit(r"[\p{L}\p{M}]+|9+|%"), 0)
        return F.transform(
            words, lambda word: F.concat_ws(" ", "opening", F.lit(col_name), word)
        )

    return F.concat(F.array("opening"), tokenize("key"), tokenize("values"))


def _labelled_records(pages: DataFrame, layout: Layout) -> DataFrame:
    rate_records = find_rate_records(
        pages.select("page_id", "fetched_at", "html"), layout
    )
    tables = [
        F.struct(F.lit(index).alias("table_idx"), F.col(side).alias("records"))
        for side, index, _ in layout.rate_tables
    ]
    both_tables = F.array(*tables).alias("both")
    record = F.col("record")
    first = F.col("first")
    first_value_type = (
        F.when(first.isNull(), "none")
        .when(read_number(first).isNull(), "text")
        .otherwise("number")
    )
    values = F.regexp_replace(F.array_join(record["texts"], " "), "[0-8]", "9")
    return (
        materialize(
            deduplicate_pages(
                parse_rates(rate_records, layout), "fetched_at", "reason", both_tables
            )
        )
        .select("page_id", "fetched_at", "reason", F.inline("both"))
        .withColumn("record", F.explode("records"))
        .withColumn("first", first_value(record, layout))
        .withColumns(
            {"opening": first_value_type, "key": record["concepto"], "values": values}
        )
        .withColumn("known_role", F.when(F.isnull("reason"), _role_from_layout(layout)))
        .select(
            "page_id",
            "fetched_at",
            "table_idx",
            "record.row_idx",
            "known_role",
            *CONTENT
        )
    )


def _fit_and_predict(examples: DataFrame, records: DataFrame) -> DataFrame:
    """Train on examples with ``known_role`` and ``count``; add ``predicted_role`` to records."""
    if examples.isEmpty():
        return records.withColumn("predicted_role", F.lit(DEFAULT_ROLE))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="known_role", outputCol="label"),
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=N_HASHED_FEATURES
            ),
            NaiveBayes(
                smoothing=0.001,
                weightCol="count",
                rawPredictionCol="",
                probabilityCol="",
            ),
        ]
    )
    indexer, hasher, model = pipeline.fit(
        examples.withColumn("terms", _feature_tokens())
    ).stages
    scored = model.transform(
        hasher.transform(records.withColumn("terms", _feature_tokens()))
    )
    role = F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int"))
    return scored.withColumn("predicted_role", role)


def predict_record_roles(
    pages: DataFrame, train_before: datetime, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Train on accepted pages fetched before ``train_before`` and label all later pages' records.

    Records repeat across pages, so training examples are deduplicated and weighted by count.
    ``known_role`` is null on rejected pages. With no training data, ``DEFAULT_ROLE`` is predicted.
    """
    records = _labelled_records(pages, layout)
    is_training = F.col("fetched_at") < F.lit(train_before.isoformat()).cast(
        "timestamp_ntz"
    )
    training = records.filter(is_training & F.isnotnull("known_role"))
    examples = materialize(training.groupBy("known_role", *CONTENT).count())
    predictions = _fit_and_predict(examples, records.filter(~is_training))
    return predictions.select(
        "page_id", "table_idx", "row_idx", "known_role", "predicted_role"
    )
