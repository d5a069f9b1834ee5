"""Classify URLs with rules, falling back to logistic regression on character n-grams.

Classification uses only column expressions and a Spark ML model, applied map-side: nothing is
shuffled, and no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.csv
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.frames import bounded_sample, unwrap_struct

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 2**16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path in one, such as ``example.com/en/``."""
        return self.host + self.path


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Load a small seed dataset of synthetic URLs, with ``url`` and ``verdict`` columns.

    Blocked examples cover gambling, drug and adult shops, trackers, link farms, piracy and phishing.
    """
    path = Path(__file__).parent / "labelled" / "urls.csv"
    return spark.createDataFrame(pyarrow.csv.read_csv(path))


def fit_url_model(
    labelled_df: DataFrame, max_labels: int = 100_000, regularization: float = 1e-4
) -> LogisticRegressionModel | None:
    """Train on at most ``max_labels`` distinct (``url``, ``verdict``) pairs, sampled by hash.

    Rows with a null URL or a verdict other than allow or block are ignored. Returns None if no
    training rows remain.
    """
    valid_df = (
        labelled_df.select("url", "verdict")
        .dropna()
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    sample_df = bounded_sample(valid_df.distinct(), max_labels, "url", "verdict")
    if sample_df.isEmpty():
        return None
    label = (F.col("verdict") == BLOCK).cast("double")
    train_df = _with_features(
        sample_df.select(label.alias("label"), *_parse_host_and_path())
    )
    estimator = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=30
    )
    return estimator.fit(train_df)


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    model: LogisticRegressionModel | None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The
    matching rule with the longest name takes precedence, with ties broken by list order. If no rule
    matches, ``rule`` is null and the model's prediction is used; without a model the URL is allowed.
    Rows are classified independently. Output columns overwrite any with the same name, and other
    columns are preserved.
    """
    parsed_df = df.select(F.struct("*").alias("row"), *_parse_host_and_path())
    if model is None:
        scored_df = parsed_df.withColumn("block_probability", F.lit(0.0))
    else:
        scored_df = model.transform(_with_features(parsed_df))
        scored_df = scored_df.withColumn(
            "block_probability", vector_to_array("probability")[1]
        )

    fallback_name = F.lit(None).cast("string")
    fallback_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    rules_by_priority = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = (F.when(_matches_rule(rule), rule.name) for rule in rules_by_priority)
    rule_verdicts = (
        F.when(_matches_rule(rule), rule.verdict) for rule in rules_by_priority
    )
    classified_df = scored_df.withColumns(
        {
            "rule": F.coalesce(*rule_names, fallback_name),
            "verdict": F.coalesce(*rule_verdicts, fallback_verdict),
        }
    )
    return unwrap_struct(
        classified_df, "row", "host", "path", "rule", "verdict", "block_probability"
    )


def _parse_host_and_path() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    return [
        host.alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ]


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
    return matches_host & F.col("path").startswith(rule.path)


def _ngrams(col_name: str, length: int) -> Column:
    """Extract host or path n-grams with boundary markers, each prefixed with the column name."""
    text = F.concat(F.lit("^"), F.lower(col_name), F.lit("$"))
    # A lookahead finds overlapping n-grams in one pass; each substring call would rescan the text.
    ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(col_name), ngram))


def _with_features(parsed_df: DataFrame) -> DataFrame:
    """Add ``features``: an L2-normalized binary vector of hashed ``host`` and ``path`` n-grams."""
    ngrams = F.concat(
        *(_ngrams(col_name, n) for col_name in ("host", "path") for n in NGRAM_LENGTHS)
    )
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, binary=True, inputCol="ngrams", outputCol="hashed"
    )
    hashed_df = hashing_tf.transform(parsed_df.withColumn("ngrams", ngrams))
    return Normalizer(inputCol="hashed", outputCol="features").transform(hashed_df)
