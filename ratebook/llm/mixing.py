"""Sample a corpus to match target token shares across multiple columns using raking.

Iterative proportional fitting (IPF) rescales the weights for each column in turn until the sample's
expected token counts meet all targets. Documents are sampled without replacement, so probabilities
are capped at 1 and other cells with the same value absorb the shortfall.

The fit runs on a contingency table with one cell per combination of values, which grows with the
corpus. Small tables are raked in a single task; larger ones use distributed aggregations and joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.balance import join_skewed_aggregate
from ratebook.llm.arrays import as_struct
from ratebook.llm.frames import (
    map_texts,
    hash_to_uniform,
    unique_column_name,
    with_struct_fields,
)
from ratebook.llm.words import split_words
from ratebook.scratch import materialize, new_scratch_path

MAX_ROUNDS = 1_000
TOLERANCE = 1e-7
MAX_WEIGHT = 1e9

# Maximum cell counts for single-task raking and for a broadcast join. Neither affects the result.
ONE_TASK_CELLS = 1_000_000
BROADCAST_CELLS = 200_000

# A level is this prefix plus the value as a string. Nulls and values without a target map to "".
LEVEL_PREFIX = "="

# Shorter words are mostly function words, which carry little topic information.
TOPIC_WORD_BYTES = 7


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to each value's token count raised to ``exponent``.

    An exponent of 1 preserves the corpus distribution and 0 makes it uniform. Every value,
    including null, gets its own target.
    """

    exponent: float


Target = Mapping[str, float] | TemperedTarget


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``sampled`` flag to each document.

    Args:
        documents: rows with ``doc_id``, ``n_tokens`` and the columns named in ``targets``. Input
            columns are preserved unless an output column has the same name.
        targets: for each column, the target share of sampled tokens per value, keyed by the value
            as a string. Any remaining share goes to all other values combined, including null.
        keep_share: the fraction of all tokens to sample.
        seed: selects a different sample with the same probabilities.

    A value with too few tokens to meet its target is fully sampled, and the shortfall is
    redistributed proportionally. Conflicting targets yield a compromise. Null or negative token
    counts are treated as 0. Sampling hashes ``doc_id``, so rows with the same id, or with null
    ids, get the same random value.
    """
    tokens = F.greatest(F.col("n_tokens"), F.lit(0))
    keys = [unique_column_name(documents, f"level_{i}") for i in range(len(targets))]
    targets_by_key = dict(zip(keys, map(_key_target_by_level, targets.values())))
    keyed = documents.withColumns(
        dict(zip(keys, map(_level, targets, targets_by_key.values())))
    )
    cells = materialize(
        keyed.groupBy(*keys).agg(F.sum(tokens).cast("double").alias("tokens"))
    )

    n_cells = cells.count()
    fitted_col = unique_column_name(documents, "fitted")
    rake_cells = _rake_in_one_task if n_cells <= ONE_TASK_CELLS else _rake_by_joins
    fitted = rake_cells(cells, targets_by_key, keep_share).withColumnRenamed(
        "probability", fitted_col
    )
    if n_cells <= BROADCAST_CELLS:
        joined = keyed.join(F.broadcast(fitted), keys, "left")
    else:
        joined = join_skewed_aggregate(keyed, fitted, keys, "left")
    is_sampled = hash_to_uniform(F.lit(seed), "doc_id") < F.col(fitted_col)
    output_cols = {"probability": F.col(fitted_col), "sampled": is_sampled}
    return joined.withColumns(output_cols).drop(*keys, fitted_col)


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    shares: Sequence[np.ndarray],
    keep_share: float,
) -> np.ndarray:
    """Fit cell sampling probabilities from token counts and per-column levels and target shares."""
    budget = keep_share * tokens.sum()
    token_targets = [
        _allocate_budget(share, np.bincount(level, tokens, len(share)), budget)
        for level, share in zip(levels, shares)
    ]
    weights = np.full(len(tokens), float(keep_share))
    for _ in range(MAX_ROUNDS):
        error = 0.0
        for level, target in zip(levels, token_targets):
            expected = np.bincount(level, tokens * np.minimum(weights, 1), len(target))
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            # Use relative error so that levels with a small share of the budget also converge.
            error = max(error, np.abs(factors - 1).max())
            weights = np.minimum(weights * factors[level], MAX_WEIGHT)
        if error <= TOLERANCE:
            break
    return np.minimum(weights, 1)


def with_tokens_and_topic(documents: DataFrame, n_topics: int = 8) -> DataFrame:
    """Derive ``n_tokens`` and ``topic`` from the text, replacing any columns with those names.

    Tokens are words. The vocabulary is hashed into ``n_topics`` buckets, and a text's topic is the
    most frequent bucket among its long words, so texts with similar vocabulary share a topic. This
    is a proxy for a real topic label, and is null for texts without long words.
    """
    compute_stats = partial(_tokens_and_topic, n_topics=n_topics)
    return with_struct_fields(
        documents, map_texts(compute_stats, "n_tokens long, topic long", "text")
    )


def _tokens_and_topic(texts: pa.Array, n_topics: int) -> pa.StructArray:
    words = split_words(texts)
    is_long = words.stop - words.start >= TOPIC_WORD_BYTES
    flat_indices = words.text[is_long] * n_topics + words.hashes()[is_long] % n_topics
    topic_counts = np.bincount(flat_indices, minlength=len(texts) * n_topics).reshape(
        -1, n_topics
    )
    topic = pa.array(topic_counts.argmax(axis=1), mask=~topic_counts.any(axis=1))
    return as_struct(n_tokens=words.counts, topic=topic)


def _key_target_by_level(target: Target) -> Target:
    """Validate explicit target shares and key them by level. Tempered targets are unchanged."""
    if isinstance(target, TemperedTarget):
        return target
    remainder = 1.0 - sum(target.values())
    if min(target.values(), default=0) < 0 or remainder < -TOLERANCE:
        raise ValueError(
            f"Shares must not be negative or add up to more than 1: {target}"
        )
    shares_by_level = {
        f"{LEVEL_PREFIX}{value}": float(share) for value, share in target.items()
    }
    return shares_by_level | {"": remainder if remainder > TOLERANCE else 0.0}


def _level(name: str, target: Target) -> Column:
    """Map a column's value to its level, which is never null so it can serve as a join key."""
    level = F.concat(F.lit(LEVEL_PREFIX), F.col(name).cast("string"))
    has_target = (
        level.isNotNull()
        if isinstance(target, TemperedTarget)
        else level.isin(list(target))
    )
    return F.when(has_target, level).otherwise("")


def _rake_in_one_task(
    cells: DataFrame, targets: Mapping[str, Target], keep_share: float
) -> DataFrame:
    """Run :func:`rake` in a single task and return each cell's levels and ``probability``."""
    keys = list(targets)

    def fit_probabilities(table: pa.Table) -> pa.Table:
        table = table.sort_by([(key, "ascending") for key in keys])
        tokens = table["tokens"].to_numpy()
        levels = []
        shares = []
        for key, target in targets.items():
            encoded = table[key].combine_chunks().dictionary_encode()
            levels.append(np.array(encoded.indices, np.int64))
            if isinstance(target, TemperedTarget):
                sums = np.bincount(levels[-1], tokens)
                shares.append(np.power(sums, target.exponent, out=sums, where=sums > 0))
            else:
                shares.append(
                    np.array(
                        [target[level] for level in encoded.dictionary.to_pylist()]
                    )
                )
        probabilities = pa.array(rake(tokens, levels, shares, keep_share))
        return table.select(keys).append_column("probability", probabilities)

    schema = ", ".join([*(f"{key} string" for key in keys), "probability double"])
    return materialize(cells.groupBy().applyInArrow(fit_probabilities, schema))


def _rake_by_joins(
    cells: DataFrame, targets: Mapping[str, Target], keep_share: float
) -> DataFrame:
    """Run the steps of :func:`rake` as distributed joins, for tables too large for one task."""
    spark = cells.sparkSession
    budget = keep_share * cells.agg(F.sum("tokens")).first()[0]
    margins = {
        key: _compute_token_targets(cells, key, target, budget)
        for key, target in targets.items()
    }
    probability = F.least("weight", F.lit(1.0))
    factor = F.when(
        F.col("expected") > 0, F.col("wanted") / F.col("expected")
    ).otherwise(1.0)
    weight = F.least(F.col("weight") * factor, F.lit(MAX_WEIGHT)).alias("weight")
    error = F.greatest("error", F.abs(factor - 1)).alias("error")

    # Alternate between two scratch paths. Checkpoints would accumulate and would propagate the
    # optimizer's size estimate, which is squared by every join.
    scratch_paths = cycle([new_scratch_path(spark), new_scratch_path(spark)])
    cells = cells.withColumn("weight", F.lit(float(keep_share)))
    for _ in range(MAX_ROUNDS):
        cells = cells.withColumn("error", F.lit(0.0))
        for (key, margin), path in zip(margins.items(), scratch_paths):
            sums = cells.groupBy(key).agg(
                F.sum(F.col("tokens") * probability).alias("expected")
            )
            scaled = join_skewed_aggregate(cells, sums.join(margin, key), [key])
            scaled = scaled.select(*targets, "tokens", weight, error)
            scaled.write.parquet(path, mode="overwrite")
            cells = spark.read.schema(scaled.schema).parquet(path)
        if cells.agg(F.max("error")).first()[0] <= TOLERANCE:
            break
    return cells.select(*targets, probability.alias("probability"))


def _compute_token_targets(
    cells: DataFrame, key: str, target: Target, budget: float
) -> DataFrame:
    """Compute each level's target token count (``wanted``), as in :func:`_allocate_budget`."""
    available = F.col("available")
    share = F.col("share")
    if isinstance(target, TemperedTarget):
        shares = F.when(
            available > 0, F.pow(available, float(target.exponent))
        ).otherwise(0.0)
    else:
        shares = F.map_from_arrays(F.lit(list(target)), F.lit(list(target.values())))[
            F.col(key)
        ]
    margin = cells.groupBy(key).agg(F.sum("tokens").alias("available"))
    margin = materialize(margin.withColumn("share", shares))

    scale = 0.0
    while True:
        is_capped = share * scale > available
        sums = F.sum(F.when(is_capped, available).otherwise(0.0)), F.sum(
            F.when(~is_capped, share)
        )
        capped_tokens, uncapped_share = margin.agg(*sums).first()
        if not uncapped_share or (budget - capped_tokens) / uncapped_share <= scale:
            return margin.select(key, F.least(share * scale, available).alias("wanted"))
        scale = (budget - capped_tokens) / uncapped_share


def _allocate_budget(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by share, capping at ``available`` and redistributing excess pro rata."""
    allocated = np.zeros(len(shares))
    is_active = shares > 0
    while is_active.any():
        remaining = budget - allocated[~is_active].sum()
        allocated[is_active] = remaining * shares[is_active] / shares[is_active].sum()
        is_capped = allocated > available
        if not is_capped.any():
            break
        allocated[is_capped], is_active[is_capped] = available[is_capped], False
    return allocated
