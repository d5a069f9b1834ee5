"""Cluster misspelt variants of segment names, and sources that publish identical tables.

Both assign match keys that two items share if and only if they match. Edges are built from shared
keys, which avoids pairwise comparison. Each key is a set fingerprint: the XOR of the members'
hashes, which is order-independent and can be computed incrementally.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.balance import join_skewed_aggregate
from ratebook.functions.text import skeleton
from ratebook.operators.components import connected_components, build_shared_key_edges
from ratebook.scratch import materialize
from ratebook.targets import SEGMENT_RATES

# The hash seed for each 64-bit half of a 128-bit fingerprint.
FINGERPRINT_SEEDS = {"upper_bits": 1, "lower_bits": 2}


def _with_group_id(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``group_id``: the smallest node in the row's connected component, possibly its own."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    joined = df.join(components, node_col, "left")
    return joined.withColumn("group_id", F.coalesce("component", node_col)).drop(
        "component"
    )


def _one_edit_patterns(skeletons: DataFrame) -> DataFrame:
    """Fingerprint each skeleton (normalized name) with a wildcard at, and before, each letter.

    Two skeletons share a pattern if and only if they differ by one insertion or substitution. A
    pattern is a set of (position, letter) pairs, so all of a skeleton's patterns are derived from
    one running fingerprint, in time linear in its length.
    """
    node_window = Window.partitionBy("node")
    preceding_window = node_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def hash_letter(seed: int, shift: int = 0) -> Column:
        return F.xxhash64(F.lit(seed), F.col("position") + shift, "letter")

    def hash_substitution_pattern(seed: int) -> Column:
        return (
            F.bit_xor(hash_letter(seed)).over(node_window).bitwiseXOR(hash_letter(seed))
        )

    def hash_insertion_pattern(seed: int) -> Column:
        shifted_hash = F.bit_xor(hash_letter(seed, 1)).over(node_window)
        prefix_correction = F.bit_xor(
            hash_letter(seed, 1).bitwiseXOR(hash_letter(seed))
        ).over(preceding_window)
        return shifted_hash.bitwiseXOR(F.zeroifnull(prefix_correction))

    patterns = [
        F.struct(
            *(
                hash_pattern(seed).alias(half)
                for half, seed in FINGERPRINT_SEEDS.items()
            )
        )
        for hash_pattern in (hash_substitution_pattern, hash_insertion_pattern)
    ]
    letters_with_sentinel = F.array_append(F.split("letters", ""), "$")
    return (
        skeletons.select(
            "node", F.posexplode(letters_with_sentinel).alias("position", "letter")
        )
        .select("node", F.array(*patterns).alias("patterns"))
        .select("node", F.inline("patterns"))
    )


def segment_name_groups(stored: DataFrame, min_letters: int = 5) -> DataFrame:
    """Group stored segment names that differ by accents, footnotes or chains of one-letter typos.

    Typo matching applies only to names of at least ``min_letters`` letters. A group's
    ``canonical`` name is the one with the most rows.
    """
    name = F.col("segmento_credito")
    letters = F.col("letters")
    node_key = F.when(letters != "", letters).otherwise(F.concat(F.lit("="), name))
    names = materialize(
        stored.filter(name.isNotNull())
        .groupBy(name)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("letters", skeleton(name))
        .withColumn("node", F.md5(node_key))
    )
    candidates = (
        names.filter(F.length(letters) >= min_letters)
        .select("node", letters)
        .distinct()
    )
    edges = build_shared_key_edges(
        _one_edit_patterns(candidates), "node", list(FINGERPRINT_SEEDS)
    )
    members = _with_group_id(names, "node", edges)
    groups = members.groupBy("group_id").agg(
        F.min_by(name, F.struct(-F.col("n_rows"), name)).alias("canonical"),
        F.count("*").alias("group_size"),
    )
    enriched = join_skewed_aggregate(members, groups, ["group_id"])
    return enriched.select(name, "n_rows", "canonical", "group_size")


def mirror_source_groups(segments: DataFrame, min_rows: int = 3) -> DataFrame:
    """Group sources that published an identical table in any month, including transitive matches.

    Monthly tables of at least ``min_rows`` rows are compared by fingerprint, so their rows never
    need to be collected.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), "label", *SEGMENT_RATES.rates)).alias(half)
        for half, seed in FINGERPRINT_SEEDS.items()
    ]
    tables = materialize(
        segments.groupBy("source_id", "periodo").agg(
            F.count("*").alias("n_rows"), *fingerprint
        )
    )
    candidates = tables.filter(F.col("n_rows") >= min_rows)
    edges = build_shared_key_edges(
        candidates, "source_id", ["periodo", "n_rows", *FINGERPRINT_SEEDS]
    )
    members = _with_group_id(tables.select("source_id").distinct(), "source_id", edges)
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_skewed_aggregate(members, sizes, ["group_id"]).select(
        "source_id", "group_id", "group_size"
    )
