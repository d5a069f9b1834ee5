"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.frames import unwrap_struct
from ratebook.llm.jaccard_join import drop_near_duplicates
from ratebook.llm.language_id import fit_language_identifier, identify_languages
from ratebook.llm.mixing import sample_mixture, with_tokens_and_topic
from ratebook.llm.packing import pack_pieces
from ratebook.llm.queries import (
    MIX_KEEP_SHARE,
    MIX_TARGETS,
    SEQUENCE_TOKENS,
    tokenize_with_production_vocab,
    read_corpus_table,
)
from ratebook.llm.substring_dedup import remove_repeated_passages
from ratebook.scratch import new_scratch_path


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in a ``row`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows with a null ``lang`` and duplicate rows are classified by their text like any other row.
    """
    classified_df = identify_languages(
        _wrap_rows(docs, "text"), fit_language_identifier(docs)
    )
    return unwrap_struct(classified_df.filter(~F.col("rejected")), "row")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Rows with no words or no id are never grouped and are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document, and drop documents this empties.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    wrapped_df = _wrap_rows(docs, "doc_id", "text")
    # The text is replaced below, so blank the nested copy to avoid shuffling it twice.
    row_without_text = F.col("row").withField("text", F.lit(""))
    cleaned_df = remove_repeated_passages(
        wrapped_df.withColumn("row", row_without_text), window=50
    )
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    retained_df = cleaned_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return unwrap_struct(
        retained_df.withColumn("n_chars", n_chars), "row", "text", "n_chars"
    )


def sample_to_target_mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Draw a sample balanced by source, language and topic, treating null as its own category."""
    enriched_df = with_tokens_and_topic(
        _wrap_rows(docs, "doc_id", "text", "source", "lang")
    )
    return unwrap_struct(
        sample_mixture(enriched_df, MIX_TARGETS, MIX_KEEP_SHARE).filter("sampled"),
        "row",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence."""
    return pack_pieces(tokenize_with_production_vocab(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", sample_to_target_mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results are written to new directories under ``output_dir``, or under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
