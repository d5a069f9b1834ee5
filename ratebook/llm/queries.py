"""Queries that apply the corpus operators to full tables with production parameters."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.embedding_dedup import find_near_duplicate_vectors
from ratebook.llm.frames import bounded_sample
from ratebook.llm.jaccard_join import find_near_duplicate_groups
from ratebook.llm.language_id import fit_language_identifier, identify_languages
from ratebook.llm.main_text import (
    extract_main_text,
    fit_content_weights,
    weakly_label_pages,
    build_seed_pages,
)
from ratebook.llm.mixing import TemperedTarget, sample_mixture, with_tokens_and_topic
from ratebook.llm.packing import pack_pieces
from ratebook.llm.quality import fit_quality_model, score_quality
from ratebook.llm.sharding import assign_shards
from ratebook.llm.substring_dedup import remove_repeated_passages
from ratebook.llm.tokens import tokenize_pieces
from ratebook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    build_seed_labels,
)
from ratebook.scratch import materialize

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Downweight large sources most strongly, and slightly upweight rare languages and topics.
MIX_TARGETS = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.7),
}
MIX_KEEP_SHARE = 0.6

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenize_with_production_vocab(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with ``TOKENIZER_FILE`` from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(documents, path, SEQUENCE_TOKENS, by_word=True)


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to a classifier.

    The classifier is trained on a Parquet table of ``url`` and ``verdict``, or on the seed labels.
    """
    labelled = (
        spark.read.parquet(labels_path) if labels_path else build_seed_labels(spark)
    )
    urls = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls, URL_RULES, fit_url_model(labelled)).drop("url")


def page_main_texts(
    spark: SparkSession, data_dir: str, sample_pages: int = 500
) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup.

    The weights are fitted on the seed pages plus sampled pages whose markup identifies the article.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    sample = bounded_sample(pages, sample_pages, "page_id")
    labelled = materialize(build_seed_pages(spark).union(weakly_label_pages(sample)))
    extracted = extract_main_text(pages, fit_content_weights(labelled))
    return extracted.select("page_id", "url", "text", "n_chars")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and assign each piece a position in a 2,048-token sequence."""
    pieces = tokenize_with_production_vocab(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its group and keep flag."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of similar byte size, partitioned by language, source and size.

    A document's size is its text's UTF-8 length plus one separator byte. Identical texts are
    colocated unless their group is too large.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("copy"),
    )
    shards = assign_shards(
        metadata, ["lang", "source", "size"], n_shards=n_shards, group="copy"
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality filter.

    Documents labelled good and not toxic are trusted; those labelled bad are negative examples.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    is_trusted = F.when(F.col("quality") == 0, False).when(is_good, True)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", is_trusted.alias("trusted")
    )
    scored = score_quality(documents, fit_quality_model(documents, labels))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_identifier(documents.filter(~F.col("held_out")))
    texts = documents.select("doc_id", "held_out", "text")
    return identify_languages(texts, model).drop("text")


def corpus_mix(
    spark: SparkSession, data_dir: str, keep_share: float = MIX_KEEP_SHARE
) -> DataFrame:
    """Return sampling probabilities and flags for a mix balanced by source, language and topic."""
    documents = with_tokens_and_topic(read_corpus_table(spark, data_dir, "documents"))
    metadata = materialize(documents.select("doc_id", *MIX_TARGETS, "n_tokens"))
    return sample_mixture(metadata, MIX_TARGETS, keep_share)


def similar_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.85, shingle_words: int = 4
) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, threshold, shingle_words)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the cleaned text's hash."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    # Match only whitespace that is not already a single space, so replacements are rare.
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
