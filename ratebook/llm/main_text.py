"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

The method is from Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation" (WWW 2009). A word's score is the fraction of words with the same features
that are labelled as content. A tag's penalty is proportional to the fraction of tags with the same
features that lie outside the content. A linear scan then finds the maximum-sum contiguous span.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.frames import bounded_sample, map_texts
from ratebook.llm.page_tokens import CONTENT_END, CONTENT_START, Token, tokenize_page

# Penalty for a tag that is never content. A word that is always content scores 1.
TAG_COST = 6.0

# Pseudocount for smoothing a feature tuple's content rate towards that of its parent prefix.
PRIOR_EXAMPLES = 1.0


@dataclass(frozen=True)
class ContentWeights:
    """Word and tag weights, keyed by feature tuple and by each of its prefixes."""

    weights: dict[tuple[str, ...], float]

    def score(self, token: Token) -> float:
        """Score by the longest known feature prefix: positive for words, negative for tags."""
        features = token.features
        while features and features not in self.weights:
            features = features[:-1]
        return self.weights[features] * (token.n_words or 1) if features else 0.0

    def main_text(self, page: str) -> str:
        """Return the best span's text, expanded to block boundaries, with whitespace collapsed."""
        tokens = tokenize_page(page)
        start, stop = find_max_subarray([self.score(token) for token in tokens])
        while 0 < start < stop and not tokens[start - 1].breaks_text:
            start -= 1
        while start < stop < len(tokens) and not tokens[stop].breaks_text:
            stop += 1
        text = "".join(
            " " if token.breaks_text else token.text for token in tokens[start:stop]
        )
        return " ".join(text.split())


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum slice, which is empty if no score is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, stop
        elif running_sum > best_sum:
            best_sum, best_span = running_sum, (start, stop)
    return best_span


def build_seed_pages(spark: SparkSession) -> DataFrame:
    """Load synthetic labelled ``html`` in common layouts, with and without semantic markup."""
    paths = sorted((Path(__file__).parent / "labelled" / "pages").glob("*.html"))
    pages = [path.read_text(encoding="utf-8") for path in paths]
    return spark.createDataFrame(pa.table({"html": pages}))


def weakly_label_pages(pages: DataFrame) -> DataFrame:
    """Return the ``html`` of pages with exactly one ``article``, labelling its body as content."""
    open_pattern = r"(?i)<article\b[^<>]*>"
    close_pattern = r"(?i)</article\s*>"
    occurs_once = [
        F.regexp_count("html", F.lit(pattern)) == 1
        for pattern in (open_pattern, close_pattern)
    ]
    with_start_marker = F.regexp_replace("html", open_pattern, f"$0{CONTENT_START}")
    labelled_html = F.regexp_replace(
        with_start_marker, close_pattern, f"{CONTENT_END}$0"
    )
    return pages.filter(occurs_once[0] & occurs_once[1]).select(
        labelled_html.alias("html")
    )


def fit_content_weights(
    labelled_df: DataFrame, max_pages: int = 2_000
) -> ContentWeights:
    """Fit token weights on a hash-based sample of at most ``max_pages`` labelled pages.

    Content in ``html`` is delimited by ``CONTENT_START`` and ``CONTENT_END``. Null pages are
    ignored. With no pages, all words share one weight and all tags share another.
    """
    sample = bounded_sample(labelled_df.select("html").dropna(), max_pages, "html")
    partial_counts = sample.mapInArrow(
        _count_tokens, "features array<string>, content boolean, n long"
    )
    total_counts = Counter({("word",): 0, ("tag",): 0})
    content_counts = Counter()
    for features, is_content, n in (
        partial_counts.groupBy("features", "content").sum("n").collect()
    ):
        for length in range(1, len(features) + 1):
            total_counts[tuple(features[:length])] += n
            content_counts[tuple(features[:length])] += n * is_content

    content_rates, weights = {(): 0.5}, {}
    for features in sorted(total_counts, key=len):
        prior = PRIOR_EXAMPLES * content_rates[features[:-1]]
        rate = content_rates[features] = (content_counts[features] + prior) / (
            total_counts[features] + PRIOR_EXAMPLES
        )
        weights[features] = rate if features[0] == "word" else -TAG_COST * (1 - rate)
    return ContentWeights(weights)


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its length in code points, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed, even
    inside the article if the markup identifies them. Character references are decoded, and
    whitespace and block boundaries collapse to single spaces. A page that is null, empty or all
    boilerplate yields an empty string. Rows are processed independently. Existing columns with the
    same names are overwritten, and other columns pass through.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        raw_pages = html_batch.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = [weights.main_text(page.decode(errors="replace")) for page in raw_pages]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn("text", map_texts(extract_batch, "string", "html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = batch["html"].cast(pa.large_binary()).to_pylist()
        tokens = (
            token
            for page in pages
            for token in tokenize_page(page.decode(errors="replace"))
        )
        counts = Counter(
            (token.features, token.is_labelled) for token in tokens if token.features
        )
        if counts:
            features, is_content = map(list, zip(*counts))
            columns = {
                "features": features,
                "content": is_content,
                "n": list(counts.values()),
            }
            yield pa.record_batch(columns)
