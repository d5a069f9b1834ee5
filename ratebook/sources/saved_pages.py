"""Reader for raw pages saved as ``<source_id>/<page_id>.html`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.balance import coalesce_small_files
from ratebook.functions.charsets import detect_body_charset, decode_body

FILE_NAME_PATTERN = r"/(-?[0-9]+)/(-?[0-9]+)\.html\z"


def read_saved_pages(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Read and decode every ``.html`` file under ``pages_dir``. IDs missing from a path are null.

    The file path becomes ``url`` and the modification time becomes ``fetched_at``. The result also
    includes the file size (``n_bytes``) and the detected ``charset``.
    """
    df = spark.read.load(
        pages_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    path, content = F.col("path"), F.col("content")
    return coalesce_small_files(df).select(
        F.regexp_extract(path, FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("page_id"),
        F.regexp_extract(path, FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("source_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        path.alias("url"),
        F.col("length").alias("n_bytes"),
        detect_body_charset(content).alias("charset"),
        decode_body(content).alias("html"),
    )
