"""Column expressions for page fetch attempts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exponential backoff: after failed attempt n, wait WAIT_BASE_S ** n seconds before retrying.
DEFAULT_MAX_ATTEMPTS = 3
WAIT_BASE_S = 2

FIRST_ERROR_STATUS = 400
THROTTLED_STATUS = 429


def url_host(url: Column) -> Column:
    """Extract a URL's lower-case host without the port, or an empty string if it has no scheme."""
    return F.lower(F.regexp_extract(url, "://([^/:?#]*)", 1))


def is_successful_attempt() -> Column:
    """Return whether a ``fetch_responses`` row has no transport error and a status below 400."""
    has_response = F.isnull("error_text") & F.isnotnull("http_status")
    return has_response & (F.col("http_status") < FIRST_ERROR_STATUS)
