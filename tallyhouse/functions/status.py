"""Expressions for payment statuses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import lower, strip

StatusKeywords = tuple[tuple[str, tuple[str, ...]], ...]

# Canonical payment statuses and the lowercase keywords that exports use for each.
STATUS_KEYWORDS: StatusKeywords = (
    ("paid", ("paid", "pagado", "completado", "completed")),
    ("pending", ("pending", "processing")),
    ("refunded", ("refunded",)),
    ("cancelled", ("cancelled", "canceled")),
)
CANONICAL_STATUSES = tuple(status for status, _ in STATUS_KEYWORDS)
DEFAULT_STATUS = "pending"

PAID_KEYWORDS = dict(STATUS_KEYWORDS)["paid"]
# ETL loads mark an open sale as "pending"; manually entered rows use "pendiente".
PENDING_KEYWORDS = ("pending", "pendiente")


def match_status(status: Column, keywords: StatusKeywords = STATUS_KEYWORDS) -> Column:
    """Map a free-form status to its canonical value, or null if it is unrecognized."""
    pairs = [
        F.lit(text)
        for name, aliases in keywords
        for alias in aliases
        for text in (alias, name)
    ]
    return F.try_element_at(F.create_map(*pairs), lower(strip(status)))


def normalize_status(
    status: Column, keywords: StatusKeywords = STATUS_KEYWORDS
) -> Column:
    """Map a free-form status to its canonical value, defaulting to pending."""
    return F.coalesce(match_status(status, keywords), F.lit(DEFAULT_STATUS))


def is_unpaid(status: Column, paid_keywords: Sequence[str] = PAID_KEYWORDS) -> Column:
    """Check whether a stored status is anything but paid, including refunded; null if null."""
    return F.when(status.isNotNull(), ~lower(status).isin(list(paid_keywords)))


def is_pending(
    status: Column, pending_keywords: Sequence[str] = PENDING_KEYWORDS
) -> Column:
    """Check whether a stored status indicates a pending payment."""
    return lower(status).isin(list(pending_keywords))
