"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import settings
from tallyhouse.workspace import materialize

# Rank assigned to null ids, so that they sort last.
MAX_RANK = 2**63 - 1
# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of keys to broadcast, each at most 32 bytes.
BROADCAST_KEYS = 200_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_STAGING_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return the SHA-256 digest of ``text_bytes``, used as a join key in place of the text."""
    return F.unhex(F.sha2(text_bytes(column), 256))


def split_words(text: Column) -> Column:
    """Split a text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def has_words(text: Column) -> Column:
    """Return whether a text contains at least one word. Null text returns false."""
    return F.coalesce(text.rlike(WORD_PATTERN), F.lit(False))


def doc_rank() -> Column:
    """Return ``doc_id`` as a non-null sort key."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))


def stage_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows as Parquet in the shared directory and clean up upstream shuffle files."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label, **_STAGING_WRITE_OPTIONS)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``rows``."""
    while any(name in column.lower() for column in rows.columns):
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_name = unique_column_name(rows, "_outputs")
    rows = rows.withColumn(temp_name, struct_col)
    fields = rows.schema[temp_name].dataType.names
    return rows.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup_fields(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join a lookup table with a unique ``key`` column and add fields derived from the match.

    ``build_fields`` receives a struct of the lookup's other columns, or null for unmatched rows.
    The struct it returns is expanded by ``with_struct_fields``.
    """
    key_name = unique_column_name(rows, "_key")
    match_name = unique_column_name(rows, "_match")
    match = F.struct(*(column for column in lookup.columns if column != "key"))
    matches = lookup.select(F.col("key").alias(key_name), match.alias(match_name))
    joined = join_lookup(rows.withColumn(key_name, key), matches, key_name)
    return with_struct_fields(joined, build_fields(F.col(match_name))).drop(
        key_name, match_name
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting other columns so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def unpack_documents(rows: DataFrame, text: str = "text") -> DataFrame:
    """Restore the columns nested by ``pack_documents``, taking the text from the named column."""
    return rows.select(F.col("row").withField("text", F.col(text)).alias("row")).select(
        "row.*"
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a staged table of keys and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts it is joined to. Larger tables use a shuffle join.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
