"""Skew-resistant deduplication by key.

Every function here reduces each key to one row per task before the shuffle, so a hot key costs
no more than any other. Where this requires a sort, a hash of the key is the leading sort column:
ids share long prefixes, and the hash avoids most comparisons between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted

HOT_KEY_MIN_ROWS = 10_000
_SAMPLES_PER_HOT_KEY = 10


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row per key in the given order. Null is treated as a regular key."""
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*key), *key).orderBy(*order)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def prune_hot_keys(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Keep only the highest-``order`` rows of each non-null hot key; other rows pass through.

    Sampling detects keys with roughly ``HOT_KEY_MIN_ROWS`` rows or more, of which there can be only
    a few. Every key keeps its latest row regardless of the sample. Only keys are shuffled.
    """
    sample = df.select(*key).sample(_SAMPLES_PER_HOT_KEY / HOT_KEY_MIN_ROWS, seed=0)
    hot_keys = (
        sample.groupBy(*key).count().filter(F.col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    hot_key_rows = df.join(F.broadcast(hot_keys), list(key), "left_semi")
    max_order_by_key = hot_key_rows.groupBy(*key).agg(F.max(order).alias("_last"))
    should_keep = F.isnull("_last") | (F.col(order) == F.col("_last"))
    joined = df.join(F.broadcast(max_order_by_key), list(key), "left")
    return joined.filter(should_keep).select(*map(quoted, df.columns))


def latest_per_key(
    df: DataFrame, key: str = "invoice_id", order: str = "row_id"
) -> DataFrame:
    """Return the latest row per key, with the key's row count as ``versions``.

    Rows with a null key are not treated as duplicates, so all are kept. ``order`` must be unique.
    """
    null_key_tiebreaker = F.when(F.col(key).isNull(), F.col(order))
    return (
        df.groupBy(F.xxhash64(key), key, null_key_tiebreaker)
        .agg(
            F.max_by(F.struct(*map(quoted, df.columns)), order).alias("last"),
            F.count("*").alias("versions"),
        )
        .select("last.*", "versions")
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], order: str = "row_id"
) -> DataFrame:
    """Deduplicate on ``columns``, with each group's lowest ``order`` and row count as ``copies``."""
    quoted_columns = [quoted(name) for name in columns]
    return (
        df.groupBy(*quoted_columns)
        .agg(F.min(order).alias(order), F.count("*").alias("copies"))
        .select(order, *quoted_columns, "copies")
    )
