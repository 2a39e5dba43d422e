"""Skew-tolerant many-to-one joins that avoid sending all rows of a hot key to one task."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted
from tallyhouse.workspace import is_local_mode

BROADCAST_HEAP_SHARE = 1 / 16
LARGEST_BROADCAST = 256 * 2**20

_DEFAULT_BROADCAST_THRESHOLD = "10m"
# Hash table overhead per row and per field, excluding string data.
_ROW_BYTES, _FIELD_BYTES = 48, 8


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has one row per ``key``. Null keys never match.

    Spark broadcasts the lookup if it is small at runtime. Otherwise adaptive query execution splits
    skewed partitions, unless the join shares its shuffle with an upstream or downstream aggregation
    on the same key. Use this function for such joins: its null-safe comparison partitions
    differently from any aggregation, so skewed partitions are still split. For the same reason,
    aggregate between two lookups on the same key.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    key_aliases = {name: f"_their_{name}" for name in join_keys}
    lookup = lookup.dropna(subset=join_keys).withColumnsRenamed(key_aliases)
    conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in key_aliases.items()
    ]
    return rows.join(lookup, conditions, how).drop(*key_aliases.values())


def join_on_hashed_key(
    rows: DataFrame, other: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on the key's hash followed by the key, so the join's sorts rarely compare long ids."""
    left, right = (df.withColumn("_hash", F.hash(key)) for df in (rows, other))
    return left.join(right, ["_hash", key], how).drop("_hash")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a stored table of primitive columns fits in a small fraction of every heap.

    Spark's broadcast threshold ignores available memory, so it shuffles the whole fact table to
    join a dimension 1% of its size. Measuring the table triggers a Spark job. If the session has
    lowered that threshold, this returns False and leaves the join strategy to Spark.
    """
    if not (max_bytes := _get_broadcast_limit(df.sparkSession)):
        return False
    string_cols = (quoted(name) for name, dtype in df.dtypes if dtype == "string")
    row_size = (
        F.octet_length(F.concat_ws("", *string_cols))
        + _ROW_BYTES
        + _FIELD_BYTES * len(df.columns)
    )
    return (df.agg(F.sum(row_size)).first()[0] or 0) <= max_bytes


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes ``fits_broadcast``."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _get_broadcast_limit(spark: SparkSession) -> float:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if _parse_byte_size(threshold) < _parse_byte_size(_DEFAULT_BROADCAST_THRESHOLD):
        return 0
    roles = ["driver"] if is_local_mode(spark) else ["driver", "executor"]
    heap = min(
        _parse_byte_size(spark.conf.get(f"spark.{role}.memory", "1g"), "m")
        for role in roles
    )
    return min(heap * BROADCAST_HEAP_SHARE, LARGEST_BROADCAST)


def _parse_byte_size(size: str, default_unit: str = "b") -> int:
    number, unit = re.match(r"\s*(-?\d+)([bkmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)
