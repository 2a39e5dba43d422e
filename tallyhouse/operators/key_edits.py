"""Validation of delete and rekey requests for dimension keys.

A request table has ``edit_id``, ``edit_kind``, the key column, and ``new_<key>``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import follow_links
from tallyhouse.operators.joins import join_lookup


def resolve_delete_requests(
    edits: DataFrame, dimension: DataFrame, facts: DataFrame, key: str
) -> DataFrame:
    """Return each key requested for deletion, with its ``fact_count`` and ``outcome``.

    The outcome is ``not_found``, ``refused`` if facts still reference the key, or ``deleted``.
    """
    requested_keys = (
        edits.filter("edit_kind = 'delete'").select(key).dropna().distinct()
    )
    fact_counts = facts.groupBy(key).agg(F.count("*").alias("fact_count"))
    existing_keys = dimension.select(key, F.lit(True).alias("is_stored"))
    outcome = (
        F.when(F.isnull("is_stored"), "not_found")
        .when(F.isnotnull("fact_count"), "refused")
        .otherwise("deleted")
    )
    return (
        requested_keys.join(fact_counts, key, "left")
        .join(existing_keys, key, "left")
        .select(
            key,
            F.coalesce("fact_count", F.lit(0)).alias("fact_count"),
            outcome.alias("outcome"),
        )
    )


def get_latest_key_updates(edits: DataFrame, key: str) -> DataFrame:
    """Return the latest complete rekey request for each key, as ``old_key`` and ``new_key``."""
    return (
        edits.filter("edit_kind = 'rekey'")
        .dropna(subset=[key, f"new_{key}"])
        .groupBy(F.col(key).alias("old_key"))
        .agg(F.max_by(f"new_{key}", "edit_id").alias("new_key"))
    )


def validate_rekey_requests(
    edits: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return the ``get_latest_key_updates`` rows with a ``refusal`` reason, null if accepted.

    Accepted requests can be applied together without violating the dimension's key uniqueness.
    """
    requests = get_latest_key_updates(edits, key)
    target_counts = requests.groupBy("new_key").agg(F.count("*").alias("claims"))
    known_keys = dimension.select(
        F.col(key).alias("old_key"), F.lit(True).alias("is_known")
    )
    used_keys = dimension.select(
        F.col(key).alias("new_key"), F.lit(True).alias("is_taken")
    )
    rejection_reason = (
        F.when(F.isnull("is_known"), "unknown_key")
        .when(F.col("is_taken"), "new_key_taken")
        .when(F.col("claims") > 1, "new_key_wanted_twice")
    )
    joined = join_lookup(
        requests.join(known_keys, "old_key", "left"),
        target_counts.join(used_keys, "new_key", "left"),
        "new_key",
    )
    return joined.select("old_key", "new_key", rejection_reason.alias("refusal"))


def refused_rekeys(validated: DataFrame, key: str) -> DataFrame:
    """Return requests rejected by ``validate_rekey_requests``, in one schema for all dimensions."""
    return validated.filter("refusal IS NOT NULL").select(
        F.lit(key.removesuffix("_id")).alias("dimension"),
        F.col("old_key").cast("string"),
        F.col("new_key").cast("string"),
        "refusal",
    )


def remap_key(df: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
    """Replace each key that matches an ``old_key`` in the mapping with its ``new_key``.

    ``was_changed`` flags the rows changed by this or an earlier call.
    """
    already_changed = (
        F.col("was_changed") if "was_changed" in df.columns else F.lit(False)
    )
    new_keys = mapping.select(F.col("old_key").alias(key), "new_key")
    updated_cols = {
        key: F.coalesce("new_key", key),
        "was_changed": already_changed | F.isnotnull("new_key"),
    }
    return join_lookup(df, new_keys, key).withColumns(updated_cols).drop("new_key")


def resolve_chains(edits: DataFrame, key: str) -> DataFrame:
    """Resolve each rekey chain to its final key and number of ``hops``; ``loops`` flags cycles."""
    resolved = follow_links(get_latest_key_updates(edits, key).toDF("node", "target"))
    return resolved.select(
        F.col("node").alias(key),
        F.col("target").alias(f"final_{key}"),
        F.col("hops").cast("int"),
        F.isnull("target").alias("loops"),
    )


def validate_rekey_chains(
    edits: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return each existing ``old_key`` that starts a chain, with its final key and ``outcome``.

    The outcome is ``loop`` for a cycle, ``taken`` if the ``new_key`` already exists, ``contested``
    if another existing key also resolves to it, and ``moved`` otherwise.
    """
    chains = resolve_chains(edits, key).join(dimension, key, "left_semi")
    chains = chains.selectExpr(f"{key} AS old_key", f"final_{key} AS new_key")
    target_counts = chains.groupBy("new_key").agg(F.count("*").alias("claims"))
    used_keys = dimension.select(
        F.col(key).alias("new_key"), F.lit(True).alias("is_taken")
    )
    outcome = (
        F.when(F.isnull("new_key"), "loop")
        .when(F.col("is_taken"), "taken")
        .when(F.col("claims") > 1, "contested")
        .otherwise("moved")
    )
    joined = join_lookup(
        chains, target_counts.join(used_keys, "new_key", "left"), "new_key"
    )
    return joined.select("old_key", "new_key", outcome.alias("outcome"))
