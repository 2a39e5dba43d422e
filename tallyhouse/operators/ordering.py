"""Row numbers, running sums and lag values over groups of any size.

A window processes each group, or the whole table if unpartitioned, in one task. Here rows are
instead range-partitioned into slices of roughly equal size, so a large group spans many tasks.
Each slice is computed independently and then adjusted by offsets from earlier slices, which needs
at most two rows per slice. The range bounds are sampled and must stay stable across evaluations,
so either the slices are materialized or the bounds are embedded in the plan as literals.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyhouse.functions.search import with_binary_search_index
from tallyhouse.operators.joins import broadcast_if_fits
from tallyhouse.workspace import materialize

_SAMPLES_PER_PARTITION = 50


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str, after: int = 0
) -> DataFrame:
    """Add ``id_col`` with consecutive row numbers in the given order, starting at ``after + 1``.

    If ``order_by`` is empty, rows are numbered in input order without a shuffle. The result is
    materialized, so its numbers are stable and it is cheap to reuse.
    """
    if order_by:
        df = df.orderBy(*order_by)
    ids = {"_slice": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
    sliced = materialize(df.withColumns(ids), "numbered")
    # Collects only one row per written partition, regardless of the row count.
    slice_stats = sorted(
        sliced.groupBy("_slice").agg(F.min(id_col), F.count("*")).collect()
    )
    starts = itertools.accumulate(
        (size for _, _, size in slice_stats), initial=after + 1
    )
    offsets = {
        index: start - first_id
        for (index, first_id, _), start in zip(slice_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    offset = F.expr(f"array({offsets_sql})[_slice]")
    return sliced.withColumn(id_col, F.col(id_col) + offset).drop("_slice")


def split_and_renumber(
    numbered: DataFrame, id_col: str, selected_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a ``number_rows`` result into the rows in ``selected_ids`` and the remaining rows.

    The remaining rows are renumbered in order without gaps. No sort is needed: a bitmap marks the
    selected rows, and each row number is reduced by the count of set bits before its own. The
    bitmap spans only the first to the last selected row, so building it reads no other rows.
    """
    block = F.shiftright(id_col, 6).alias("_block")
    bit_index = F.col(id_col).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    observation = Observation()
    block_bounds = F.min("_block").alias("first"), F.max("_block").alias("last")
    row_count = F.sum(F.bit_count("_taken")).alias("rows")
    sparse_masks = selected_ids.groupBy(block).agg(F.bit_or(bit_mask).alias("_taken"))
    sparse_masks = materialize(
        sparse_masks.observe(observation, *block_bounds, row_count), "taken"
    )
    first_block, last_block, n_selected = (
        observation.get[key] for key in ("first", "last", "rows")
    )
    if not n_selected:
        return numbered.limit(0), numbered

    dense_masks = (
        sparse_masks.union(
            numbered.sparkSession.range(first_block, last_block + 1).select(
                "id", F.lit(0)
            )
        )
        .groupBy("_block")
        .agg(F.bit_or("_taken").alias("_taken"))
    )
    running_counts = with_running_columns(
        dense_masks, [], ["_block"], sums={"_through": F.bit_count("_taken")}
    )
    blocks = broadcast_if_fits(materialize(running_counts, "blocks"))
    joined = numbered.select("*", block).join(blocks, "_block", "left")
    is_selected = F.isnotnull("_taken") & (F.getbit("_taken", bit_index) == 1)
    selected_at_or_after = F.bit_count(
        F.call_function("shiftrightunsigned", F.col("_taken"), bit_index)
    )
    out_of_range_offset = F.when(F.col("_block") > last_block, n_selected).otherwise(0)
    selected_before = F.coalesce(
        F.col("_through") - selected_at_or_after, out_of_range_offset
    )
    remaining = joined.filter(~is_selected).withColumn(
        id_col, F.col(id_col) - selected_before
    )
    return joined.filter(is_selected).drop(*blocks.columns), remaining.drop(
        *blocks.columns
    )


def with_running_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sum and lag columns within each group.

    Args:
        df: The input. It is computed, materialized and shuffled once.
        group_by: Grouping columns; empty to treat the whole table as one group.
        order_by: Sort keys that order a group without ties, ascending with nulls first.
        sums: Output column names mapped to values to sum through the current row, null as 0.
        previous: Output column names mapped to values to take from the previous row.
    """
    sums, previous = sums or {}, previous or {}
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    materialized = materialize(df, "running").withColumn("_group", group_key)
    sort_key = F.struct("_group", F.struct(*order_by).alias("_order"))
    bounds, n_bounds = _compute_range_bounds(materialized, sort_key)
    sliced = with_binary_search_index(
        materialized, "_slice", sort_key, bounds, n_bounds
    )
    slice_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_results = sliced.withColumns(
        {
            "_opens_slice": F.row_number().over(slice_window) == 1,
            **{name: F.sum(value).over(running_window) for name, value in sums.items()},
            **{
                name: F.lag(value).over(slice_window)
                for name, value in previous.items()
            },
        }
    )

    # Only a group that contains a range bound can span multiple slices.
    boundary_groups = F.broadcast(
        df.sparkSession.tvf.explode(bounds["_group"]).toDF("_group")
    )
    spanning_rows = (
        sliced.join(boundary_groups, "_group", "left_semi") if group_by else sliced
    )
    offsets = _compute_partition_offsets(spanning_rows, order_by, sums, previous)
    offset = F.col("_carry")
    join_condition = (offset["_slice"] == F.col("_slice")) & (
        offset["_group"] == F.col("_group")
    )
    zero = F.lit(0)
    adjusted_cols = {
        **{
            name: F.coalesce(name, zero) + F.coalesce(offset[name], zero)
            for name in sums
        },
        **{
            name: F.when(F.col("_opens_slice"), offset[name]).otherwise(F.col(name))
            for name in previous
        },
    }
    return (
        partial_results.join(F.broadcast(offsets), join_condition, "left")
        .withColumns(adjusted_cols)
        .drop("_group", "_slice", "_opens_slice", "_carry")
    )


def _compute_range_bounds(
    materialized: DataFrame, sort_key: Column
) -> tuple[Column, int]:
    """Return sorted range bounds that give one slice per shuffle partition, and their count."""
    n_slices = int(materialized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = max(materialized.count(), 1)
    n_sampled = min(n_rows, n_slices * _SAMPLES_PER_PARTITION)
    stride = max(n_sampled // n_slices, 1)
    split_points = F.filter(
        F.sort_array(F.collect_list(sort_key)), lambda _, i: (i + 1) % stride == 0
    )
    bounds = materialized.sample(n_sampled / n_rows, seed=0).agg(
        split_points.alias("keys")
    )
    bounds_json, n_bounds = bounds.select(F.to_json("keys"), F.size("keys")).first()
    # JSON serialization may round a key. Any keys are valid bounds as long as they are sorted.
    return (
        F.sort_array(F.from_json(F.lit(bounds_json), bounds.schema["keys"].dataType)),
        n_bounds,
    )


def _compute_partition_offsets(
    sliced: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute the sum offsets and lag values from preceding slices for each slice and group."""
    totals = sliced.groupBy("_slice", "_group").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            F.max_by(value, F.struct(*order_by)).alias(name)
            for name, value in previous.items()
        ),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
    ]
    return totals.select(F.struct("_slice", "_group", *offset_cols).alias("_carry"))
