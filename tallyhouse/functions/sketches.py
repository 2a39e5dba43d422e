"""Approximate distinct counts using HyperLogLog sketches, which can be merged across groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sketch has 2^14 registers, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def build_distinct_sketch(value: Column) -> Column:
    """Aggregate a group's non-null values into a HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_LG_CONFIG_K
    )


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge a group's sketches and return the estimated distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
