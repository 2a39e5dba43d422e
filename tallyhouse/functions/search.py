"""Binary search in a constant array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_binary_search_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    sorted_array: Column,
    length: int,
    least: int = -1,
) -> DataFrame:
    """Add ``output_col``: the 0-based index of the last element <= ``value``, else ``least``.

    Each step is a separate projection, which supports Spark codegen, unlike a loop within a
    single expression.
    """
    df = df.withColumn(output_col, F.lit(least))
    index = F.col(output_col)
    for power in reversed(range(length.bit_length())):
        should_advance = F.get(sorted_array, index + 2**power) <= value
        df = df.withColumn(
            output_col, index + F.when(should_advance, 2**power).otherwise(0)
        )
    return df
