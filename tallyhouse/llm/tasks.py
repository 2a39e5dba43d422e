"""Helpers for running numpy code in Spark tasks, on blocks of text sized to fit the CPU cache."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import run_starts
from tallyhouse.shipping import ship_package

BLOCK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and limit Arrow batches to a few blocks.

    By default a batch of documents is tens of megabytes, and both the JVM and the worker hold
    several off-heap copies of it. A batch size already set on the session is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)


def release_unused_memory() -> None:
    """Return freed memory to the OS so that a reused worker does not stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def block_slices(sizes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Group consecutive items into slices of about ``block_bytes``, never splitting an item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def text_block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return ``block_slices`` for an array of byte strings."""
    return block_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def make_batch_builder(ddl: str) -> Callable[..., pa.RecordBatch]:
    """Return a function tasks can call to build a RecordBatch from one list or array per column."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def build_batch(*columns) -> pa.RecordBatch:
        arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(columns, schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema)

    return build_batch


def apply_block_udf(
    spark: SparkSession,
    block_fn: Callable[..., Sequence],
    output_schema: str,
    *inputs: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``block_fn`` to each block of rows and return a struct column with ``output_schema``.

    ``block_fn`` receives one Arrow array per input and returns one list or array per output field.
    The first input must hold the texts as bytes, with no nulls.
    """
    prepare_workers(spark)
    build_batch = make_batch_builder(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in text_block_slices(batch.field(0), block_bytes):
                yield build_batch(*block_fn(*batch[block].flatten())).to_struct_array()
        release_unused_memory()

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Mark as nondeterministic so that filter pushdown does not duplicate the UDF call.
    return F.arrow_udf(process_batches, output_schema).asNondeterministic()(
        input_struct
    )


class BoundedCache:
    """Size-limited cache, keyed by short byte strings, that a worker reuses across blocks."""

    CAPACITY = 400_000
    LONGEST_KEY = 64

    def __init__(self) -> None:
        self._known: dict[bytes, object] = {}

    def resolve(
        self, keys: list[bytes], compute: Callable[[list[bytes]], Sequence]
    ) -> list:
        """Return the result for each key, calling ``compute`` once with all cache misses."""
        if len(self._known) > self.CAPACITY:
            # Frequent keys tend to appear early, so evict the newer half.
            self._known = dict(islice(self._known.items(), self.CAPACITY // 2))
        results = list(map(self._known.get, keys))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, compute([keys[i] for i in miss_indices]), strict=True
        ):
            results[i] = result
            if len(keys[i]) <= self.LONGEST_KEY:
                self._known[keys[i]] = result
        return results
