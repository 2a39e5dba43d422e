"""Min/max key statistics for Parquet files, used to prune files by key.

Keys must be non-null strings or integers. One row per file is collected to the driver.
"""

import bisect
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.search import with_binary_search_index

FILE_ROWS = 2_000_000


class FileKeyRange(NamedTuple):
    """A file's minimum and maximum key, row count, and path relative to the warehouse root."""

    low: str | int
    high: str | int
    rows: int
    path: str


def collect_file_key_ranges(
    scan: DataFrame, key: str, root_depth: int
) -> list[FileKeyRange]:
    """Collect the key range of each non-empty file in a scan.

    ``root_depth`` is the directory depth of the warehouse root, used to make the paths relative.
    """
    root_pattern = rf"^[^/]*(?://[^/]*)?/(?:[^/]+/){{{root_depth}}}"
    relative_path = F.url_decode(F.regexp_replace("file_path", root_pattern, ""))
    by_file = scan.select(key, "_metadata.file_path").groupBy("file_path")
    file_stats = by_file.agg(F.min(key), F.max(key), F.count("*"), relative_path).drop(
        "file_path"
    )
    return [FileKeyRange(*row) for row in file_stats.collect()]


def prune_files_by_keys(
    files: Sequence[FileKeyRange], rows: DataFrame, key: str
) -> list[FileKeyRange]:
    """Return the files that may contain a key from ``rows``, plus small files adjacent to one.

    ``files`` must be sorted by key. Including adjacent small files lets them be filled up, so that
    frequent small writes do not accumulate many small files.
    """
    if len(files) < 2:
        return list(files)
    min_key_by_file = dict(
        _with_file_index(rows, files, key).groupBy("after").agg(F.min(key)).collect()
    )
    keys = sorted(min_key_by_file.values())
    adjacent_indices = {max(index, 0) for index in min_key_by_file}

    def may_contain_key(file: FileKeyRange) -> bool:
        return bisect.bisect_left(keys, file.low) < bisect.bisect_right(keys, file.high)

    return [
        file
        for index, file in enumerate(files)
        if may_contain_key(file)
        or (index in adjacent_indices and file.rows < FILE_ROWS / 2)
    ]


def prune_files_by_prefixes(
    files: Sequence[FileKeyRange], prefixes: DataFrame, key: str
) -> list[FileKeyRange]:
    """Apply ``prune_files_by_keys`` for all string keys that start with one of the prefixes."""
    paths = set()
    for (length,) in prefixes.select(F.length(key)).distinct().collect():
        truncated = sorted(file._replace(low=file.low[:length]) for file in files)
        paths |= {
            f.path
            for f in prune_files_by_keys(
                truncated, prefixes.filter(F.length(key) == length), key
            )
        }
    return [file for file in files if file.path in paths]


def write_range_partitioned(
    rows: DataFrame,
    key: str,
    kept: Sequence[FileKeyRange],
    output_path: str,
    **parquet_options: str,
) -> None:
    """Write rows sorted by key, split so that no new file's key range spans a ``kept`` file."""
    # Salt with the row hash so that a skewed key can be split across tasks.
    partitioned_df = rows.repartitionByRange(key, F.xxhash64(*rows.columns))
    sorted_df = _with_file_index(partitioned_df, kept, key).sortWithinPartitions(
        "after", key
    )
    writer = sorted_df.write.partitionBy("after")
    writer.options(maxRecordsPerFile=FILE_ROWS, **parquet_options).parquet(output_path)


def _with_file_index(
    rows: DataFrame, files: Sequence[FileKeyRange], key: str
) -> DataFrame:
    """Add ``after``, the index of the last file whose minimum key is at most the row's key.

    Keys below every file's range get -1, so they are not mistaken for the first file's lowest key.
    """
    key_type = "string" if files and isinstance(files[0].low, str) else "long"
    lower_bounds = F.from_json(
        F.lit(json.dumps([file.low for file in files])), f"array<{key_type}>"
    )
    return with_binary_search_index(
        rows, "after", F.col(key), lower_bounds, len(files), least=-1
    )
