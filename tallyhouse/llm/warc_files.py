"""Task-side reading and writing of a shard's WARC files on a shared file system."""

import gzip
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

from tallyhouse.llm.warc_records import Capture, build_warcinfo_record, read_captures

_COMPRESSION_LEVEL = 6


class ManifestEntry(NamedTuple):
    """A manifest row describing one WARC file."""

    file_name: str
    shard: int
    n_records: int
    n_bytes: int
    sha256: str
    first_page_id: int | None
    last_page_id: int | None


def write_shard(
    records: Iterator[tuple[int | None, bytes]],
    folder: str,
    shard: int,
    file_bytes: int,
    date: str,
) -> Iterator[ManifestEntry]:
    """Write ``(page_id, record)`` pairs to files that roll over at ``file_bytes``.

    Each record is a separate gzip member. A file only exceeds the limit if it holds a single
    oversized page. Files are written to a hidden temporary path unique to the attempt and renamed
    when complete. All attempts write identical bytes, so it does not matter which one renames last.
    """
    fs, path = _resolve_filesystem(folder)
    members = ((page_id, _compress(record)) for page_id, record in records)
    pending = next(members, None)
    for file_index in itertools.count():
        if pending is None:
            return
        file_name = f"pages-{shard:06}-{file_index:04}.warc.gz"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = _compress(build_warcinfo_record(file_name, date))
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        count = 0
        first_id = pending[0]
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while pending and (not count or size + len(pending[1]) <= file_bytes):
                last_id, member = pending
                stream.write(member)
                digest.update(member)
                size, count, pending = (
                    size + len(member),
                    count + 1,
                    next(members, None),
                )
        fs.move(temp_path, f"{path}/{file_name}")
        yield ManifestEntry(
            file_name, shard, count, size, digest.hexdigest(), first_id, last_id
        )


def read_file(folder: str, file_name: str, expected_count: int) -> Iterator[Capture]:
    """Stream a file's captures, raising if the record count does not match the manifest."""
    fs, path = _resolve_filesystem(folder)
    count = 0
    with fs.open_input_stream(f"{path}/{file_name}", compression=None) as stream:
        for capture in read_captures(gzip.GzipFile(fileobj=stream, mode="rb")):
            count += 1
            yield capture
    if count != expected_count:
        raise ValueError(f"{file_name} has {count} records instead of {expected_count}")


def _compress(record: bytes) -> bytes:
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))
