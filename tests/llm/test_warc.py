import base64
import gzip
import hashlib
import io

import pytest

from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.llm.warc_files import read_file, write_shard
from tallyhouse.llm.warc_records import Page, build_page_record, read_captures
from tests.llm.brute_force import utf8
from tests.llm.corpora import generate_text
from tests.support import make_df, sort_rows, collect_sorted, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2026-01-01T00:00:00Z"


def digest(html):
    return base64.b32encode(hashlib.sha1(utf8(html)).digest()).decode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic test data: a payload and a URL that mimic WARC record framing.
    framing_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    forged_url = "http://é/\r\nWARC-Type: x"
    pages = [
        ((1, "http://a", "same"), 9),
        ((1, "http://a", "same"), 9),
        ((None, "http://b", "same"), 9),
        ((9, "http://c", "same"), None),
        ((9, "http://c", "same"), None),
        ((2, None, None), 3),
        ((3, "", ""), None),
        ((3, forged_url, framing_payload), None),
        ((None, None, "é" * 400_000), None),
    ]
    conflicting_schema = (
        f"{PAGES_SCHEMA}, shard string, payload string, original string"
    )
    archive_dir = f"{tmp_path}/with space %41"
    write_archives(
        make_df(spark, conflicting_schema, [page for page, _ in pages]),
        archive_dir,
        shard_bytes=1000,
    )
    records_df = read_archives(spark, archive_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted(records_df, *columns) == sort_rows(
        (page_id, len(utf8(html)), digest(html))
        + (
            ("revisit", original_id, None)
            if original_id
            else ("response", None, utf8(html))
        )
        for (page_id, _, html), original_id in pages
    )
    assert len(set(collect_tuples(records_df, "record_id"))) == len(pages)
    assert {("about:blank",), ("http://%C3%A9/%0D%0AWARC-Type:%20x",)} < set(
        collect_tuples(records_df, "url")
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    revisits_df = read_archives(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert collect_tuples(revisits_df, "page_id", "refers_to") == [(3, 4)]


def test_files_are_sorted_rolled_by_size_and_deterministic(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://site/{n}", generate_text(n % 250, 99)) for n in range(300)],
    )
    first_manifest, second_manifest = (
        collect_sorted(
            write_archives(
                df, f"{tmp_path}/{name}", shard_bytes=80_000, file_bytes=20_000
            )
        )
        for name, df in (("first", pages_df), ("second", pages_df.repartition(7)))
    )
    assert first_manifest == second_manifest
    names, shards, counts, sizes, digests, lower_bounds, upper_bounds = zip(
        *first_manifest
    )
    assert (
        len(names) > len(set(shards)) > 2
        and sum(counts) == 300
        and max(sizes) <= 20_000
    )
    assert list(lower_bounds) == [0, *(upper + 1 for upper in upper_bounds[:-1])]
    contents = [(tmp_path / "first" / name).read_bytes() for name in names]
    assert tuple(hashlib.sha256(content).hexdigest() for content in contents) == digests
    assert gzip.decompress(contents[0]).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )


def test_empty_input_writes_empty_archive_that_is_not_overwritten(spark, tmp_path):
    assert write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_failed_task_attempt_leaves_no_committed_file(tmp_path):
    record = 1, build_page_record(Page(1, "http://a"), b"body", DATE, 0, None)

    def yield_then_fail():
        yield record
        raise OSError("executor lost")

    with pytest.raises(OSError):
        list(write_shard(yield_then_fail(), str(tmp_path), 0, 10_000, DATE))
    assert not list(tmp_path.glob("*.warc.gz"))
    (written_file,) = write_shard(iter([record]), str(tmp_path), 0, 10_000, DATE)
    assert [c.payload for c in read_file(str(tmp_path), written_file.file_name, 1)] == [
        b"body"
    ]
    with pytest.raises(ValueError, match="instead of 2"):
        list(read_file(str(tmp_path), written_file.file_name, 2))


def test_detects_corrupt_records():
    record = build_page_record(Page(1, "http://a"), b"body", DATE, 0, None)
    # Deliberately corrupt the record by altering its payload or truncating it.
    for corrupted, expected_error in (record.replace(b"body", b"bodx"), "digest"), (
        record[:-6],
        "short",
    ):
        with pytest.raises(ValueError, match=expected_error):
            list(read_captures(io.BytesIO(corrupted)))
