import gzip
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.corpora import random_text, table, with_clashing_columns
from tillstream.llm import warc
from tillstream.llm.warc_files import normalize_file


def pages(spark, rows: list[tuple]):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_warc_record(record_number: int, block: bytes) -> bytes:
    """Build a synthetic WARC record with a folded header and a lowercase header, as other crawlers may write."""
    headers = f"WARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_number}>\r\ncontent-length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def normalized(folder: Path, compressed: bytes) -> tuple[list[bytes], str | None]:
    """Normalize an archive and return its indexed gzip members, decompressed individually, and any reported error."""
    (folder / "out").mkdir(exist_ok=True)
    (folder / "crawl.warc.gz").write_bytes(compressed)
    name, count, error = normalize_file(
        (folder / "crawl.warc.gz").as_uri(), (folder / "out").as_uri(), 1
    )
    assert sorted(path.name for path in (folder / "out").iterdir()) == [
        name,
        f"{name}.index.jsonl",
    ]
    archive = (folder / "out" / name).read_bytes()
    entries = list(
        map(
            json.loads,
            (folder / "out" / f"{name}.index.jsonl").read_text().splitlines(),
        )
    )
    assert [entry["record_id"] for entry in entries] == [
        f"<urn:test:{n}>" for n in range(count)
    ]
    assert sum(entry["length"] for entry in entries) == len(archive)
    return [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in entries
    ], error


def test_normalization_writes_one_gzip_member_per_record_and_is_idempotent(tmp_path):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, make_warc_record(9, b"nested")),
        make_warc_record(2, bytes(range(256)) * 10_000),
    ]
    compressed = gzip.compress(b"".join(records), 1)
    assert (
        normalized(tmp_path, compressed)
        == normalized(tmp_path, compressed)
        == (records, None)
    )


@pytest.mark.parametrize(
    "tail",
    [
        b"not a record",
        b"WARC/1.0\r\nNo: length\r\n\r\n",
        make_warc_record(1, b"x" * 99)[:-50],
    ],
)
def test_records_before_corrupt_data_are_preserved(tmp_path, tail):
    members, error = normalized(
        tmp_path, gzip.compress(make_warc_record(0, b"intact") + tail)
    )
    assert members == [make_warc_record(0, b"intact")] and error


def test_truncated_gzip_stream_is_reported(tmp_path):
    records = [make_warc_record(n, random_text(n, 3000).encode()) for n in range(20)]
    members, error = normalized(tmp_path, gzip.compress(b"".join(records))[:-30_000])
    assert 0 < len(members) < 20 and members == records[: len(members)] and error


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\n\x00" * 9
    long_text = random_text(0, 500_000)
    expected = [
        (1, at_threshold, "response", None),
        (1, at_threshold, "response", None),
        (2, at_threshold, "revisit", 1),
        (2, at_threshold, "revisit", 1),
        (None, at_threshold, "revisit", 1),
        (3, below_threshold, "response", None),
        (4, below_threshold, "response", None),
        (5, "", "response", None),
        (6, None, "response", None),
        (None, warc_like, "response", None),
        (None, warc_like, "response", None),
        (-7, long_text, "response", None),
        (1, long_text, "revisit", -7),
    ]
    urls = {3: None, 4: "http://example.com/\r\nWARC-Type: revisit"}
    rows = [
        (page_id, urls.get(page_id, "http://example.com/é"), html)
        for page_id, html, *_ in expected
    ]
    raw_dir = tmp_path / "whole files"
    normalized_dir = str(tmp_path / "seekable files")
    warc.write_archives(
        with_clashing_columns(pages(spark, rows)),
        str(raw_dir),
        100,
        datetime(2025, 3, 1, tzinfo=UTC),
    )
    report = warc.normalize_archives(spark, str(raw_dir), normalized_dir).collect()
    index = warc.read_index(spark, normalized_dir)
    records = warc.resolve_revisits(warc.read_records(index)).select(
        "page_id", "payload", "record_type", "refers_to"
    )

    assert sum(row.records for row in report) == len(rows) and not any(
        row.damage for row in report
    )
    assert_same_rows(
        records.collect(),
        [(i, (html or "").encode(), *rest) for i, html, *rest in expected],
    )
    assert [
        row.page_id
        for row in warc.read_records(index.filter(index.url == "about:blank")).collect()
    ] == [3]
    warc_text = b"".join(
        gzip.decompress(path.read_bytes()) for path in raw_dir.glob("*.gz")
    ).decode()
    assert (
        warc_text.count(long_text) == 1
        and warc_text.count(f"WARC-Payload-Digest: sha256:{sha256(long_text)}\r\n") == 2
    )
    assert warc_text.count("WARC-Date: 2025-03-01T00:00:00Z\r\n") == len(rows)


def test_in_place_normalization_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="in place"):
        warc.normalize_archives(spark, str(tmp_path), tmp_path.as_uri())


def test_empty_input_returns_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), str(tmp_path / "whole"))
    warc.normalize_archives(spark, str(tmp_path / "whole"), str(tmp_path / "seekable"))
    assert (
        warc.resolve_revisits(
            warc.read_records(warc.read_index(spark, str(tmp_path / "seekable")))
        ).collect()
        == []
    )
