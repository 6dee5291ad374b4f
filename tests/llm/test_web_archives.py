"""Test web archive round trips, third-party packages and simulated corruption."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from tests.builders import collect_column, frame, collect_rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import make_text, with_conflicting_columns
from windlass.llm import plans, plans_sql, warc
from windlass.llm.warc_stretches import FileSplit, reconcile_scans, split_member
from windlass.llm.web_archives import read_records, resolve_revisits, write_packages
from windlass.llm.zip_directory import CorruptArchiveError, read_directory

PAGES_SCHEMA = "page_id long, url string, html string"


def record(body: bytes, record_type: str = "resource") -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def package(
    members: dict[str, bytes], method: int = zipfile.ZIP_STORED, comment=b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.comment = comment
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def read_archive_members(content: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(content)
    return {
        member.name: b"".join(member.blocks(file)) for member in read_directory(file)
    }


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("zip64", [False, True])
def test_parses_zip_and_zip64_directories(monkeypatch, method, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {"a/é.txt": b"first" * 50, "empty": b"", "last": b"PK\5\6" * 30}
    content = package(members, method, comment=b"PK\5\6 is no directory in a comment")
    assert (b"PK\6\6" in content) == zip64 and read_archive_members(content) == members


def test_directory_entry_count_can_exceed_16_bits():
    content = package({str(n): b"" for n in range(70_000)})
    assert len(read_directory(pa.BufferReader(content))) == 70_000
    assert read_archive_members(package({})) == {}


@pytest.mark.parametrize("content", [b"", b"not a package", package({"a": b"b"})[:-5]])
def test_rejects_invalid_archives(content):
    with pytest.raises(CorruptArchiveError):
        read_directory(pa.BufferReader(content))


@pytest.mark.parametrize("gzipped", [False, True])
@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_finds_records_across_block_boundaries(gzipped, block):
    records = [record(body) for body in (b"one\r\n\r\nWARC/", b"", b"x" * 300)]
    records = [gzip.compress(data) for data in records] if gzipped else records
    content = b"".join(records)
    blocks = [
        content[offset : offset + block] for offset in range(0, len(content), block)
    ]
    extents = warc.record_extents(blocks, gzipped)
    assert [content[start : start + length] for start, length in extents] == records


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = make_text(700_000, 1) + "\r\n\r\nWARC/1.1\r\n"
    rows = [
        *[(n, f"https://example.org/{n}", duplicate_html) for n in (None, 5, 3, 4, 4)],
        *[
            (n, "http://example.org/a b\r\nWARC-Type: revisit", short_html)
            for n in (6, 7)
        ],
        *[(8, None, None), (9, "", ""), (10, "http://例.example/", long_html)],
    ]
    pages_df = with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows))
    output_dir = str(tmp_path / "new folder")
    assert (
        sum(
            collect_column(
                write_packages(pages_df.repartition(3), output_dir), "records"
            )
        )
        == 10
    )
    records_df = read_records(spark, output_dir)
    responses = collect_rows(
        records_df.filter("record_type = 'response'"), "page_id", "payload"
    )
    texts = {
        3: duplicate_html,
        6: short_html,
        7: short_html,
        8: "",
        9: "",
        10: long_html,
    }
    assert responses == [(n, text.encode()) for n, text in texts.items()]

    digest = hashlib.sha256(duplicate_html.encode()).hexdigest()
    resolved_df = resolve_revisits(records_df)
    revisits_df = resolved_df.filter("record_type = 'revisit'").drop("url")
    assert collect_rows(revisits_df) == [
        (n, 100, digest, "revisit", 3, None) for n in (None, 4, 4, 5)
    ]
    assert (
        resolved_df.count() == 10 and resolved_df.filter("error IS NOT NULL").isEmpty()
    )

    for path in Path(output_dir).iterdir():
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1"
            )
    with pytest.raises(FileExistsError):
        write_packages(pages_df, output_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_packages(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert resolve_revisits(read_records(spark, str(tmp_path / "none"))).collect() == []


def test_reads_third_party_packages_and_reports_corruption(spark, tmp_path):
    records = [
        gzip.compress(record(b"listed")),
        b"spoiled",
        gzip.compress(record(b"", "revisit")),
    ]
    offsets = [0, len(records[0]), len(records[0]) + len(records[1])]
    index_lines = [
        f"key 2025 {json.dumps({'filename': 'a.warc.gz', 'offset': str(offset), 'length': len(data)})}"
        for offset, data in zip(offsets, records)
    ]
    members = {
        "archive/a.warc.gz": b"".join(records),
        "archive/unindexed.warc": record(b"walked") + record(b"through"),
        "indexes/index.cdx.gz": gzip.compress(
            "\n".join(["!meta 0 {}", *index_lines]).encode()
        ),
    }
    Path(tmp_path, "good.wacz").write_bytes(package(members))
    Path(tmp_path, "deflated.zip").write_bytes(package(members, zipfile.ZIP_DEFLATED))
    Path(tmp_path, "cut.wacz").write_bytes(package(members)[:200])
    records_df = read_records(spark, str(tmp_path))
    payloads = collect_column(records_df.filter("error IS NULL"), "payload")
    assert payloads == [b"", b"listed", b"through", b"walked"]
    errors = " ".join(
        collect_column(resolve_revisits(records_df).dropna(subset="error"), "error")
    )
    for reason in (
        "no ZIP directory",
        "not stored",
        "No WARC record",
        "response is missing",
    ):
        assert errors.count(reason) == 1


def make_unindexed_records(bodies: list[bytes], gzipped: bool) -> list[bytes]:
    """Build WARC records. Gzip uses level 0 so that records embedded in a payload appear verbatim."""
    return [
        gzip.compress(record(body), 0) if gzipped else record(body) for body in bodies
    ]


def scan_splits(content: bytes, gzipped: bool, split_bytes: int) -> tuple[list, list]:
    file = pa.BufferReader(content)
    name = "a.warc.gz" if gzipped else "a.warc"
    splits = list(split_member(name, 0, len(content), split_bytes))
    speculative_scans = [FileSplit.guess(split, file) for split in splits]
    return speculative_scans, list(
        reconcile_scans(file, zip(splits, speculative_scans))
    )


@pytest.mark.parametrize("gzipped", [False, True])
@pytest.mark.parametrize("damaged", [False, True])
def test_split_scans_match_sequential_scan_with_embedded_archives(gzipped, damaged):
    embedded = b"".join(make_unindexed_records([b"inner"] * 9, gzipped))
    records = make_unindexed_records(
        [b"", embedded, b"x" * 700, embedded[:-20], b"WARC/1.0\r\n", b"last"], gzipped
    )
    content = b"".join(records) + (b"spoiled\r\n\r\n" + embedded if damaged else b"")
    for split_bytes in [*range(1, 400, 7), 10**6]:
        _, scans = scan_splits(content, gzipped, split_bytes)
        assert [length for scan in scans for length in scan.lengths] == list(
            map(len, records)
        )
        assert sum(scan.error is not None for scan in scans) == damaged


@pytest.mark.parametrize("gzipped", [False, True])
def test_typical_archive_splits_are_not_rescanned(gzipped):
    rng = random.Random(1)
    records = make_unindexed_records(
        [rng.randbytes(rng.randrange(3000)) for _ in range(2000)], gzipped
    )
    speculative_scans, scans = scan_splits(b"".join(records), gzipped, 50_000)
    assert len(scans) > 50 and scans == [
        scan for scan in speculative_scans if scan.lengths
    ]


def test_unindexed_members_are_fully_read_across_splits(spark, tmp_path):
    bodies = [f"{n:04}".encode() * (n % 50) for n in range(400)]
    bodies[7] = b"".join(
        make_unindexed_records(bodies[:40], False)
        + make_unindexed_records(bodies[:40], True)
    )
    members = {
        "empty.warc": b"",
        "cut.warc.gz": b"".join(make_unindexed_records([b"whole", b"cut"], True))[:-3],
    }
    members |= {
        "a.warc" + ".gz" * gzipped: b"".join(make_unindexed_records(bodies, gzipped))
        for gzipped in (0, 1)
    }
    Path(tmp_path, "one.zip").write_bytes(package(members))
    records_df = read_records(spark, str(tmp_path), stretch_bytes=1500)
    assert collect_column(records_df.filter("error IS NULL"), "payload") == sorted(
        [*bodies * 2, b"whole"]
    )
    assert collect_column(records_df.filter("error IS NOT NULL"), "member") == [
        "cut.warc.gz"
    ]


def test_report_matches_reference_sql(spark, data_dir):
    pages_df = plans.archived_pages(spark, data_dir)
    assert_matches_sql(pages_df, plans_sql.ARCHIVED_PAGES_SQL, data_dir)
