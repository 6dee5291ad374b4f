"""Read and write web pages as ZIP packages of WARC files and their indexes, in the WACZ layout.

Packages are never extracted. The reader parses a package's central directory, finds its stored WARC
members and their indexes, and distributes the records across tasks that fetch them by byte range,
so even a single huge package is read by the whole cluster. Executors access the files through
``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windlass.llm import warc
from windlass.llm.frames import Batches, join_lookup, map_batches, sanitize_text
from windlass.llm.warc_stretches import (
    FileSplit,
    SplitScan,
    reconcile_scans,
    split_member,
)
from windlass.llm.zip_directory import (
    READ_BYTES,
    STORED,
    CorruptArchiveError,
    Member,
    read_directory,
)
from windlass.storage import Folder, ScratchScope, to_arrow_uri, materialize

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdx"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_BATCH_ROWS, _TASK_BYTES = 2000, 2**25

_LOCATIONS_SCHEMA = pa.schema(
    [("package", pa.string()), ("member", pa.string())]
    + [("start", pa.int64()), ("length", pa.int64()), ("error", pa.string())]
)
# A range with a non-null ``member_end`` is a split of an unindexed member rather than a record.
_RANGES_SCHEMA = pa.schema([*_LOCATIONS_SCHEMA, ("member_end", pa.int64())])
_SCANS_SCHEMA = pa.schema(
    [*_RANGES_SCHEMA, ("entry", pa.int64()), ("lengths", pa.list_(pa.int64()))]
)
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_RECORDS_SCHEMA = pa.schema(
    [
        *_LOCATIONS_SCHEMA,
        *[(name, pa.string()) for name in _HEADER_COLUMNS],
        ("payload", pa.binary()),
    ]
)


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression: int = 3,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder``, one package per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record and the others as revisit records. Null HTML is written as empty, a
    null URL as ``about:blank``, and null ids sort last. Duplicate rows produce duplicate records;
    other columns are ignored.

    Each package is written atomically under a name that a retried task reuses, so retries are
    idempotent. Returns one row per ``package`` with its number of ``records``.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    rows = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    uri = target.uri()
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        records = (page for batch in batches for page in _rows(batch))
        if first := next(records, None):
            package = f"{uri}/part-{TaskContext.get().partitionId():06}.wacz"
            count = _write_package(
                package, itertools.chain([first], records), date, compression
            )
            yield pa.record_batch({"package": [package], "records": [count]})

    with ScratchScope() as scratch:
        duplicate_digests = scratch.store(
            digest_counts.where("copies > 1"), "repeated-payloads"
        )
        original_id = F.when(
            ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")
        )
        joined = join_lookup(
            rows, duplicate_digests, "digest", how="left", uses="copies"
        )
        records = joined.select(
            "page_id", "url", "digest", "payload", original_id.alias("revisits")
        )
        return materialize(
            map_batches(records, write_partition, "package string, records long"),
            "packages",
        )


def read_records(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.{wacz,zip}",
    stretch_bytes: int = _TASK_BYTES,
) -> DataFrame:
    """Read all records from the packages in ``folder``, with their main headers and ``payload``.

    An indexed WARC member yields the records listed in its index. Unindexed members are scanned in
    parallel, in splits of ``stretch_bytes``; the split size does not affect the result.
    Corruption does not fail the job: an unreadable package, record or remainder of a scan produces
    a row with the reason in ``error``. A folder without packages produces no rows.
    """
    if stretch_bytes < 1:
        raise ValueError("stretch_bytes must be positive")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    packages = files.select(F.col("_metadata.file_path").alias("package"))
    ranges = materialize(
        _map_packages(
            packages, partial(_try_list_ranges, stretch_bytes), _RANGES_SCHEMA
        ),
        "ranges",
    )
    locations = ranges.where("member_end IS NULL").drop("member_end")
    if not (splits := ranges.where("member_end IS NOT NULL")).isEmpty():
        scans = _map_packages(
            _repartition_ranges(splits, num_partitions, "start"),
            _scan_splits_speculatively,
            _SCANS_SCHEMA,
        )
        # One task gets all of a member's scans, but at one integer per record they are smaller than an index.
        scanned_locations = _map_packages(
            _repartition_ranges(scans, num_partitions, "member"),
            _confirm,
            _LOCATIONS_SCHEMA,
        )
        locations = locations.unionByName(scanned_locations)
    partitioned = _repartition_ranges(
        locations, num_partitions, f"start DIV {READ_BYTES}"
    )
    records = _map_packages(partitioned, _fetch_records, _RECORDS_SCHEMA)
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's payload size and SHA-256, using the original response for revisits.

    ``refers_to`` is that response's ``page_id``. ``error`` is set if a revisit's response is
    missing or a payload does not match its declared SHA-256.
    """
    digests = records.withColumns(
        {"bytes": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)}
    )
    digests = materialize(digests.drop("payload"), "record-digests")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    referenced_ids = digests.where(is_revisit).select(
        F.col("refers_to_record").alias("record_id")
    )
    responses = digests.where("record_type = 'response'").groupBy("record_id")
    originals = responses.agg(
        F.min(F.struct("page_id", "bytes", "digest")).alias("original")
    )
    originals = originals.join(referenced_ids.distinct(), "record_id", "left_semi")
    originals = materialize(originals.toDF("refers_to_record", "original"), "responses")
    revisits = join_lookup(
        digests.where(is_revisit), originals, "refers_to_record", how="left"
    )
    resolved = digests.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    digest = F.when(is_revisit, F.col("original.digest")).otherwise(F.col("digest"))
    expected_digest = F.regexp_extract("stated_digest", "^sha-?256:([0-9a-f]{64})$", 1)
    error = F.coalesce(
        "error",
        F.when(
            is_revisit & F.col("original").isNull(), "The revisited response is missing"
        ),
        F.when(
            (expected_digest != "") & (expected_digest != digest),
            "The payload differs from its digest",
        ),
    )
    return resolved.select(
        "page_id",
        F.when(is_revisit, F.col("original.bytes"))
        .otherwise(F.col("bytes"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "url",
        error.alias("error"),
    )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for offset in range(0, len(batch), _BATCH_ROWS):
        yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group rows into batches bounded by both row count and payload size."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload", b""))
        if len(batch) == _BATCH_ROWS or size >= READ_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so that a revisit can reference a response in another package."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _encode_page_record(page: dict, uri: str, date: str, compression: int) -> bytes:
    is_revisit = page["revisits"] is not None
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["revisits"], digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    return warc.encode_record(
        headers,
        http_header if is_revisit else http_header + page["payload"],
        compression,
    )


def _write_package(
    package: str, pages: Iterable[dict], date: str, compression: int
) -> int:
    fs, path = FileSystem.from_uri(to_arrow_uri(package))
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    timestamp = "".join(filter(str.isdigit, date))
    name = posixpath.basename(_WARC_MEMBER)
    lines, offset, checksum = [], 0, hashlib.sha256()
    with fs.open_output_stream(temp_path, buffer_size=READ_BYTES) as stream:
        with zipfile.ZipFile(stream, "w") as archive:
            with archive.open(_WARC_MEMBER, "w", force_zip64=True) as member:
                for page in pages:
                    uri = warc.header_uri(page["url"])
                    record = _encode_page_record(page, uri, date, compression)
                    location = {
                        "offset": offset,
                        "length": len(record),
                        "filename": name,
                    }
                    lines.append(warc.format_index_line(uri, timestamp, location))
                    offset += member.write(record)
                    checksum.update(record)
            index = "".join(sorted(lines)).encode()
            archive.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
            contents = {
                _WARC_MEMBER: (checksum, offset),
                _INDEX_MEMBER: (hashlib.sha256(index), len(index)),
            }
            resources = [
                {"path": path, "hash": f"sha256:{digest.hexdigest()}", "bytes": size}
                for path, (digest, size) in contents.items()
            ]
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            archive.writestr("datapackage.json", json.dumps(manifest))
    fs.move(temp_path, path)
    return len(lines)


def _repartition_ranges(
    ranges: DataFrame, num_partitions: int, partition_expr: str
) -> DataFrame:
    partitioned = ranges.repartition(num_partitions, "package", F.expr(partition_expr))
    return partitioned.sortWithinPartitions("package", "start")


def _map_packages(
    df: DataFrame,
    read_fn: Callable[[pa.NativeFile, Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Group consecutive rows by ``package`` and call ``read_fn`` with the open file and its rows."""

    def read_partition(batches: Batches) -> Iterator[dict]:
        rows = (row for batch in batches for row in _rows(batch))
        for package, package_rows in itertools.groupby(rows, itemgetter("package")):
            fs, path = FileSystem.from_uri(to_arrow_uri(package))
            with fs.open_input_file(path) as file:
                yield from (
                    result | {"package": package}
                    for result in read_fn(file, package_rows)
                )

    return map_batches(
        df,
        lambda batches: _batch_rows(read_partition(batches), schema),
        from_arrow_schema(schema),
    )


def _try_list_ranges(
    stretch_bytes: int, file: pa.NativeFile, _: Iterator[dict]
) -> Iterator[dict]:
    try:
        yield from _list_ranges(file, stretch_bytes)
    except warc.CORRUPTION_ERRORS as error:
        yield {"error": repr(error)}


def _list_ranges(file: pa.NativeFile, stretch_bytes: int) -> Iterator[dict]:
    """Yield the byte range of each indexed record and of each split of the unindexed members."""
    members = read_directory(file)
    warcs: dict[str, Member] = {
        posixpath.basename(entry.name): entry
        for entry in members
        if entry.name.endswith((".warc", ".warc.gz"))
    }
    if compressed := [
        name for name, member in warcs.items() if member.method != STORED
    ]:
        raise CorruptArchiveError(
            f"{compressed[0]} is not stored as it is, so it has no byte ranges"
        )
    starts = {name: entry.data_start(file) for name, entry in warcs.items()}
    unindexed = dict(warcs)
    for index in members:
        if index.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            blocks = index.blocks(file)
            index_blocks = warc.gunzip(blocks) if index.name.endswith(".gz") else blocks
            for filename, offset, length in warc.parse_index_entries(index_blocks):
                name = posixpath.basename(filename)
                unindexed.pop(name, None)
                if not 0 <= offset < offset + length <= warcs[name].size:
                    raise CorruptArchiveError(f"The index points beyond {name}")
                yield {
                    "member": warcs[name].name,
                    "start": starts[name] + offset,
                    "length": length,
                }
    for name, member in unindexed.items():
        splits = split_member(member.name, starts[name], member.size, stretch_bytes)
        yield from map(FileSplit._asdict, splits)


def _scan_splits_speculatively(
    file: pa.NativeFile, stretches: Iterator[dict]
) -> Iterator[dict]:
    for row in stretches:
        yield row | FileSplit(*map(row.get, FileSplit._fields)).guess(file)._asdict()


def _confirm(file: pa.NativeFile, walks: Iterator[dict]) -> Iterator[dict]:
    def parse_row(row: dict) -> tuple[FileSplit, SplitScan]:
        return FileSplit(*map(row.get, FileSplit._fields)), SplitScan(
            *map(row.get, SplitScan._fields)
        )

    for member, rows in itertools.groupby(walks, itemgetter("member")):
        for scan_start, lengths, error in reconcile_scans(file, map(parse_row, rows)):
            for start, length in zip(
                itertools.accumulate(lengths, initial=scan_start), lengths
            ):
                yield {"member": member, "start": start, "length": length}
            if error:
                yield {"member": member, "error": error}


def _fetch_records(file: pa.NativeFile, locations: Iterator[dict]) -> Iterator[dict]:
    """Read the records that start in the same block of a package with a single request."""
    blocks = itertools.groupby(
        locations, lambda row: None if row["error"] else row["start"] // READ_BYTES
    )
    for block, rows in blocks:
        yield from rows if block is None else _fetch_block(file, list(rows))


def _fetch_block(file: pa.NativeFile, rows: list[dict]) -> Iterator[dict]:
    read_start = rows[0]["start"]
    content = file.read_at(
        max(row["start"] + row["length"] for row in rows) - read_start, read_start
    )
    for row in rows:
        offset = row["start"] - read_start
        try:
            headers, payload = warc.decode_record(
                content[offset : offset + row["length"]]
            )
        except warc.CORRUPTION_ERRORS as error:
            yield row | {"error": repr(error)}
        else:
            header_values = {
                column: headers.get(name) for column, name in _HEADER_COLUMNS.items()
            }
            yield row | header_values | {"payload": payload}
