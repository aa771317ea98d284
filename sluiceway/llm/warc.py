"""Write web pages as WARC archives and read them back, recovering records from corrupt files."""

from __future__ import annotations

import gzip
import io
import string
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sluiceway.llm.arrays import CHUNK_BYTES, rebatch_by_size
from sluiceway.llm.frames import materialize_to_scratch
from sluiceway.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    find_record_bounds,
    serialize_record,
    salvage,
)
from sluiceway.runtime import union_by_name

# Spark loads files up to this size whole. Larger files are streamed through Arrow.
WHOLE_FILE_BYTES = 64 << 20
# Archives are typically about 1 GB, so only unusually large ones are split across tasks.
TASK_BYTES = 2 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "streamed_bytes": pa.int64(),
        "streamed_digest": pa.string(),
    }
)
_RANGE_PROBE_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(["start", "stop", "first_record", "end"], pa.int64())
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_file: int = 5_000,
) -> None:
    """Write one gzip member per page (``page_id``, ``url``, ``html``) to a new ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisits that refer to it. Spark commits the files, so a
    failed task leaves no partial archive. The files are gzipped WARC despite their ``.txt`` suffix.

    Null html is treated as empty, a null URL becomes ``about:blank``, and null ids sort last. Ties
    on id are broken by the smaller record id. Rows identical in all three columns share a record id
    but are each written. Other columns are ignored, and empty input writes no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id(to_json(struct("page_id", "url", "digest"))))
    first_capture = F.min(struct(col("page_id").isNull(), "page_id", "record_id"))
    originals = materialize_to_scratch(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture["record_id"].alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    serialize = partial(
        _build_gzip_members, date=f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    )
    members = captures.join(originals, "digest", "left").mapInArrow(
        serialize, "member binary"
    )
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 << 20,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Read plain or gzipped WARC files from a directory or glob pattern.

    Returns one row per record and per quarantined corrupt range, with its ``file`` and its
    ``start`` and ``end`` offsets. A record has ``fields``, keyed by lowercase name, and a
    ``payload``; a corrupt range has the reason in ``damage``. Records after a corrupt range are
    recovered. A record larger than ``max_record_bytes`` is validated without being buffered: its
    ``payload`` is null, and ``streamed_bytes`` and ``streamed_digest`` give the payload's size and
    SHA-256. An empty file returns no rows.

    Large files are streamed, and files larger than ``task_bytes`` are split across tasks at the
    cost of a second pass. A corrupt range that crosses a split boundary is reported in parts, and a
    gzip member is never split. On filesystems that only Spark can open, files are loaded whole,
    subject to Spark's 2 GB limit.
    """
    if task_bytes < 1:
        raise ValueError("task_bytes must be positive")
    files = spark.read.format("binaryFile").load(path)
    files = files.withColumns({"file": col("_metadata.file_path"), "start": lit(0)})
    should_stream = col("length") > WHOLE_FILE_BYTES
    split_count_expr = F.sum(expr(f"(length - 1) DIV {task_bytes:d}"))
    sample_file, split_count = (
        files.where(should_stream).agg(F.min("file"), split_count_expr).first()
    )
    if sample_file and not _can_stream(sample_file):
        should_stream, split_count = lit(False), 0
    range_dfs = [
        files.where(~should_stream).select(
            "file", "start", col("length").alias("stop"), "content"
        ),
        files.where(should_stream).select(
            "file", "start", lit(task_bytes).alias("stop")
        ),
    ]
    if split_count:
        range_dfs.append(
            _plan_remaining_ranges(
                files.where(should_stream), split_count, task_bytes, max_record_bytes
            )
        )
    read_entries = partial(_read_entry_batches, max_record_bytes=max_record_bytes)
    return union_by_name(range_dfs).mapInArrow(
        read_entries, from_arrow_schema(_ENTRY_SCHEMA)
    )


def get_quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` could not recover, with the reason for each."""
    return entries.where(col("damage").isNotNull()).select(
        "file", "start", "end", "damage"
    )


def build_page_catalogue(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit record recovered by ``read_archives``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload. A revisit takes
    them from the page it ``refers_to``; all three columns are null if that record is missing.
    """
    fields = col("fields")
    captures = materialize_to_scratch(
        entries.where(fields["warc-type"].isin("response", "revisit")).select(
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
            coalesce("streamed_bytes", length("payload")).alias("payload_bytes"),
            coalesce("streamed_digest", sha2("payload", 256)).alias("payload_digest"),
        )
    )
    responses = captures.where(col("record_type") == "response")
    originals = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    revisits = (
        captures.where(col("record_type") == "revisit")
        .select("page_id", "record_type", "holder")
        .join(
            materialize_to_scratch(originals.dropDuplicates(["holder"])),
            "holder",
            "left",
        )
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _record_id(record_key: Column) -> Column:
    """Build a deterministic version 8 UUID from SHA-256, so task retries write the same id."""
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha2(record_key, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_gzip_members(
    batches: Iterable[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "payload"):
        members = [
            _compress_record(_record(capture, date)) for capture in batch.to_pylist()
        ]
        yield pa.record_batch({"member": members})


def _record(capture: dict, date: str) -> bytes:
    is_revisit = capture["original"] not in (None, capture["record_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], safe=string.punctuation),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Refers-To": capture["original"] if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(capture["payload"])
    return serialize_record(
        fields, http_header if is_revisit else http_header + capture["payload"]
    )


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark writes back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended so that the dropped byte is still zero.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _plan_remaining_ranges(
    files: DataFrame, split_count: int, size: int, max_record_bytes: int
) -> DataFrame:
    """Return ``start`` and ``stop`` for each range after a ``file``'s first, one range per task.

    A payload may contain nested WARC records, so each range must start where the previous one ends.
    Ranges are probed speculatively to find those offsets. A probe is valid if the preceding probes
    end at its start, at its first record, or at or past its end. The few invalid probes are retried
    from the offset where the preceding ones end.
    """

    def run_probes(ranges: DataFrame, num_tasks: int) -> DataFrame:
        partitioned = ranges.select("file", "start", "stop").repartitionByRange(
            num_tasks, "file", "stop"
        )
        probe_batches = partial(_probe_ranges, max_record_bytes=max_record_bytes)
        return partitioned.mapInArrow(
            probe_batches, from_arrow_schema(_RANGE_PROBE_SCHEMA)
        )

    stops = explode(sequence(lit(size), col("length") - 1, lit(size)))
    ranges = files.where(col("length") > size).withColumn("stop", stops)
    probes = run_probes(ranges.withColumn("start", col("stop") - size), split_count)
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_end = coalesce(F.max("end").over(preceding_window), lit(0))
    is_valid = expr("reached = start OR reached <=> first_record OR reached >= end")
    while True:
        probes = materialize_to_scratch(probes.withColumn("reached", previous_end))
        retry_ranges = probes.where(~is_valid).withColumn("start", col("reached"))
        if not (retry_count := retry_ranges.count()):
            break
        probes = union_by_name(
            [probes.where(is_valid), run_probes(retry_ranges, retry_count)]
        )
    next_range_cols = {"start": greatest("reached", "end"), "stop": col("stop") + size}
    ranges = probes.withColumns(next_range_cols).select("file", *next_range_cols)
    return ranges.repartitionByRange(split_count, "file", "stop")


def _probe_ranges(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe in batch.to_pylist():
            with io.BufferedReader(
                _open_input_file(probe["file"]), CHUNK_BYTES
            ) as file:
                first_record, end = find_record_bounds(
                    file, max_record_bytes, probe["start"], probe["stop"]
                )
            yield pa.RecordBatch.from_pylist(
                [probe | {"first_record": first_record, "end": end}],
                _RANGE_PROBE_SCHEMA,
            )


def _read_entry_batches(
    batches: Iterable[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        range_columns = batch.select(["file", "start", "stop"]).to_pydict().values()
        for uri, start, stop, content in zip(*range_columns, batch["content"]):
            source = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_input_file(uri)
            )
            with io.BufferedReader(source, CHUNK_BYTES) as file:
                for entry in salvage(file, max_record_bytes, start, stop):
                    rows.append({"file": uri, **entry._asdict()})
                    if (
                        buffered_bytes := buffered_bytes + _estimate_entry_bytes(entry)
                    ) > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _can_stream(uri: str) -> bool:
    try:
        _open_input_file(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _estimate_entry_bytes(entry: WarcRecord | CorruptRange) -> int:
    """Estimate the in-memory size of an entry in bytes."""
    return 1024 + (len(entry.payload or b"") if isinstance(entry, WarcRecord) else 0)
