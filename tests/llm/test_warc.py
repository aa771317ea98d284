"""Test WARC round trips and recovery from corruption, using synthetic pages and archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from sluiceway.llm import warc, warc_format
from sluiceway.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    find_record_bounds,
    serialize_record,
    salvage,
)
from sluiceway.runtime import create_local_df
from tests.llm.corpora import to_multiset, generate_text, with_colliding_columns


def make_record(record_id, payload):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{record_id}>",
        "WARC-Date": "2025",
    }
    return serialize_record(fields, payload)


def read(content, limit=10**6):
    return list(salvage(io.BytesIO(content), limit))


def corrupted_archive(rng):
    """Build an archive of plain, gzipped, nested and truncated records mixed with junk bytes."""
    encoders = [bytes, gzip.compress, lambda content: gzip.compress(content, 0)]
    chunks = []
    for record_id in range(25):
        nested = b"".join(
            rng.choice(encoders)(make_record(-n, b"inner"))
            for n in range(rng.randrange(6))
        )
        valid = rng.choice(encoders)(
            make_record(record_id, nested + generate_text(20, record_id).encode())
        )
        truncated = valid[: rng.randrange(len(valid))]
        chunks.append(
            rng.choice([valid, valid, valid, truncated, bytes(900), gzip.compress(b"")])
        )
    return b"".join(chunks)


def summarize_entries(entries):
    corrupt_offsets = [
        offset
        for entry in entries
        if isinstance(entry, CorruptRange)
        for offset in range(entry.start, entry.end)
    ]
    return [
        entry for entry in entries if isinstance(entry, WarcRecord)
    ], corrupt_offsets


def make_pages_df(spark, *pages):
    records = [dict(zip(["page_id", "url", "html"], page)) for page in pages]
    return with_colliding_columns(
        create_local_df(spark, records, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_corruption_drops_only_affected_record(pack):
    rng = random.Random(1)
    payloads = [generate_text(num_words, 1).encode() for num_words in (9, 5000, 0, 40)]
    for _ in range(300):
        members = [
            pack(make_record(record_id, payload))
            for record_id, payload in enumerate(payloads)
        ]
        corrupt_index = rng.randrange(len(members))
        offset = rng.randrange(
            10 if pack is gzip.compress else 75, len(members[corrupt_index]) - 4
        )
        head = members[corrupt_index][:offset]
        tail = members[corrupt_index][offset:]
        members[corrupt_index] = rng.choice(
            [head, tail, head + bytes(40_000), head + b"\r\n\xff" + tail]
        )
        entries = read(b"".join(members))
        bounds = [0, *accumulate(map(len, members))]
        assert [entry[:2] for entry in entries] == list(zip(bounds, bounds[1:]))
        assert isinstance(entries.pop(corrupt_index), CorruptRange)
        assert [entry.payload for entry in entries] == payloads[
            :corrupt_index
        ] + payloads[corrupt_index + 1 :]


def test_each_check_reports_its_corruption_reason():
    valid = make_record(1, b"payload")
    compressed = gzip.compress(make_record(1, b"payload"))
    content_by_reason = {
        "no version line": b"junk",
        "malformed header": valid.replace(b"WARC-Date:", b"WARC Date"),
        "missing or repeated field": valid.replace(b"WARC-Date", b"WARC-Type"),
        "impossible content length": valid.replace(b"Length: 7", b"Length: -7"),
        "wrong content length": valid.replace(b"Length: 7", b"Length: 6"),
        "wrong digest": valid.replace(b"payload", b"paylord"),
        "corrupt gzip member": compressed[:-8] + bytes(8),
        "truncated gzip member": compressed[:-3],
    }
    for reason, content in content_by_reason.items():
        assert read(content, limit=1000) == [CorruptRange(0, len(content), reason)]
        assert read(content, limit=3) == [CorruptRange(0, len(content), reason)]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_oversized_record_is_sized_and_hashed_in_bounded_memory(monkeypatch, pack):
    monkeypatch.setattr(warc_format, "HELD_MEMBER_BYTES", 50_000)
    payload = b"0123456789" * 3_000_000
    content = pack(make_record(1, payload) + make_record(2, b"next"))
    tracemalloc.start()
    oversized_record, next_record = read(content)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert oversized_record[3:] == (
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        None,
    )
    assert next_record.payload == b"next"
    assert peak_bytes < len(payload) / 4


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_overstated_content_length_does_not_drop_next_record(pack):
    corrupt_record = make_record(1, b"payload").replace(
        b"Length: 7", b"Length: 7000000000"
    )
    corrupt_range, next_record = read(pack(corrupt_record + make_record(2, b"next")))
    assert (corrupt_range.damage, next_record.payload) == (
        "wrong content length",
        b"next",
    )


@pytest.mark.parametrize("piece", [1, 3, 7])
def test_streamed_payload_excludes_http_headers(monkeypatch, piece):
    monkeypatch.setattr(warc_format, "_PIECE_BYTES", piece)
    body = b"one\r\n\r\ntwo"
    content = make_record(1, b"HTTP/1.1 200 OK\r\n\r\n" + body)
    [entry] = read(
        content.replace(b"\r\n", b"\r\nContent-Type: application/http\r\n", 1), limit=5
    )
    assert entry[3:] == (len(body), hashlib.sha256(body).hexdigest(), None)


def test_catalogue_includes_oversized_page_and_its_revisit(spark, tmp_path):
    html = "<p>large</p>" * 500
    archive_dir = f"{tmp_path}/archives"
    warc.write_archives(
        make_pages_df(spark, (1, "a", html), (2, "b", html)), archive_dir
    )
    entries_df = warc.read_archives(spark, archive_dir, max_record_bytes=1000)
    size_and_digest = len(html), hashlib.sha256(html.encode()).hexdigest()
    expected = [
        (1, *size_and_digest, "response", None),
        (2, *size_and_digest, "revisit", 1),
    ]
    assert to_multiset(warc.build_page_catalogue(entries_df)) == to_multiset(expected)
    assert warc.get_quarantine_log(entries_df).isEmpty()


def test_single_member_gzip_archive_is_read_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_format, "HELD_MEMBER_BYTES", 50_000)
    records = [
        make_record(record_id, b"%05d" % record_id * 4000) for record_id in range(1000)
    ]
    member = gzip.compress(
        b"".join([*records[:500], bytes(5 << 20), *records[500:]]), 1
    )
    file = io.BytesIO(member + make_record(1000, b"01000"))
    tracemalloc.start()
    actual = [(*entry[:2], entry[-1][:5]) for entry in salvage(file, 20_000)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual.pop() == (len(member), len(file.getvalue()), b"01000")
    assert actual.pop(500) == (0, len(member), "no version line"[:5])
    assert actual == [
        (0, len(member), b"%05d" % record_id) for record_id in range(1000)
    ]
    assert peak_bytes < 1 << 20


@pytest.mark.parametrize("level", [0, 6])
def test_truncated_member_yields_earlier_records_exactly_once(level):
    payloads = [generate_text(30, seed).encode() for seed in range(60)]
    records = [
        make_record(record_id, payload) for record_id, payload in enumerate(payloads)
    ]
    member = gzip.compress(b"".join(records), level)
    next_member = gzip.compress(make_record(60, b"later"))
    for cutoff in range(20, len(member) - 20, 397):
        content = zlib.decompressobj(31).decompress(member[:cutoff])
        complete_payloads = payloads[: max(0, content.count(b"WARC/1.1\r\n") - 1)]
        *recovered, corrupt_range = read(member[:cutoff])
        assert [
            entry.payload for entry in recovered[: len(complete_payloads)]
        ] == complete_payloads
        entries = read(member[:cutoff] + next_member)
        recovered_payloads = [
            entry.payload for entry in entries if isinstance(entry, WarcRecord)
        ]
        assert recovered_payloads == [
            *payloads[: len(recovered_payloads) - 1],
            b"later",
        ]
        assert entries[-1].start == corrupt_range.end == cutoff


def test_corrupt_member_yields_only_records_with_matching_digest():
    unverifiable_record = make_record(2, b"two").replace(b"sha256:", b"unknown:")
    records = [
        make_record(1, b"one"),
        unverifiable_record,
        *(make_record(n, b"text %d" % n) for n in (3, 4, 5)),
    ]
    original = b"".join(records)
    altered = b"".join(records).replace(b"text 3", b"text 9")
    member = gzip.compress(altered)[:-8] + gzip.compress(original)[-8:]
    *recovered, corrupt_range = read(member)
    assert [entry.payload for entry in recovered] == [b"one", b"text 4"]
    assert corrupt_range == CorruptRange(0, len(member), "corrupt gzip member")


def test_reads_format_variants_from_other_writers():
    nested_record = make_record(2, b"a record inside a payload")
    digest = base64.b32encode(hashlib.sha1(nested_record).digest())
    third_party_record = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <urn:1>\r\nWARC-Date: 2025\r\n"
        b"Note: two\r\n\tlines\r\nWARC-Payload-Digest: sha1:%s\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(nested_record), nested_record)
    entries = read(gzip.compress(third_party_record * 2) + third_party_record)
    assert [type(entry) for entry in entries] == [WarcRecord] * 3
    assert {(entry.fields["note"], entry.payload) for entry in entries} == {
        ("two lines", nested_record)
    }


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0])
def test_quarantines_corrupt_ranges_and_reads_later_records(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", whole_file_bytes)
    html = generate_text(50, 1)
    pages_df = make_pages_df(
        spark, (1, "a", html), (2, "b", html), (3, "c", "other")
    ).coalesce(1)
    warc.write_archives(pages_df, f"{tmp_path}/sound")
    [content] = [file.read_bytes() for file in tmp_path.glob("sound/part-*")]
    first_page = next(
        entry for entry in read(content) if entry.fields["warc-page-id"] == "1"
    )
    corrupted = content[: first_page.end - 8] + bytes(8) + content[first_page.end :]
    (tmp_path / "a b.warc.gz").write_bytes(corrupted)
    (tmp_path / "empty.warc.gz").touch()

    entries_df = warc.read_archives(spark, f"{tmp_path}/*.gz")
    quarantine_df = warc.get_quarantine_log(entries_df).drop("file")
    assert quarantine_df.collect() == [
        (first_page.start, first_page.end, "corrupt gzip member")
    ]
    recovered_df = warc.build_page_catalogue(entries_df).drop("payload_digest")
    assert to_multiset(recovered_df) == to_multiset(
        [(2, None, "revisit", None), (3, 5, "response", None)]
    )


@pytest.mark.parametrize("size", [37, 500, 4000])
def test_byte_range_reads_match_sequential_read(size):
    for seed in range(40):
        content = corrupted_archive(random.Random(seed))
        file, entries, start = io.BytesIO(content), [], 0
        for split_start in range(0, len(content), size):
            entries += salvage(file, 10**6, start, split_start + size)
            _, next_start = find_record_bounds(file, 10**6, start, split_start + size)
            first_offset, end_offset = find_record_bounds(
                file, 10**6, split_start, split_start + size
            )
            if start == first_offset or start >= end_offset:
                assert max(start, end_offset) == next_start
            start = next_start
        assert summarize_entries(entries) == summarize_entries(read(content))


def test_large_archive_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 200)
    # With this seed, the initial scan for record boundaries ends at the wrong offset.
    contents = [
        corrupted_archive(random.Random(21)),
        make_record(1, b"small"),
        make_record(2, bytes(300)),
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index}.warc").write_bytes(content)
    entries_df = warc.read_archives(spark, str(tmp_path), task_bytes=1000)
    rows = entries_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows}) > 8
    for file_index, content in enumerate(contents):
        file_rows = [row for row in rows if row.file.endswith(f"/{file_index}.warc")]
        records, corrupt_offsets = summarize_entries(read(content))
        actual = sorted((row.start, row.payload) for row in file_rows if not row.damage)
        assert actual == sorted((entry.start, entry.payload) for entry in records)
        assert (
            sorted(
                offset
                for row in file_rows
                if row.damage
                for offset in range(row.start, row.end)
            )
            == corrupt_offsets
        )


def test_reads_large_files_from_spark_only_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 0)
    (tmp_path / "a.warc").write_bytes(make_record(1, b"payload"))
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.crawl.link./archives", tmp_path.as_uri())
    entries_df = warc.read_archives(session, "viewfs://crawl/archives")
    assert to_multiset(entries_df.select("payload")) == to_multiset([(b"payload",)])


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 50
    huge_html = "\r\n\r\nWARC/1.1\r\n\x00" + "x" * (17 << 20)
    original_id_by_page = {
        (5, "http://example.org/a b\r\nInjected: 1", large_html): 3,
        (3, None, large_html): None,
        (None, "u", large_html): 3,
        (6, "u", "x" * 99): None,
        (7, "u", "x" * 99): None,
        (8, "u", None): None,
        (9, "", ""): None,
        (10, "u", huge_html): None,
    }
    rows = [*original_id_by_page, (3, None, large_html)]
    warc.write_archives(
        make_pages_df(spark, *rows), f"{tmp_path}/out", records_per_file=2
    )
    expected = []
    for page in rows:
        payload = (page[2] or "").encode()
        record_type = "revisit" if original_id_by_page[page] else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (page[0], len(payload), digest, record_type, original_id_by_page[page])
        )
    assert to_multiset(
        warc.build_page_catalogue(warc.read_archives(spark, f"{tmp_path}/out"))
    ) == to_multiset(expected)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*")
    )
    assert (
        decompressed.count(b"WARC-Type: ") == len(rows)
        and b"\nInjected" not in decompressed
    )


def test_empty_input_produces_empty_catalogue(spark, tmp_path):
    warc.write_archives(make_pages_df(spark), f"{tmp_path}/out")
    assert warc.build_page_catalogue(
        warc.read_archives(spark, f"{tmp_path}/out")
    ).isEmpty()
