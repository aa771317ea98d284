"""Test CSV ingestion and the ledger of processed files, using synthetic files on disk."""

from __future__ import annotations

import gzip
import os
import zlib
from datetime import datetime

import pytest

from sluiceway import CHURN, Lake, Run, landed_files
from sluiceway.plans import refine
from sluiceway.plans.ingest import ingest, store_bronze
from sluiceway.presets.churn import TELCO_HEADERS
from sluiceway.sources import csv_files, text_files
from sluiceway.sources.replay import restore_files
from tests.builders import (
    CSV_HEADER,
    make_csv_line,
    make_bronze_df,
    get_statuses,
    table,
    values,
    write_file,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def ingest_batch(lake, input_dir, batch_id, role="scoring", renames=None):
    source_files = landed_files(lake.spark, {batch_id: str(input_dir)})
    return ingest(lake, [Run(batch_id, role)], source_files, renames)[batch_id]


def scan(spark, input_dir, *columns):
    files = text_files.with_headers(csv_files.list_files(spark, str(input_dir)))
    return csv_files.read_files(files, columns)


def test_file_is_ingested_once_per_environment_and_role(spark, lake, inbox, tmp_path):
    write_file(
        inbox / "day [1] 50% a+b.csv",
        CSV_HEADER,
        make_csv_line("C1"),
        make_csv_line("C1"),
    )
    assert ingest_batch(lake, inbox, "b1").facts == {"bronze_rows": 2, "new_files": 1}
    assert ingest_batch(lake, inbox, "b1").status == "ingested"
    assert ingest_batch(lake, inbox, "b2").status == "no_new_files"
    assert ingest_batch(lake, inbox, "b3", "training").status == "ingested"
    dev_lake = Lake(spark, str(tmp_path / "lake"), "dev", CHURN)
    assert ingest_batch(dev_lake, inbox, "b4").status == "ingested"

    assert values(lake.ledger.read(), "batch_id") == ["b1", "b3"]
    assert values(lake.bronze.read(), "batch_id") == ["b1", "b1", "b3", "b3"]
    assert lake.bronze.read().first().source_file.endswith("/day [1] 50% a+b.csv")


def test_modified_file_is_reingested(lake, inbox, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    write_file(inbox / "same.csv", CSV_HEADER, make_csv_line("C1"))
    write_file(inbox / "touched.csv", CSV_HEADER, make_csv_line("C2"))
    ingest_batch(lake, inbox, "b1")
    os.utime(inbox / "touched.csv", (86_400, 86_400))
    ingest_batch(lake, inbox, "b2")
    assert values(lake.bronze.read(["b2"]), "customer_id") == ["C2"]
    ledger_df = lake.ledger.read().filter("batch_id = 'b2'")
    assert values(ledger_df, "source_modified_ts") == [datetime(1970, 1, 2)]


def test_retry_after_crash_before_ledger_write_is_idempotent(spark, lake, inbox):
    write_file(inbox / "a.csv", CSV_HEADER, make_csv_line("C1"))
    store_bronze(lake, [Run("b1")], landed_files(spark, {"b1": str(inbox)}))
    assert lake.ledger.read().count() == 0
    ingest_batch(lake, inbox, "b1")
    assert (lake.bronze.read().count(), lake.ledger.read().count()) == (1, 1)


def test_runs_in_same_job_cannot_ingest_same_file(spark, lake, inbox):
    write_file(inbox / "a.csv", CSV_HEADER, make_csv_line("C1"))
    source_files = landed_files(spark, {"b1": str(inbox), "b2": str(inbox)})
    report = ingest(lake, [Run("b1"), Run("b2")], source_files)
    assert get_statuses(report) == {"b1": "ingested", "b2": "no_new_files"}


def test_rejected_run_does_not_claim_files(spark, lake, inbox):
    write_file(inbox / "shared.csv", CSV_HEADER, make_csv_line("C1"))
    write_file(inbox / "wider.csv", f"{CSV_HEADER},more", make_csv_line("C2"))
    source_files = landed_files(spark, {"a": str(inbox), "b": f"{inbox}/shared.csv"})
    report = ingest(lake, [Run("a"), Run("b")], source_files)
    assert get_statuses(report) == {"a": "header_mismatch", "b": "ingested"}


def test_control_character_lines_are_stored_and_fail_validation(lake, inbox):
    write_file(
        inbox / "a.csv",
        CSV_HEADER,
        make_csv_line("C1"),
        "\t",
        "  ",
        "\x01",
        make_csv_line("C2"),
    )
    assert ingest_batch(lake, inbox, "b1").facts["bronze_rows"] == 4
    assert refine.build_silver(lake, ["b1"])["b1"].reason.startswith("2 invalid row(s)")


def test_files_with_spark_only_codec_are_read_in_chunks(spark, inbox, monkeypatch):
    for module in (csv_files, text_files):
        monkeypatch.setattr(module, "FILES_PER_SCAN", 2)
    inbox.mkdir()
    for file_index, content in enumerate(
        [b"n\n0\nn\n", b"n\n \n", b"x,n\n,2", b"\nn\n"]
    ):
        (inbox / f"{file_index}.csv.deflate").write_bytes(zlib.compress(content))
    assert values(scan(spark, inbox, "n"), "n") == ["0", "2", "n", None]


def test_runs_are_validated_independently(spark, lake, inbox):
    write_file(
        inbox / "good/a.csv", f"{CSV_HEADER},agent_note", f"{make_csv_line('C1')},hello"
    )
    write_file(inbox / "good/only-header.csv", "other,names", "", "  ")
    write_file(inbox / "empty/a.csv", CSV_HEADER)
    write_file(inbox / "mixed/a.csv", CSV_HEADER, make_csv_line("C1"))
    write_file(inbox / "mixed/b.csv", f"{CSV_HEADER},more", make_csv_line("C2"))
    write_file(
        inbox / "renamed/a.csv",
        CSV_HEADER.replace("tech_s", "Tech_S"),
        make_csv_line("C1"),
    )
    write_file(inbox / "nulls/a.csv", CSV_HEADER, make_csv_line("C1", tech_support=""))
    batch_ids = ["good", "empty", "mixed", "renamed", "nulls", "absent"]
    source_files = landed_files(
        spark, {batch_id: f"{inbox}/{batch_id}/*.csv" for batch_id in batch_ids}
    )

    report = ingest(lake, [Run(batch_id) for batch_id in batch_ids], source_files)
    report += refine.build_silver(lake, report.succeeded)
    report += refine.build_gold(lake, report.succeeded)
    assert get_statuses(report) == {
        "good": "featured",
        "empty": "no_new_files",
        "absent": "no_new_files",
        "mixed": "header_mismatch",
        "renamed": "silver_rejected",
        "nulls": "gold_rejected",
    }
    assert report["renamed"].reason == "missing columns: tech_support"
    assert values(lake.ledger.read(), "batch_id") == ["good", "nulls", "renamed"]
    assert values(lake.silver.read(["good"]), "agent_note") == ["hello"]
    assert "agent_note" not in lake.silver.read(["nulls"]).columns
    assert values(lake.gold.read(), "batch_id") == ["good"]


def test_extra_columns_do_not_overwrite_other_columns(lake, inbox):
    extra_columns = "batch_id,Source_File,churn_label,spend_delta,write_id,a.b,,x,x,kept,my note,_valid"
    write_file(
        inbox / "a.csv",
        f"{CSV_HEADER},{extra_columns}",
        make_csv_line("C1") + ",?" * 12,
    )
    ingest_batch(lake, inbox, "b1")
    refine.build_silver(lake, ["b1"]).raise_for_failures()
    refine.build_gold(lake, ["b1"]).raise_for_failures()
    assert list(lake.bronze.read().first()).count("?") == 12
    assert values(lake.gold.read(), "batch_id", "churn_label", "spend_delta") == [
        ("b1", 0, 5.0)
    ]


def test_extra_column_name_case_is_preserved_per_run(spark, lake, inbox):
    column_by_batch = {"b1": "Note", "b2": "note"}
    for batch_id, column in column_by_batch.items():
        write_file(
            inbox / f"{batch_id}.csv",
            f"{CSV_HEADER},{column}",
            f"{make_csv_line('C1')},{batch_id}",
        )
    source_files = landed_files(
        spark, {batch_id: f"{inbox}/{batch_id}.csv" for batch_id in column_by_batch}
    )
    ingest(lake, [Run(batch_id) for batch_id in column_by_batch], source_files)
    refine.build_silver(lake, column_by_batch)
    for batch_id, column in column_by_batch.items():
        assert lake.silver.read([batch_id]).first()[column] == batch_id


def test_telco_headers_can_be_mapped(lake, inbox):
    write_file(inbox / "a.csv", ",".join(TELCO_HEADERS), make_csv_line("C1"))
    ingest_batch(lake, inbox, "b1", renames=TELCO_HEADERS)
    assert refine.build_silver(lake, ["b1"])["b1"].facts == {"silver_rows": 1}


def test_each_file_is_parsed_with_its_own_header(spark, inbox):
    write_file(
        inbox / "1.csv",
        "a,b",
        " ,c:\\x",
        '"x,""y""",""',
        "",
        "short",
        "1,2,3",
        "a,b",
        ",",
    )
    write_file(inbox / "2.csv", "b,A,a", "#1,2,3")
    (inbox / "3.csv.gz").write_bytes(
        gzip.compress('\ufeff"a","b"\r\nzip,ped\r\n'.encode())
    )
    expected = [
        (" ", "c:\\x", False),
        ('x,"y"', None, False),
        ("short", None, True),
        ("1", "2", True),
        ("a", "b", False),
        (None, None, False),
        ("3", "#1", False),
        ("zip", "ped", False),
    ]
    parsed_df = scan(spark, inbox, "a", "b")
    assert values(parsed_df, "a", "b", "_ragged") == sorted(expected, key=repr)
    assert (parsed_df.count(), parsed_df.filter("_ragged").count()) == (8, 2)


def test_file_split_across_partitions_skips_only_header(spark, inbox, configure):
    configure("spark.sql.files.maxPartitionBytes", "256")
    write_file(inbox / "long.csv", "n", *range(500))
    assert sorted(map(int, values(scan(spark, inbox, "n"), "n"))) == list(range(500))


def test_long_captured_file_is_restored_as_parts_with_headers(spark, inbox):
    lines = ["n", "\t", " ", *map(str, range(20))]
    line_records = [
        {"source_file": "é.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]
    restore_files(
        table(spark, "landed_lines", *reversed(line_records)),
        str(inbox),
        lines_per_part=5,
    )
    assert len(list(inbox.glob("*/*.txt"))) == 5
    assert values(scan(spark, inbox, "n"), "n") == sorted(["\t", *lines[3:]], key=repr)


def test_resume_gold_builds_only_missing_or_stale_batches(spark, lake):
    refine.store_silver(lake, make_bronze_df(spark, {}, {"batch_id": "b2"}))
    refine.build_gold(lake, ["b1"])
    assert refine.resume_gold(lake).succeeded == ["b2"]
    refine.store_silver(lake, make_bronze_df(spark, {"tenure": "30"}))
    assert refine.resume_gold(lake).succeeded == ["b1"]
    assert values(lake.gold.read(), "batch_id", "tenure") == [("b1", 30), ("b2", 12)]


def test_bad_rows_are_quarantined_and_overwritten_on_rerun(spark, lake):
    conflicting_row = {"customer_id": "C2", "tenure": "13"}
    refine.store_silver_with_quarantine(
        lake,
        make_bronze_df(
            spark, {}, {"tenure": "-1"}, {"customer_id": "C2"}, conflicting_row
        ),
    )
    assert values(lake.silver.read(), "customer_id", "tenure") == [("C1", 12)]
    assert values(lake.quarantine.read(), "tenure", "_fault", "_rule") == [
        ("-1", "invalid", "range"),
        ("12", "conflict", None),
        ("13", "conflict", None),
    ]
    refine.store_silver_with_quarantine(
        lake, make_bronze_df(spark, {}, conflicting_row)
    )
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (2, 0)
