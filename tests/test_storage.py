"""Tests for versioned batch tables, append-only logs, keyed tables and CSV exports."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from sluiceway.plans.upkeep import export_csv
from sluiceway.runtime import collect_summary, create_local_df, new_scratch_path
from sluiceway.sources.batches import BatchTable
from sluiceway.sources.history import AppendOnlyLog
from sluiceway.sources.keyed import KeyedTable
from tests.builders import values

SCHEMA = "batch_id string, item string"


def items(spark, *pairs):
    return create_local_df(
        spark, [{"batch_id": batch, "item": item} for batch, item in pairs], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "odd [name] 100%"), SCHEMA)


def test_rerun_overwrites_one_batch_and_retains_previous_versions(spark, table):
    assert table.read().count() == 0
    table.write(
        items(spark, ("007", "old"), ("..", "other"), ("x", "unnamed")), ["007", ".."]
    )
    table.write(items(spark, ("007", "new")).selectExpr("*", "1 AS added"), ["007"])

    current_rows = values(table.read(), "batch_id", "item", "added")
    assert current_rows == [("..", "other", None), ("007", "new", 1)]
    assert table.read([".."]).columns == ["batch_id", "item"]
    assert values(table.read_version("007", 0), "item") == ["old"]
    with pytest.raises(ValueError, match="no version 2"):
        table.read_version("007", 2)


def test_extend_is_idempotent_per_micro_batch(spark, table):
    table.write(items(spark, ("a", "old")), ["a"])
    for micro_batch_id in ("first", "first", "second"):
        table.extend(items(spark, ("a", micro_batch_id)), ["a"], micro_batch_id)
    assert values(table.read(), "item") == ["first", "old", "second"]
    table.write(items(spark, ("a", "new")), ["a"])
    assert values(table.read(), "item") == ["new"]
    assert values(table.read_version("a", 1), "item") == ["first", "old"]


def test_read_and_write_with_large_commit_log(spark, table):
    log_entry_exprs = [
        "string(id % 3) AS batch_id",
        "int(id DIV 3) AS batch_version",
        "false AS has_rows",
    ]
    table.log.append(spark.range(330_000).selectExpr(*log_entry_exprs))
    table.write(items(spark, ("1", "new")), ["1"])
    assert [commit.batch_version for commit in table.latest()] == [
        109_999,
        110_000,
        109_999,
    ]
    assert values(table.read(), "item") == ["new"]
    assert table.read_version("1", 105_000).isEmpty()


def test_rerun_with_empty_input_clears_batch(spark, table):
    table.write(items(spark, ("a", "old")), ["a"])
    table.write(items(spark), ["a"])
    assert table.read().count() == 0


def test_uncommitted_write_is_not_visible(spark, table, monkeypatch):
    table.write(items(spark, ("a", "finished")), ["a"])
    with monkeypatch.context() as patch:
        patch.setattr(table.log, "append_records", lambda entries: None)
        table.write(items(spark, ("a", "unfinished")), ["a"])
    assert values(table.read(), "item") == ["finished"]
    table.write(items(spark, ("a", "retried")), ["a"])
    assert values(table.read_version("a", 1), "item") == ["retried"]


@pytest.mark.parametrize("batch_id", ["", "a/b", "a b", "é", "a\n", None])
def test_unsafe_batch_ids_are_rejected(spark, table, batch_id):
    with pytest.raises(ValueError, match="Batch id"):
        table.write(items(spark), [batch_id])


def test_log_appends_to_seed_rows(spark, tmp_path):
    log_schema = f"{SCHEMA}, logged_ts timestamp_ntz"
    log = AppendOnlyLog(
        spark, str(tmp_path / "log"), log_schema, items(spark, ("a", "inherited"))
    )
    log.append(items(spark, ("b", "first")))
    log.append_records([{"item": "second"}])
    has_timestamp_df = log.read().selectExpr("item", "logged_ts IS NOT NULL AS stamped")
    assert dict(has_timestamp_df.collect()) == {
        "inherited": False,
        "first": True,
        "second": True,
    }


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["batch_id"], ["item"])
    newer_df = items(spark, ("a/b", "2"), ("", "1"))
    older_df = items(spark, ("a/b", "1"), ("c", "1"))
    for updates_df in (newer_df, older_df, items(spark), older_df):
        keyed_table.merge(updates_df)
    assert dict(keyed_table.read().collect()) == {"a/b": "2", "": "1", "c": "1"}


def test_small_merges_are_compacted_without_rewriting_base_level(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["batch_id"], ["item"])
    keyed_table.merge(items(spark, *[(str(key), "1") for key in range(1000)]))
    [base_commit] = keyed_table.levels.latest()
    for key in range(4):
        keyed_table.merge(items(spark, (str(key), "2")))
    [delta_commit] = [
        commit
        for commit in keyed_table.levels.latest()
        if commit.has_rows and commit != base_commit
    ]
    assert keyed_table.levels.scan([delta_commit]).count() == 4
    assert dict(keyed_table.read().groupBy("item").count().collect()) == {
        "1": 996,
        "2": 4,
    }


def test_csv_export_round_trip(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and encoding.
    edge_cases = [
        " ",
        "  x ",
        "\t",
        "a,b",
        '"',
        '""',
        '"q"',
        'a"b',
        "\\",
        'end\\"',
        "\\N",
        "#c",
    ]
    edge_cases += ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "\x00", "\ufeffx", "null"]
    edge_cases += ["回線☎", "é" * 30_000]
    df = items(
        spark, *[("a", text) for text in [*edge_cases, "", None]], ("b", "replaced")
    )
    path = str(tmp_path / "exports")
    export_csv(df.selectExpr("*", "item AS twin"), path, ["item", "twin"])
    rerun_df = items(spark, ("b", "new")).selectExpr("*", "item AS twin")
    exports = export_csv(rerun_df, path, ["item", "twin"])

    expected = [*edge_cases, None, None, "new"]
    assert values(exports.read(), "item", "twin") == sorted(
        zip(expected, expected), key=repr
    )
    [csv_file] = Path(exports.folder(exports.latest(["b"])[0])).glob("*.csv")
    assert csv_file.read_text().replace('"', "") == "item,twin\nnew,new\n"


def test_collect_summary_raises_above_row_limit(spark):
    assert len(collect_summary(spark.range(3), limit=3)) == 3
    with pytest.raises(ValueError, match="More than 3 rows"):
        collect_summary(spark.range(4), limit=3)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "x")
