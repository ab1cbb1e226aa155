"""Tables that change in whole steps, on rows made up for the tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from netscope.sources.snapshots import SnapshotTable, compact

SCHEMA = "line_id long, value string, day date"


@pytest.fixture()
def table(spark, tmp_dir):
    t = SnapshotTable(spark, f"{tmp_dir}/t", "day", SCHEMA)
    for batch in range(6):
        rows = [(i, f"v{i}", date(2024, 3, 4 + i % 2) if i else None) for i in range(batch, batch + 4)]
        t.append(spark.createDataFrame(rows, SCHEMA).repartition(3), "feed", batch)
    return t


def stored(table):
    return sorted((r.line_id, r.value, str(r.day)) for r in table.read().collect())


def test_compaction_keeps_one_row_per_key(spark, table):
    want = sorted(set(stored(table)))
    report = {str(r.day): tuple(r)[1:] for r in compact(table, "line_id").collect()}
    assert stored(table) == want and len(want) == 9
    assert {k: r[:2] for k, r in report.items()} == {"None": (1, 1), "2024-03-04": (11, 4), "2024-03-05": (12, 4)}
    assert all(r[2] >= r[3] == 1 for r in report.values())
    version = table.latest()[0]
    assert all(r.rows_before == r.rows_after for r in compact(table, "line_id").collect()) and table.latest()[0] == version


def test_many_files_stay_within_the_target_size(table):
    report = compact(table, "line_id", file_bytes=2000).collect()
    assert all(r.files_after <= r.files_before for r in report) and any(r.files_after > 1 for r in report)


def test_failed_rewrite_changes_nothing(table):
    before = stored(table)
    with pytest.raises(Exception):
        table.rewrite(lambda rows: rows.drop("batch").withColumn("value", F.raise_error(F.lit("stopped half-way"))))
    assert stored(table) == before and len(table.unused_folders()) == 1


def test_repeated_batches_and_rows_added_meanwhile(spark, table):
    before = stored(table)
    extra = spark.createDataFrame([(99, "late", date(2024, 3, 4))], SCHEMA)
    assert not table.append(extra, "feed", 5) and stored(table) == before

    def change(rows):
        table.append(extra, "feed", 6)  # a stream goes on while the rows are rewritten
        return rows.drop("batch")

    table.rewrite(change)
    assert stored(table) == sorted(before + [(99, "late", "2024-03-04")])
    with pytest.raises(RuntimeError):
        table.rewrite(lambda rows: (table.rewrite(lambda r: r.drop("batch")), rows.drop("batch"))[1])


def test_empty_table(spark, tmp_dir):
    t = SnapshotTable(spark, f"{tmp_dir}/none", "day", SCHEMA)
    assert t.read().count() == compact(t, "line_id").count() == 0


def test_compaction_writes_every_file_it_needs(spark, tmp_dir):
    t = SnapshotTable(spark, tmp_dir + "/t", "day")
    t.append(spark.range(20_000).selectExpr("id line_id", "date'2024-03-04' day", "uuid() value").repartition(12))
    size = t.sizes()["day=2024-03-04"][1]
    assert compact(t, "line_id", file_bytes=-(-size // 8)).first().files_after == 8
