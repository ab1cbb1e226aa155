"""Physical plans stay on the JVM, prune columns and aggregate by hash."""

import os

from netscope.plans import batch
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_runs_without_python_and_prunes(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(batch.packets_by_source(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SortAggregate" not in plan
    assert "received_at" not in plan.split("ReadSchema")[-1].split("\n")[0]
    assert "length#" not in plan


def test_reports_have_no_python_nodes(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for name in ("dashboard_sheets", "bytes_by_second_flag", "flow_bytes_per_second", "capture_file_summary",
                 "parse_cpu_snapshots", "parse_heartbeats"):
        plan = _plan(getattr(batch, name)(spark, folder))
        assert "Python" not in plan, name


def test_dashboard_is_one_scan_and_one_aggregation_shuffle(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(batch.dashboard_sheets(spark, folder))
    assert plan.count("FileScan") == 1
    assert plan.count("Expand") == 1
    assert plan.count("Exchange hashpartitioning") == 2  # packet dedupe, then the grouping sets


def test_sessions_share_the_windowed_shuffle(spark):
    folder = os.path.join(data_root(), "sf0.001")
    df = batch.pair_sessions(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    # Parse and dedupe once, one windowed shuffle shared by the summary and
    # the join, small summary shuffles and the final aggregation.
    assert final.count("Exchange hashpartitioning") <= 8


def test_tables_are_scanned_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for name in ("fill_seconds", "flow_bytes_per_second", "length_per_document", "heartbeat_gaps", "timestamp_gaps",
                 "approx_top_destinations"):
        df = getattr(batch, name)(spark, folder)
        df.write.format("noop").mode("overwrite").save()  # a written query shows which shuffles it shares
        df.collect()
        final = _plan(df).split("Initial Plan")[0]
        assert final.count("FileScan") <= 1, name
