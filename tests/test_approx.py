"""Sketch quantiles stay within the allowed rank error of exact ranks."""

import math
import os

import numpy as np

from netscope.plans import batch
from netscope.operators import packets
from netscope.sources.tables import read_table
from tests.conftest import data_root


def _rank_ok(values, q, got, tol=0.01):
    values = np.sort(np.asarray(values))
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = np.searchsorted(values, got, side="left") + 1
    hi = np.searchsorted(values, got, side="right")
    return got in set(values.tolist()) and (lo - tol * n <= target <= hi + tol * n)


def test_lag_quantiles_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = {r.sensor: r for r in batch.approx_lag_quantiles(spark, folder).collect()}
    lags = packets.packet_lags(read_table(spark, folder, "packet_lines")).select("sensor", "lag").collect()
    for sensor, row in got.items():
        vals = [r.lag for r in lags if r.sensor == sensor]
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vals, q, v)


def test_length_quantiles_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.001")
    got = {r.flag_group: r for r in batch.approx_length_quantiles_by_flag(spark, folder).collect()}
    typed = batch.flag_group(spark, folder).join(batch.typed_packets(spark, folder).select("line_id", "length"), "line_id")
    rows = typed.where("length is not null and flag_group is not null").collect()
    for g, row in got.items():
        vals = [r.length for r in rows if r.flag_group == g]
        assert row.n == len(vals) and row.max_length == max(vals)
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.99, row.q99)):
            assert _rank_ok(vals, q, v)
