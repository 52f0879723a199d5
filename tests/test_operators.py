"""Operators on small frames built here, including odd rows (nulls, ties, repeats, empties)."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.functions.exprs import hours_crossed, percent, ratio_half_even
from plumbline.operators import assertions as A
from plumbline.operators import detect as D
from plumbline.operators import lineage as G
from plumbline.operators.dedupe import latest_per_key
from plumbline.operators.profile import approx_distinct_profile, duplicate_report, null_stats
from plumbline.operators.quantiles import exact_percentiles


def shuffle_keys(df) -> list[str]:
    """The columns by which each shuffle in the plan of `df` deals out rows."""
    return re.findall(r"Exchange hashpartitioning\(([^\n]*)\)", df._jdf.queryExecution().executedPlan().toString())


def pct_of(spark, n, d):
    return spark.createDataFrame([(n, d)], "n long, d long").select(percent("n", "d").alias("p")).first()["p"]


def test_percent_rounds_halves_up_and_guards_zero(spark):
    assert pct_of(spark, 1, 8000) == 0.01      # 0.0125 -> 0.01
    assert pct_of(spark, 1, 20000) == 0.01     # 0.005 -> 0.01, a half
    assert pct_of(spark, 1, 3) == 33.33
    assert pct_of(spark, 0, 0) is None


@pytest.mark.parametrize("num,den,expected", [(3, 2, 1.5), (1504, 1000, 1.5), (151, 100, 1.51), (125, 1000, 0.12), (135, 1000, 0.14)])
def test_ratio_rounds_halves_to_even(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(ratio_half_even("n", "d").alias("r")).first()["r"] == expected


@pytest.mark.parametrize("a,b,hours", [("2026-01-01 10:59:00", "2026-01-01 12:01:00", 2),
                                        ("2026-01-01 10:00:00", "2026-01-01 10:59:59", 0),
                                        ("2026-01-02 00:30:00", "2026-01-01 23:59:00", -1)])
def test_hours_crossed_counts_boundaries(spark, a, b, hours):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_crossed("a", "b").alias("h")).first()["h"] == hours


def test_hours_crossed_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 59), dt.datetime(2026, 1, 1, 12, 1))], "a timestamp_ntz, b timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(hours_crossed("a", "b").alias("h")).first()["h"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def null_frame(spark, nulls, total):
    return spark.createDataFrame([(i, None if i < nulls else 1.0) for i in range(total)], "k long, v double")


@pytest.mark.parametrize("nulls,total,flag,severity", [(5, 100, False, None), (501, 10000, True, "WARNING"),
                                                       (20, 100, True, "WARNING"), (2001, 10000, True, "CRITICAL")])
def test_null_anomaly_limits_are_strict_after_rounding(spark, nulls, total, flag, severity):
    rows = D.null_anomalies({"t": null_frame(spark, nulls, total)}).filter(F.col("column_name") == "v").collect()
    assert bool(rows) == flag
    if flag:
        assert rows[0]["severity"] == severity
        assert rows[0]["null_count"] == nulls


def test_null_stats_of_empty_table(spark):
    empty = spark.createDataFrame([], "k long, v double")
    rows = null_stats({"e": empty}).collect()
    assert {r["column_name"] for r in rows} == {"k", "v"}
    assert all(r["total_rows"] == 0 and r["null_pct"] is None for r in rows)
    assert D.null_anomalies({"e": empty}).count() == 0


@pytest.mark.parametrize("source,derived,ratio,kind,severity", [
    (100, 150, 1.5, None, "OK"), (1000, 1504, 1.5, None, "OK"), (100, 151, 1.51, "FANOUT", "WARNING"),
    (100, 301, 3.01, "FANOUT", "CRITICAL"), (100, 50, 0.5, None, "OK"), (100, 49, 0.49, "DATA_LOSS", "WARNING"),
    (100, 9, 0.09, "DATA_LOSS", "CRITICAL"), (0, 5, None, "ERROR", "ERROR")])
def test_row_ratio_grading(spark, source, derived, ratio, kind, severity):
    counts = spark.createDataFrame([("s", source), ("d", derived)], "table_name string, row_count long")
    r = D.row_ratio([("s", "d")], counts).first()
    assert (r["ratio"], r["anomaly_type"], r["severity"]) == (ratio, kind, severity)


def test_outliers_constant_and_single_row(spark):
    const = spark.createDataFrame([(float(5),) for _ in range(10)], "v double")
    r = D.outlier_report("t", const, "v").first()
    assert r["outlier_count"] == 0 and r["stddev_val"] == 0.0 and r["severity"] == "OK"
    one = spark.createDataFrame([(3.0,)], "v double")
    r = D.outlier_report("t", one, "v").first()
    assert r["stddev_val"] is None and r["outlier_count"] == 0 and r["median_val"] == 3.0


def test_outliers_flag_inflated_values(spark):
    rnd = random.Random(7)
    vals = [rnd.uniform(1000, 2000) for _ in range(2000)] + [1_000_000.0]
    r = D.outlier_report("t", spark.createDataFrame([(v,) for v in vals], "v double"), "v").first()
    assert r["outlier_count"] == 1 and r["has_anomaly"] and r["max_to_median_ratio"] > 50


@pytest.mark.parametrize("n", [1, 2, 3, 51, 997, 30000])
def test_exact_percentiles_match_numpy(spark, n):
    rnd = random.Random(n)
    # Heavy ties: a third of the values share one value.
    vals = [rnd.choice([7.0, rnd.uniform(0, 100)]) if rnd.random() < 0.5 else rnd.uniform(0, 100) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    qs = [0.0, 0.5, 0.95, 0.99, 1.0]
    r = exact_percentiles(df, "v", qs).first()
    for i, q in enumerate(qs):
        assert math.isclose(r[f"p_{i}"], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-9)


def test_exact_percentiles_per_group(spark):
    rows = [(g, float(v)) for g in ("a", "b") for v in range(1, 6 if g == "a" else 40)]
    out = {r["g"]: r["p_0"] for r in exact_percentiles(spark.createDataFrame(rows, "g string, v double"), "v", [0.95], ["g"]).collect()}
    assert math.isclose(out["a"], float(np.quantile([1, 2, 3, 4, 5], 0.95)))
    assert math.isclose(out["b"], float(np.quantile(list(range(1, 40)), 0.95)))


def test_latest_per_key_keeps_newest_and_drops_repeats(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    df = spark.createDataFrame([(1, 1, 10.0, t1), (1, 1, 10.0, t1), (1, 1, 12.0, t2), (2, 1, None, t1)],
                               "k long, n int, v double, at timestamp_ntz")
    out = {(r["k"], r["n"]): r["v"] for r in latest_per_key(df, ["k", "n"], "at").collect()}
    assert out == {(1, 1): 12.0, (2, 1): None}
    again = latest_per_key(latest_per_key(df, ["k", "n"], "at"), ["k", "n"], "at")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, latest_per_key(df, ["k", "n"], "at").collect()), key=str)


def test_approximate_distinct_counts(spark):
    # Empty strings are values, nulls are not; small counts are exact.
    df = spark.range(200_000).selectExpr("id", "if(id % 2 = 0, '', null) s", "id % 99 few")
    got = {r["column_name"]: r["approx_distinct"] for r in approx_distinct_profile({"t": df}).collect()}
    assert got["s"] == 1 and got["few"] == 99 and abs(got["id"] - 200_000) < 10_000
    assert {r["approx_distinct"] for r in approx_distinct_profile({"t": df.limit(0)}).collect()} == {0}


def test_duplicate_report_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "x"), (2, "x"), (3, "z"), (None, "n"), (None, "n")],
                               "k long, v string")
    r = duplicate_report("t", df).first()
    assert (r["total_rows"], r["distinct_rows"], r["repeated_rows"]) == (8, 5, 3)
    assert (r["null_keys"], r["repeated_keys"], r["conflicting_keys"]) == (2, 2, 1)


def test_duplicate_report_on_odd_values(spark):
    # Equal rows: zeros of either sign, NaN and NaN. Different ones: nulls in other places, empty text and null.
    rows = [(1, 0.0, "a", None), (1, -0.0, "a", None), (2, math.nan, None, "a"), (2, math.nan, None, "a"),
            (3, 1.0, "a", None), (3, 1.0, None, "a"), (4, None, "", None), (4, None, None, None), (None, None, None, None), (None, 1.0, "", "")]
    df = spark.createDataFrame(rows, "k long, x double, v string, w string")
    assert tuple(duplicate_report("t", df).first()) == ("t", 10, 8, 2, "k", 2, 4, 2)
    assert tuple(duplicate_report("t", df.limit(0)).first()) == ("t", 0, 0, 0, "k", 0, 0, 0)


def test_duplicate_report_shuffles_no_whole_rows(spark):
    df = spark.createDataFrame([(1, "a")], "k long, long_text string")
    assert "long_text" not in " ".join(shuffle_keys(duplicate_report("t", df)))


def test_assertions(spark):
    df = spark.createDataFrame([(1, 5.0), (1, None), (2, -1.0), (None, 300000.0)], "k long, v double")
    assert A.not_null(df, "t", "v").first()["failing_rows"] == 1
    assert A.unique(df, "t", "k").first()["failing_rows"] == 1
    assert A.accepted_range(df, "t", "v", 0, 200000).first()["failing_rows"] == 2
    p = A.not_null_proportion(df, "t", "v", 0.75).first()
    assert p["proportion"] == 0.75 and p["passed"]
    empty = spark.createDataFrame([], "k long, v double")
    e = A.not_null_proportion(empty, "t", "v").first()
    assert e["proportion"] is None and e["passed"] is False


def brute_reach(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    out = {}
    for src in {x for e in edges for x in e}:
        seen, frontier, dist = {}, {src}, 0
        while frontier:
            dist += 1
            nxt = set()
            for n in frontier:
                for m in adj.get(n, ()):
                    if m not in seen:
                        seen[m] = dist
                        nxt.add(m)
            frontier = nxt
        out[src] = seen
    return out


def edge_frame(spark, pairs, declared_by="upstream"):
    # Names padded and in mixed case on purpose: they are normalised on read.
    return spark.createDataFrame([(i, f" {s.lower()} " if i % 3 == 0 else s, d, declared_by, dt.datetime(2026, 1, 1))
                                  for i, (s, d) in enumerate(pairs)],
                                 "edge_id long, src string, dst string, declared_by string, declared_at timestamp_ntz")


def test_lineage_reach_matches_brute_force_with_cycles(spark):
    rnd = random.Random(11)
    nodes = [f"N.{i}" for i in range(25)]
    pairs = list({(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)}) + [("N.1", "N.2"), ("N.2", "N.1"), ("N.3", "N.3")]
    brute = brute_reach(pairs)
    got = {}
    for r in G.closure(edge_frame(spark, pairs))[1].collect():
        got.setdefault(r["source"], {})[r["node"]] = r["distance"]
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in brute.items() if v}
    # A node reaches itself only on a cycle.
    groups = {n: {m for m in brute if m in brute[n] and n in brute[m]} for n in brute if n in brute[n]}
    got = {(r["node"], r["group_id"], r["group_size"]) for r in G.cycles(edge_frame(spark, pairs)).collect()}
    assert got == {(n, min(g), len(g)) for n, g in groups.items()}


def test_cycles_of_separate_groups_behind_each_other(spark):
    pairs = [("Z", "Y"), ("Y", "Z"), ("Y", "C"), ("C", "D"), ("D", "E"), ("E", "C"), ("E", "A"), ("A", "B"), ("Q", "Q"), ("A", "Z2"),
             ("B", "K"), ("K", "L"), ("L", "K")]
    got = {(r["node"], r["group_id"], r["group_size"]) for r in G.cycles(edge_frame(spark, pairs)).collect()}
    assert got == {("Y", "Y", 2), ("Z", "Y", 2), ("C", "C", 3), ("D", "C", 3), ("E", "C", 3), ("Q", "Q", 1), ("K", "K", 2), ("L", "K", 2)}


def test_lineage_stops_on_two_node_cycle(spark):
    up = G.upstream(edge_frame(spark, [("MARTS.A", "MARTS.B"), ("MARTS.B", "MARTS.A")]))
    rows = {(r["target"], r["ancestor"]): r["distance"] for r in up.collect()}
    assert rows == {("MARTS.A", "MARTS.B"): 1, ("MARTS.B", "MARTS.A"): 1}
