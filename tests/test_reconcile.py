"""Missing loads, versions of customers and the repair of the raw layer, on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

from pyspark.sql import functions as F

from plumbline.operators import versions as V
from plumbline.operators.asof import nearest_value
from plumbline.operators.reconcile import distinct_rows_by_day, reconcile_loads
from plumbline.operators.versions import customer_history
from plumbline.plans import repair
from plumbline.sources.catalog import find_table
from plumbline.sources.tables import SCHEMAS

START = dt.datetime(2026, 10, 1)
at = lambda hours: START + dt.timedelta(hours=hours)
day = lambda n: at(24 * n).date()


def test_days_with_missing_rows_name_their_files(spark):
    rows = spark.createDataFrame([(i, at(24 * d)) for d, n in enumerate([3, 1, 1, 1, 2]) for i in range(n)], "i int, _ingested_at timestamp_ntz")
    log = [(1, "SUCCESS"), (2, "FAILED"), (3, "RUNNING"), (4, "PARTIAL")]
    log = spark.createDataFrame([*log, *log], "load_id long, status string")
    # (load, day, rows): a whole day, failed ones, a running one, a lost one, one without a file, one without a row.
    files = [(1, 0, 2), (2, 0, 1), (2, 1, 1), (4, 1, 1), (9, 1, 1), (1, 1, 1), (3, 2, 5), (1, 3, 2), (2, 5, 7)]
    files = [(i, load, "t", at(24 * d), f"f{9 - i}", n) for i, (load, d, n) in enumerate(files)]
    files = spark.createDataFrame([*files, files[1], (99, 1, "other", at(0), "x", 5)], SCHEMAS["load_files"])
    found = {r.load_date: tuple(r)[2:] for r in reconcile_loads(files, log, {"t": rows.union(rows)}).collect()}
    assert found == {
        day(0): (3, 3, 0, [], "COMPLETE"), day(1): (4, 1, 3, ["f5", "f6", "f7"], "RELOAD"), day(2): (5, 1, 4, [], "RUNNING"),
        day(3): (2, 1, 1, [], "LOST"), day(4): (0, 2, 0, [], "COMPLETE"), day(5): (7, 0, 7, ["f1"], "RELOAD")}


def test_distinct_rows_are_counted_per_day(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2]), rng.choice([None, "", "a"]), rng.choice([None, at(0), at(1), at(30)])) for _ in range(60)]
    found = distinct_rows_by_day(spark.createDataFrame(rows, "a int, b string, _ingested_at timestamp_ntz")).collect()
    want = [r[2] and r[2].date() for r in set(rows)]
    assert {r.load_date: r.arrived_rows for r in found} == {d: want.count(d) for d in want}


def test_periods_of_customers_against_a_plain_loop(spark):
    rng = random.Random(5)
    customers = [(rng.choice([1, 2, None]), rng.choice(["a", "A", None]), "x", rng.choice([1, 1, None]), None, 1.0, "M", "", at(rng.randint(9, 70)))
                 for _ in range(80)]
    orders = [(rng.choice([*range(40), None]), rng.choice([1, 2, 3, None]), at(rng.randint(0, 90))) for _ in range(150)]
    frame = spark.createDataFrame(orders, "o_orderkey long, o_custkey long, _ingested_at timestamp_ntz")
    found = {(r.customer_key, r.valid_from): (r.customer_name, r.nation_key, r.valid_to, r.order_count) for r in customer_history(
        spark.createDataFrame([*customers, *customers[:20]], SCHEMAS["raw_customers"]), frame.union(frame)).collect()}
    want = {}
    for key in (1, 2):
        versions = []
        for t in sorted({c[-1] for c in customers if c[0] == key}):
            row = max((c[1:-1] for c in customers if c[0] == key and c[-1] == t), key=lambda r: [(v is not None, v if v is not None else 0) for v in r])
            if not versions or versions[-1][1] != row:
                versions.append((t, row))
        for i, (t, row) in enumerate(versions):
            until = versions[i + 1][0] if i + 1 < len(versions) else None
            placed = {o for o, c, when in orders if o is not None and c == key and (i == 0 or when >= t) and (until is None or when < until)}
            want[key, t] = (row[0], row[2], until, len(placed))
    assert found == want


def test_versions_open_on_real_changes_only(spark, monkeypatch):
    looked_up = []

    def recorded(rows, keys, when, value, *more, **named):
        looked_up.append(rows.schema[value].dataType.simpleString())
        return nearest_value(rows, keys, when, value, *more, **named)

    monkeypatch.setattr(V, "nearest_value", recorded)
    rows = [(1, "a", None, 0.0, at(0)), (1, None, "a", 0.0, at(1)), (1, None, "a", -0.0, at(2)), (1, None, "", 0.0, at(30)),
            (1, None, None, 0.0, at(60)), (2, "x", "x", math.nan, None), (2, "x", "x", math.nan, at(5)), (2, "y", "x", math.nan, at(6)),
            (None, "a", "a", 1.0, at(0))]
    found = V.record_versions(spark.createDataFrame([*rows, *rows], "k long, v string, w string, x double, t timestamp_ntz"), "k", "t")
    assert {(r.k, r.t, r.v, r.w, r.valid_to, r.is_first) for r in found.collect()} == {
        (1, at(0), "a", None, at(1), True), (1, at(1), None, "a", at(30), False), (1, at(30), None, "", at(60), False),
        (1, at(60), None, None, None, False), (2, None, "x", "x", None, True), (2, at(6), "y", "x", None, False)}
    assert found.count() == 6
    assert not any("string" in kind for kind in looked_up)  # texts aren't carried from day to day


def test_orders_are_counted_once_without_a_shuffle_to_drop_repeats(spark):
    customer = [(1, "a", "x", 1, None, 1.0, "M", "", at(0)), (1, "b", "x", 1, None, 1.0, "M", "", at(30))]
    orders = spark.createDataFrame([(7, 1, at(1)), (7, 1, at(1)), (7, 1, at(2)), (7, 1, at(40)), (8, 1, at(40)), (8, 1, at(40)), (9, 1, None), (9, None, at(1))],
                                   "o_orderkey long, o_custkey long, _ingested_at timestamp_ntz")
    found = V.customer_history(spark.createDataFrame(customer, SCHEMAS["raw_customers"]), orders)
    assert {r.customer_name: r.order_count for r in found.collect()} == {"a": 1, "b": 2}
    shuffles = re.findall(r"Exchange hashpartitioning\(([^\n]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert len({keys for keys in shuffles if "o_orderkey" in keys}) == 1  # where orders of a version are counted


def test_repairs_follow_each_other(spark, sf0001, tmp_path):
    line = lambda order, number, price, when: (order, 1, 1, number, 1.0, price, 0.0, 0.0, *[None] * 7, "", at(when))
    order = lambda key, price, when: (key, 1, "F", price, START, "", "", 0, "", at(when))
    lines = [line(1, 1, 5e6, 0), line(1, 1, 7e6, 0), line(1, 1, None, 0), line(1, 2, 30.0, 0), line(1, 2, 40.0, 30), line(None, 1, 2e6, 30),
             line(2, 1, 3e8, 60)]
    orders = [order(1, None, 0), order(1, None, 0), order(2, 8.0, 30), order(3, None, 30), order(None, None, 60)]
    spark.createDataFrame(lines, SCHEMAS["raw_lineitems"]).write.parquet(str(tmp_path / "raw_lineitems.parquet"))
    spark.createDataFrame(orders, SCHEMAS["raw_orders"]).write.parquet(str(tmp_path / "raw_orders.parquet"))
    os.symlink(f"{sf0001}/raw_customers.parquet", tmp_path / "raw_customers.parquet")
    found = {r.fault: tuple(r)[1:] for r in repair.repair_raw_layer(spark, str(tmp_path)).collect()}
    assert found == {
        "REPEATED_ORDERS": (1, 0, [day(0)]), "REPEATED_LINES": (4, 0, [day(0), day(1)]),
        "CURRENCY_BUG": (2, 1, [day(0), day(2)]), "NULL_INJECTION": (3, 2, [day(0), day(1), day(2)])}
    prices = find_table(spark, "raw", repair.ORDERS).where("o_orderkey = 1").select("o_totalprice", "copies", "had_price").collect()
    assert [tuple(r) for r in prices] == [(70_040.0, 2, False)]
    assert find_table(spark, "marts", "fct_orders").agg(F.count("*"), F.sum("extended_price")).first() == (3, 3_070_040.0)
    assert {r.failing_rows for r in find_table(spark, "marts", "source_test_results").where(
        "table_name = 'raw_orders' and column_name = 'o_totalprice'").collect()} == {2}
