"""Incidents, freshness over time, rebuild order, root causes: against plain loops over small tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plumbline.operators.asof import nearest_value
from plumbline.operators.condense import build_critical_path, rebuild_plan, root_causes
from plumbline.operators.history import finding_incidents, freshness_sla
from plumbline.sources.tables import SCHEMAS

START = dt.datetime(2026, 10, 1)
hours = lambda h: START + dt.timedelta(hours=h)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_value_is_found_across_days_and_ties(spark, later):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", None]), hours(rng.randint(0, 90)), rng.choice([None, rng.randint(0, 99)])) for _ in range(300)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, k string, at timestamp_ntz, v int")
    found = {r.i: r.found for r in nearest_value(frame, ["k"], "at", "v", "found", later).collect()}
    for i, (key, at, _) in enumerate(rows):
        seen = [v for k, t, v in rows if k == key and v is not None and (t >= at if later else t <= at)]
        assert found[i] == ((min if later else max)(seen) if seen else None)


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("strictly", [False, True])
def test_nearest_value_passes_over_rows_without_time(spark, later, strictly):
    rng = random.Random(6)
    rows = [(rng.choice(["a", None]), rng.choice([None, hours(rng.randint(0, 60))]), rng.choice([None, rng.randint(0, 99)])) for _ in range(120)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, *rows])], "i int, k string, at timestamp_ntz, v int")
    found = {r.i: r.found for r in nearest_value(frame, ["k"], "at", "v", "found", later, strictly).collect()}
    assert len(found) == 240
    for i, (key, at, _) in enumerate([*rows, *rows]):
        # A value without a time counts as earlier than any other.
        seen = [v for k, t, v in rows if at and k == key and v is not None and (
            (t is None and not later) or (t is not None and ((t > at if later else t < at) or (t == at and not strictly))))]
        assert found[i] == ((min if later else max)(seen) if seen else None)
    assert nearest_value(frame.limit(0), ["k"], "at", "v", "found", later, strictly).count() == 0


def test_nearest_value_shuffles_rows_once(spark):
    frame = spark.createDataFrame([("a", START, 1, "x")], "k string, at timestamp_ntz, v int, long_text string")
    plan = nearest_value(frame, ["k"], "at", "v", "found")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan  # rows, days, days of a key


def finding(i: int, table: str, severity: str | None, hour: float, affected: int | None = None, column: str | None = "c") -> tuple:
    return i, 1, "NULL_SPIKE", table, column, severity, 1.0, affected, hours(hour), "{}"


def test_incidents_open_and_close(spark):
    rows = [
        finding(1, "raw.a", "OK", 0), finding(2, " RAW.A ", "warning", 1, 5), finding(3, "RAW.A", "CRITICAL", 40, 3),
        finding(4, "RAW.A", "OK", 40),  # raised with the finding before: closes it
        finding(5, "RAW.A", "WARNING", 41), finding(6, "RAW.A", None, 42), finding(7, "RAW.A", "OK", 70),
        finding(8, "RAW.A", "OK", 71), finding(9, "RAW.A", "WARNING", 90), finding(10, "RAW.A", "WARNING", 1, column=None),
    ]
    frame = spark.createDataFrame([*rows, rows[1], rows[2]], SCHEMAS["findings"])
    found = sorted((tuple(r)[2:] for r in finding_incidents(frame).collect()), key=repr)
    assert found == sorted([
        ("c", hours(1), hours(40), 2, "CRITICAL", 5), ("c", hours(41), hours(70), 1, "WARNING", None),
        ("c", hours(90), None, 1, "WARNING", None), (None, hours(1), None, 1, "WARNING", None)], key=repr)


def load(i: int, table: str, start: float, end: float | None, status: str) -> tuple:
    return i, 1, "RAW", table, hours(start), None if end is None else hours(end), status, 1, 1, None


def test_freshness_counts_days_without_loads(spark):
    rows = [load(1, "a", 1, 2, "SUCCESS"), load(2, "a", 14, 15, "FAILED"), load(3, "a", 14.5, None, "RUNNING"),
            load(4, "a", 73, 74, "SUCCESS"), load(5, "b", 80, 81, "SUCCESS")]
    found = {(r.table_name, (r.day - START.date()).days): tuple(r)[2:] for r in
             freshness_sla(spark.createDataFrame([*rows, rows[0]], SCHEMAS["load_log"])).collect()}
    assert found == {
        ("a", 0): (3, 1, 1, 1, 12.5, "warn"), ("a", 1): (0, 0, 0, 0, None, "error"), ("a", 2): (0, 0, 0, 0, None, "error"),
        ("a", 3): (1, 0, 0, 1, 71.0, "warn"), ("b", 3): (1, 0, 0, 1, None, "warn")}


def closure(edges: set[tuple[str, str]], names: list[str]) -> dict[str, dict[str, int]]:
    """Fewest edges from each name to those it reaches; itself at 0."""
    out = {}
    for start in names:
        found, frontier = {start: 0}, [start]
        while frontier:
            after = {b for a, b in edges if a in frontier and b not in found}
            found |= {b: found[frontier[0]] + 1 for b in after}
            frontier = sorted(after)
        out[start] = found
    return out


def random_graph(seed: int) -> tuple[list[str], set[tuple[str, str]]]:
    """Made-up tables whose edges run mostly one way, with some back edges that form cycles."""
    rng = random.Random(seed)
    names = [f"T{i:02d}" for i in range(16)]
    pick = lambda: tuple(sorted(rng.sample(names, 2)))
    return names, {pick() for _ in range(18)} | {pick()[::-1] for _ in range(rng.randint(0, 3))} | {("T03", "T03")}


def edge_rows(edges: set[tuple[str, str]]) -> list[tuple]:
    return [(i, f" {a.lower()}", b, side, START) for i, (a, b) in enumerate(sorted(edges)) for side in ("upstream", "downstream")]


@pytest.mark.parametrize("seed", range(3))
def test_rebuild_waves_respect_all_dependencies(spark, seed):
    names, edges = random_graph(seed)
    reach = closure(edges, names)
    broken = random.Random(seed).sample(names, 3) + ["ALONE"]
    loads = [load(i, t, 5, 6, "FAILED") for i, t in enumerate(broken)] + [load(50 + i, t, 9, None, "RUNNING") for i, t in enumerate(names)]
    loads += [load(100 + i, t, 5 if t in broken else 7, 6, "SUCCESS") for i, t in enumerate(names)] + [load(200, names[0], 1, 2, "FAILED")]
    found = {r.table_name: r for r in rebuild_plan(
        spark.createDataFrame(loads, SCHEMAS["load_log"]), spark.createDataFrame(edge_rows(edges), SCHEMAS["lineage_edges"])).collect()}
    listed = {t for b in broken for t in reach.get(b, {b})}
    assert set(found) == listed and {t for t, r in found.items() if r.is_broken} == set(broken)
    together = lambda a, b: a == b or (b in reach.get(a, {}) and a in reach.get(b, {}))

    def wave(table: str) -> int:
        group = [t for t in listed if together(t, table)]
        return 1 + max([wave(a) for a, b in edges if b in group and a in listed and a not in group], default=0)

    assert {t: r.wave for t, r in found.items()} == {t: wave(t) for t in listed}


@pytest.mark.parametrize("seed", range(3))
def test_root_causes_are_the_first_flagged_tables(spark, seed):
    names, edges = random_graph(seed + 10)
    reach = closure(edges, names)
    flagged = random.Random(seed).sample(names, 7) + ["ALONE"]
    findings = [finding(i, t.lower(), " critical", i) for i, t in enumerate(flagged)] + [finding(99, names[0], "WARNING", 1)]
    found = root_causes(spark.createDataFrame([*findings, findings[0]], SCHEMAS["findings"]),
                        spark.createDataFrame(edge_rows(edges), SCHEMAS["lineage_edges"])).collect()
    leads = lambda a, b: b in reach.get(a, {a: 0})
    roots = [r for r in flagged if all(leads(r, f) for f in flagged if leads(f, r))]
    want = {(f, r): (reach.get(r, {r: 0})[f], 1, hours(flagged.index(r))) for r in roots for f in flagged if leads(r, f)}
    assert {(r.table_name, r.root_table): tuple(r)[2:] for r in found} == want
    assert {r.table_name for r in found} == set(flagged)


@pytest.mark.parametrize("seed", range(2))
def test_critical_path_is_the_longest_chain(spark, seed):
    names, edges = random_graph(seed + 20)
    reach, rng = closure(edges, names), random.Random(seed)
    took = {t: rng.randint(0, 3) for t in names}
    loads = [load(i, t, 5, 5 + took[t], "SUCCESS") for i, t in enumerate(names)] + [load(90, names[0], 5, 99, "FAILED")]
    found = {r.table_name: tuple(r)[1:] for r in build_critical_path(
        spark.createDataFrame(loads, SCHEMAS["load_log"]), spark.createDataFrame(edge_rows(edges), SCHEMAS["lineage_edges"])).collect()}
    listed = {t for e in edges for t in e}
    group = {t: frozenset(u for u in listed if t in reach[u] and u in reach[t]) for t in listed}

    def chain(table: str, back: bool) -> int:
        """The longest time of a chain that ends (or starts) with the table's group."""
        near = [a if back else b for a, b in edges if (b if back else a) in group[table] and group[a] != group[b]]
        return sum(took[t] for t in group[table]) + max([chain(t, back) for t in near], default=0)

    total = max(chain(t, True) for t in listed)
    own = lambda t: sum(took[u] for u in group[t])
    assert found == {t: (took[t] * 3600, (chain(t, True) - own(t)) * 3600, chain(t, True) * 3600,
                         (total - chain(t, True) - chain(t, False) + own(t)) * 3600) for t in listed}
