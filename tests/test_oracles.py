"""Each query with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from plumbline import jobs
from plumbline.plans import incremental, repair, restate
from plumbline.streaming import jobs as stream_jobs
from plumbline.streaming import volume_alerts

from .compare import diff, duck_rows, sql_names, sql_text
from .conftest import data_root

RUNNERS = {**{n: getattr(jobs, n) for n in dir(jobs) if not n.startswith("_")},
           "upsert_customers": incremental.upsert_customers,
           "incremental_mart_revenue": incremental.incremental_mart_revenue,
           "restated_revenue": restate.restated_revenue,
           "repair_raw_layer": repair.repair_raw_layer,
           "stream_load_volume_alerts": volume_alerts.stream_load_volume_alerts,
           **{n: getattr(stream_jobs, n) for n in dir(stream_jobs) if n.startswith(("stream_", "incremental_"))}}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_names())
def test_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = RUNNERS[name](spark, data_dir)
    rows = df.collect()
    cols, drows = duck_rows(data_dir, sql_text(name))
    problems = diff(rows, df.columns, cols, drows)
    assert not problems, "\n".join(problems)
