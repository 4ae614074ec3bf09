"""Jobs whose plans avoid pair enumeration, compared with a brute-force version on small data."""

import itertools
import os

from loadcast.operators.cleaning import repair_input
from loadcast.plans import ingest, reports
from loadcast.sources.meter_days import meter_days
from tests.helpers import approx


def test_copy_disagreement_equals_all_pairs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = {r.family: r for r in reports.copy_disagreement(spark, data_dir).collect()}
    rows = repair_input(meter_days(spark, data_dir)).collect()
    own, copies = {}, {f: {} for f in ("mload", "wload", "dload")}
    lag = {"mload": 31, "wload": 7, "dload": 1}
    import datetime as dt

    for r in rows:
        for h, v in enumerate(r.load):
            if v is not None:
                own.setdefault((r.mp_id, r.day, h), []).append(v)
        for f in copies:
            for h, v in enumerate(getattr(r, f)):
                if v is not None:
                    copies[f].setdefault((r.mp_id, r.day - dt.timedelta(days=lag[f]), h), []).append(v)
    for f, cells in copies.items():
        pairs = differing = 0
        biggest = None
        for key, vals in cells.items():
            for a, b in itertools.product(own.get(key, []), vals):
                pairs += 1
                differing += a != b
                biggest = abs(a - b) if biggest is None else max(biggest, abs(a - b))
        assert got[f].pairs == pairs and got[f].differing == differing
        assert approx(got[f].max_abs_diff, biggest)


def test_copy_disagreement_reads_and_shuffles_whole_curves_once(spark, data_root):
    found = reports.copy_disagreement(spark, os.path.join(data_root, "sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 2  # repeated rows, then the curves of each meter's day


def test_duplicate_key_conflicts_equals_row_comparison(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {(r.mp_id, r.day): r for r in ingest.duplicate_key_conflicts(spark, data_dir).collect()}
    rows = meter_days(spark, data_dir).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.mp_id, r.day), []).append(r)
    want = {}
    for key, rs in groups.items():
        flat = [tuple([r.area_no, r.holiday, r.electro_type, r.windspeed, r.lapserate, r.airpressure, r.humidity,
                       r.precipitationraninfall] + list(r.mload) + list(r.wload) + list(r.dload) + list(r.load))
                for r in rs]
        distinct = len(set(flat))
        if distinct >= 2:
            differing = sum(1 for col in zip(*flat) if len(set(col)) > 1)
            want[key] = (len(rs), distinct, differing)
    assert {k: (r.rows, r.distinct_rows, r.differing_columns) for k, r in got.items()} == want
