"""Runs followed along dependencies, against plain searches through made-up runs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from jobwatch.plans import chains
from tests.made_up_runs import is_failed, is_ok, make_runs, minutes, moment, run_frame

EDGES = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("e", "f"), ("f", "e"), ("f", "g"), ("h", "h"), ("d", "h"), ("x", "a")]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string")


@pytest.mark.parametrize(("seed", "n"), [(1, 60), (2, 250)])
def test_critical_path_equals_a_walk_back(spark, edges, seed, n):
    runs = [{**r, "start": moment(r["start_time"]), "end": moment(r["end_time"])} for r in make_runs(seed, n, step_minutes=60)]
    runs = [r for r in runs if r["start"] and r["end"] and r["end"] >= r["start"]]

    def last(some: list[dict]) -> dict | None:
        return min(some, key=lambda r: (-r["end"].timestamp(), -r["start"].timestamp(), r["job_name"], r["order_id"]), default=None)

    groups = defaultdict(list)
    for r in runs:
        groups[r["order_date"], r["application"]].append(r)
    want = []
    for (date, application), some in groups.items():
        path = [last(some)]
        while p := last([p for p in runs if p["order_date"] == date and is_ok(p) and (p["job_name"], path[-1]["job_name"]) in EDGES and p["start"] < path[-1]["start"] and p["end"] <= path[-1]["start"]]):
            path.append(p)
        before = None
        for step, r in enumerate(reversed(path), 1):
            wait = None if before is None else minutes((r["start"] - before).total_seconds())
            want.append((date, application, step, r["job_name"], r["order_id"], r["start_time"], r["end_time"], minutes((r["end"] - r["start"]).total_seconds()), wait))
            before = r["end"]
    got = chains.batch_critical_path(run_frame(spark, runs), edges).collect()
    assert sorted(((*r[:7], float(r[7]), r[8] if r[8] is None else float(r[8])) for r in got), key=str) == sorted(want, key=str)
    assert max(r.step for r in got) > 1


def test_root_causes_equal_a_search_from_each_root(spark, edges):
    runs = make_runs(4, 60, days=6)
    days = {(r["order_date"], r["job_name"]) for r in runs if is_failed(r)}
    links = defaultdict(set)
    for date, job in days:
        links[date, job] = {(date, b) for a, b in EDGES if a == job != b and (date, b) in days}
    want = set()
    reached = set()
    for root in days - set().union(*links.values()):
        found, step, distance = {root: 0}, {root}, 0
        while step:
            distance += 1
            step = {y for x in step for y in links[x]} - set(found)
            found |= dict.fromkeys(step, distance)
        reached |= set(found)
        want |= {(*day, root[1], d) for day, d in found.items()}
    want |= {(*day, None, None) for day in days - reached}
    got = chains.failure_root_causes(run_frame(spark, runs), edges).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_a_cycle_of_failures_has_no_root(spark, edges):
    runs = [{**make_runs(0, 1)[0], "job_name": job, "order_date": "20261201", "execution_status": "NOTOK"} for job in "efgh"]
    got = chains.failure_root_causes(run_frame(spark, runs), edges).collect()
    assert {tuple(r)[1:] for r in got} == {("e", None, None), ("f", None, None), ("g", None, None), ("h", "h", 0)}


def test_rerun_plan_equals_a_plain_plan(spark, edges):
    runs = make_runs(6, 90, days=6)
    last = {}
    for r in runs:
        if is_failed(r) or is_ok(r):
            key = r["order_date"], r["job_name"]
            last[key] = max(last.get(key, ("", False)), (r["start_time"] or "", is_failed(r)))
    waits = {(date, b): {(date, a) for a, c in EDGES if c == b != a and (date, a) in last} for date, b in last}
    plan = {day for day, (_, failed) in last.items() if failed}
    while more := {day for day in last if day not in plan and waits[day] & plan}:
        plan |= more
    wave = {}
    while ready := {day: 1 + max((wave[x] for x in waits[day] & plan), default=0) for day in plan if day not in wave and waits[day] & plan <= set(wave)}:
        wave |= ready
    want = {(*day, last[day][1], tuple(sorted(x[1] for x in waits[day] & plan)), wave.get(day)) for day in plan}
    got = chains.rerun_plan(run_frame(spark, runs), edges).collect()
    assert {(r.order_date, r.job_name, r.is_failed, tuple(r.waits_for), r.wave) for r in got} == want and len(got) == len(want)
    assert {None, 1, 2} <= {r.wave for r in got}


def test_premature_runs_equal_a_plain_comparison(spark):
    runs = make_runs(7, 200, days=5)
    conditions = [("a", "b", "ODAT"), ("a", "b", "PREV"), ("c", "d", "PREV"), ("missing", "a", "ODAT"), ("e", "f", "ODAT")]
    want = []
    for r in runs:
        if not moment(r["start_time"]):
            continue
        for father, child, rule in conditions:
            if child != r["job_name"]:
                continue
            dates = {f["order_date"] for f in runs if f["job_name"] == father}
            date = r["order_date"] if rule == "ODAT" else max((d for d in dates if d < r["order_date"]), default=None)
            if date in dates:
                ready = min((e for f in runs if (f["job_name"], f["order_date"]) == (father, date) and is_ok(f) and (e := moment(f["end_time"]))), default=None)
                if ready is None or ready > moment(r["start_time"]):
                    want.append((r["job_name"], r["order_id"], r["order_date"], r["start_time"], father, date, ready))
    got = chains.premature_runs(run_frame(spark, runs), spark.createDataFrame(conditions, "father string, child string, rule string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_day_conditions(spark):
    catalog = spark.createDataFrame([(1, "One"), (2, "two"), (3, "two"), (4, None)], "job_id long, job_name string")
    rows = [(1, "TWO-TO-ONE", "ODAT,A"), (1, "two-TO-ONE", "PREV"), (1, "two-X", "ODAT,O"), (2, "one-TO-TWO", "ODAT,"), (3, "one-TO-TWO", "STAT,A"), (2, "two-TO-TWO", "ODAT,A"), (4, "one", "ODAT,A"), (2, "one", None)]
    params = spark.createDataFrame([(i, "InCondition", name, value) for i, name, value in rows], "job_id long, param_type string, param_name string, param_value string")
    assert {tuple(r) for r in chains.day_conditions(catalog, params).collect()} == {("two", "One", "ODAT"), ("two", "One", "PREV"), ("One", "two", "ODAT")}
