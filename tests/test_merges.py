"""Keyed merges against a row-at-a-time version written in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from jobwatch.operators import merges

NOW = dt.datetime(2027, 1, 1)
OLD = dt.datetime(2026, 1, 1)
SCHEMA = "k1 string, k2 string, a string, b string, create_date timestamp_ntz, update_date timestamp_ntz"


def sequential_shared(target, batch, update_cols):
    """Applies batch rows one at a time: known key -> update columns, else insert."""
    table = [dict(r) for r in target]
    for row in sorted(batch, key=lambda r: r["seq"]):
        key = (row["k1"].lower(), row["k2"].lower())
        hits = [t for t in table if (t["k1"].lower(), t["k2"].lower()) == key]
        if hits:
            for t in hits:
                for c in update_cols:
                    t[c] = row[c]
                t["update_date"] = NOW
        else:
            new = {c: row[c] for c in ("k1", "k2", "a", "b")}
            new.update(create_date=NOW, update_date=None)
            table.append(new)
    return table


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def random_case(seed):
    rnd = random.Random(seed)
    keys = [("a", "1"), ("A", "1"), ("b", "2"), ("c", "3")]
    target = [
        {"k1": k1, "k2": k2, "a": f"t{i}", "b": None, "create_date": OLD, "update_date": None}
        for i, (k1, k2) in enumerate(rnd.sample(keys[1:], 2))
    ]
    batch = [
        {"k1": k[0], "k2": k[1], "a": f"x{i}", "b": rnd.choice([None, "y"]), "seq": rnd.random()}
        for i, k in enumerate(rnd.choices(keys, k=6))
    ]
    return target, batch


def test_merge_shared_columns_matches_sequential(spark):
    for seed in range(6):
        target, batch = random_case(seed)
        t = spark.createDataFrame([tuple(r.values()) for r in target], SCHEMA)
        b = spark.createDataFrame([tuple(r.values()) for r in batch], "k1 string, k2 string, a string, b string, seq double")
        got = rows_of(merges.merge_shared_columns(t, b, ["k1", "k2"], ["b"], NOW))
        want = sorted(tuple(r[c] for c in ("k1", "k2", "a", "b", "create_date", "update_date"))
                      for r in sequential_shared(target, batch, ["b"]))
        assert got == want, seed


def test_first_row_inserts_and_last_status_stays(spark):
    # Two rows for one new key: the first inserts, the second's value stays and stamps the update.
    t = spark.createDataFrame([], SCHEMA)
    b = spark.createDataFrame([("k", "1", "first", "s1", 1), ("k", "1", "second", "s2", 2)],
                              "k1 string, k2 string, a string, b string, seq int")
    got = rows_of(merges.merge_shared_columns(t, b, ["k1", "k2"], ["b"], NOW))
    assert got == [("k", "1", "first", "s2", NOW, NOW)]
    upsert = rows_of(merges.upsert_replace(t, b, ["k1", "k2"], NOW))
    assert upsert == [("k", "1", "second", "s2", NOW, NOW)]
    kept = rows_of(merges.insert_missing(t, b, ["k1", "k2"], NOW))
    assert kept == [("k", "1", "first", "s1", NOW, None)]


def test_insert_missing_keeps_stored_row(spark):
    t = spark.createDataFrame([("K", "1", "stored", None, OLD, None)], SCHEMA)
    b = spark.createDataFrame([("k", "1", "new", None, 1), ("z", "9", "z", None, 2)],
                              "k1 string, k2 string, a string, b string, seq int")
    got = rows_of(merges.insert_missing(t, b, ["k1", "k2"], NOW))
    assert got == [("K", "1", "stored", None, OLD, None), ("z", "9", "z", None, NOW, None)]


def test_reload_keeps_repeats(spark):
    b = spark.createDataFrame([("a", 1), ("a", 1)], "x string, y int")
    got = merges.reload(b, NOW).collect()
    assert len(got) == 2 and all(r.create_date == NOW and r.update_date == NOW for r in got)


def test_prune_and_cascade(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "job_id long, v string")
    keep = spark.createDataFrame([(1,), (None,)], "job_id long")
    assert rows_of(merges.prune_missing(t, keep, ["job_id"])) == [(1, "a")]
    removed = spark.createDataFrame([(2,)], "job_id long")
    assert rows_of(merges.cascade_delete(t, removed)) == [(1, "a"), (3, None)]


def test_null_safe_anti_join(spark):
    left = spark.createDataFrame([("a", None), ("b", "x")], "p string, q string")
    right = spark.createDataFrame([("a", None)], "p string, q string")
    assert rows_of(merges.anti_join_null_safe(left, right, ["p", "q"])) == [("b", "x")]
