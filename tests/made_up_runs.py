"""Small run tables made up for tests: dense in time, with reruns, ties, copies and unreadable times."""

from __future__ import annotations

import datetime as dt
import random

SCHEMA = "job_name string, order_id string, order_date string, application string, start_time string, end_time string, host string, execution_status string"
STATUSES = ["OK", "Ended OK", "ended ok", "NOTOK", "Ended Not OK", "Executing", None]


def packed(moment: dt.datetime) -> str:
    return moment.strftime("%Y%m%d%H%M%S")


def moment(text: str | None) -> dt.datetime | None:
    """A packed time, or None where it can't be read."""
    try:
        return dt.datetime.strptime(text or "", "%Y%m%d%H%M%S") if len(text or "") == 14 else None
    except ValueError:
        return None


def is_failed(run: dict) -> bool:
    return (run["execution_status"] or "").lower() in ("notok", "ended not ok")


def is_ok(run: dict) -> bool:
    return (run["execution_status"] or "").lower() in ("ok", "ended ok")


def make_runs(seed: int, n: int, jobs: str = "abcdefgh", days: int = 2, step_minutes: int = 20) -> list[dict]:
    rng = random.Random(seed)
    out = []
    for i in range(n):
        day = dt.datetime(2026, 12, 1) + dt.timedelta(days=rng.randrange(days))
        start = day + dt.timedelta(minutes=step_minutes * rng.randrange(24 * 60 // step_minutes))
        end = start + dt.timedelta(minutes=step_minutes * rng.choice([0, 0, 1, 1, 2, 5, 30]), seconds=rng.choice([0, 0, 7]))
        out.append(
            {
                "job_name": rng.choice(jobs),
                "order_id": f"{i:03d}",
                "order_date": day.strftime("%Y%m%d"),
                "application": rng.choice(["X", "Y", None]),
                "start_time": rng.choice([packed(start)] * 20 + [" ", "20261399000000"]),
                "end_time": rng.choice([packed(end)] * 20 + [" ", None]),
                "host": rng.choice(["h1", "h1", "h1", "h2", None]),
                "execution_status": rng.choice(STATUSES),
            }
        )
    return out


def run_frame(spark, runs: list[dict]):
    return spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in runs], SCHEMA).repartition(3)


def minutes(seconds: float) -> float:
    """Minutes rounded half up to two places."""
    return int(seconds * 100 / 60 + 0.5 + 1e-9) / 100
