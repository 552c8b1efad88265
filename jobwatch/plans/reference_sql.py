"""Reference SQL of the datasets, for testing the Spark plans against DuckDB.

Each ``sql/NAME.sql`` file states what the dataset ``NAME`` returns, in
plain SQL over the stored tables registered as views under their names. The
files use a few macros, expanded here: other datasets by name
(``${FAILURE_REPORT}``), the classification rules (``${CATEGORY(s, f, j)}``,
``${FREQUENCY(f)}``), the duration (``${MINUTES(s, e)}``) and the clock
(``${AS_OF}``, ``${NOW}``, ``${MONTH}``, ``${PERIODS}``, ``${YESTERDAY}``).
"""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

from jobwatch.functions import columns as C
from jobwatch.functions import rules as R

SQL_DIR = Path(__file__).parent / "sql"


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def category_sql(sub: str, folder: str, name: str) -> str:
    cols = {"sub_application": sub, "folder": folder, "job_name": name}
    whens = " ".join(
        f"WHEN {cols[c]} ILIKE {_quote(p)} THEN {_quote(label)}" for c, p, label in R.EXECUTION_CATEGORY_RULES
    )
    return f"(CASE {whens} ELSE {_quote(R.EXECUTION_CATEGORY_DEFAULT)} END)"


def frequency_sql(folder: str) -> str:
    whens = " ".join(f"WHEN {folder} ILIKE {_quote(p)} THEN {_quote(label)}" for p, label in R.REPORT_FREQUENCY_RULES)
    return f"(CASE {whens} ELSE {_quote(R.REPORT_FREQUENCY_DEFAULT)} END)"


def minutes_sql(start: str, end: str) -> str:
    def ts(c):
        return f"try_strptime({c}, '%Y%m%d%H%M%S')"

    return (
        f"(CASE WHEN regexp_full_match({start}, '[0-9]{{14}}') AND regexp_full_match({end}, '[0-9]{{14}}') "
        f"THEN round((epoch({ts(end)}) - epoch({ts(start)})) / 60.0, 2)::DECIMAL(17,2) END)"
    )


_MACRO = re.compile(r"\$\{([A-Z_]+)(?:\(([^)]*)\))?\}")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, as_of: dt.date, now: dt.datetime | None = None) -> str:
    """The reference SQL of dataset ``name`` with its macros expanded."""
    now = now or dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        key, args = m.group(1), m.group(2)
        if args is not None:
            parts = [a.strip() for a in args.split(",")]
            if key == "CATEGORY":
                return category_sql(*parts)
            if key == "FREQUENCY":
                return frequency_sql(*parts)
            if key == "MINUTES":
                return minutes_sql(*parts)
            raise KeyError(key)
        if key == "AS_OF":
            return as_of.isoformat()
        if key == "NOW":
            return now.strftime("%Y-%m-%d %H:%M:%S")
        if key == "YESTERDAY":
            return (as_of - dt.timedelta(days=1)).isoformat()
        if key == "MONTH":
            return as_of.strftime("%Y%m")
        if key == "PERIODS":
            return ", ".join(_quote(p) for p in C.recent_periods(as_of, 4))
        return "(" + reference_sql(key.lower(), as_of, now) + ")"

    return _MACRO.sub(expand, text)
