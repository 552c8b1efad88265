"""Column expressions shared by the readers and reports.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation. Timestamps held as text are parsed with the ``try_``
functions: a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobwatch.functions import rules as R

PACKED_TS = "yyyyMMddHHmmss"
DAY_FORMAT = "yyyyMMdd"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """Case-folded form of a text key, for comparisons that ignore case."""
    return F.lower(_c(c))


def is_failed(status: Column | str) -> Column:
    """True for the failure statuses of either feed, ignoring case."""
    return F.lower(_c(status)).isin(*R.FAILED_STATUSES)


def is_succeeded(status: Column | str) -> Column:
    return F.lower(_c(status)).isin(*R.SUCCEEDED_STATUSES)


def is_unfinished(status: Column | str) -> Column:
    return F.lower(_c(status)).isin(*R.UNFINISHED_STATUSES)


def compact_timestamp(c: Column | str) -> Column:
    """Removes ':', '-' and ' ' so history times read as yyyyMMddHHmmss."""
    return F.translate(_c(c), ":- ", "")


def expand_order_date(c: Column | str) -> Column:
    """Two-digit-year order date (yyMMdd) to yyyyMMdd; null stays null."""
    return F.concat(F.lit("20"), _c(c))


def start_period(c: Column | str) -> Column:
    """Month of a packed start time: its first 6 characters."""
    return F.substring(_c(c), 1, 6)


def start_day_text(c: Column | str) -> Column:
    return F.substring(_c(c), 1, 8)


def start_day(c: Column | str) -> Column:
    """Day of a packed start time as a date; null when unparseable."""
    text = start_day_text(c)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, DAY_FORMAT))


def packed_timestamp(c: Column | str) -> Column:
    """yyyyMMddHHmmss text to a timestamp; null when blank or unparseable."""
    c = _c(c)
    return F.when(c.rlike("^[0-9]{14}$"), F.try_to_timestamp(c, F.lit(PACKED_TS)))


def clock_seconds(c: Column | str) -> Column:
    """Seconds from 1970 to a packed time as the clock shows it, whatever the session's time zone."""
    c = _c(c)
    parts = [F.substring(c, at, 2).try_cast("long") * size for at, size in ((9, 3600), (11, 60), (13, 1))]
    return F.when(packed_timestamp(c).isNotNull(), F.unix_date(start_day(c)) * F.lit(86400).cast("long") + sum(parts[1:], parts[0]))


def clock_time(seconds: Column | str) -> Column:
    """The time without zone that lies so many seconds after the start of 1970."""
    return F.timestamp_add("SECOND", _c(seconds), F.lit("1970-01-01").cast("timestamp_ntz"))


def run_minutes(start: Column | str, end: Column | str, packed: bool = False) -> Column:
    """Run duration in minutes, rounded half up to two places, decimal(17,2).

    Null when either side is null, blank or unparseable; negative when the end
    precedes the start. ``packed=True`` subtracts the two 14-digit numbers
    instead of the times, as a database does when it subtracts such values
    directly (10:59:30 to 11:00:30 then gives 68.33 instead of 1.00).
    """
    s, e = clock_seconds(start), clock_seconds(end)
    if packed:
        seconds = (_c(end).cast("decimal(20,0)") - _c(start).cast("decimal(20,0)"))
        seconds = F.when(s.isNotNull() & e.isNotNull(), seconds)
    else:
        seconds = (e - s).cast("decimal(20,0)")
    return F.round(seconds / F.lit(60), 2).cast("decimal(17,2)")


def recent_periods(as_of: dt.date, months: int) -> list[str]:
    """The ``months`` calendar months ending with the month of ``as_of``, as yyyyMM."""
    out = []
    y, m = as_of.year, as_of.month
    for _ in range(months):
        out.append(f"{y:04d}{m:02d}")
        m -= 1
        if m == 0:
            y, m = y - 1, 12
    return out


def in_periods(start: Column | str, periods: Sequence[str]) -> Column:
    """Start time falls in one of the given months.

    The text range is implied by the exact prefix test; stating it lets the
    Parquet reader skip row groups by their min and max statistics.
    """
    start = _c(start)
    lo = min(periods)
    hi = max(periods)
    y, m = int(hi[:4]), int(hi[4:])
    nxt = f"{y + (m == 12):04d}{(m % 12) + 1:02d}"
    return (start >= F.lit(lo)) & (start < F.lit(nxt)) & start_period(start).isin(*periods)


def repair_date(c: Column | str, repairs=R.RESERVATION_DATE_REPAIRS) -> Column:
    """Hand-typed d/M/yyyy date after literal repairs; null when not a date."""
    text = _c(c)
    for old, new in repairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    ok = text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(ok, F.try_to_date(text, "d/M/yyyy"))


def _guarded_substring(s: Column, pos: Column, length: Column) -> Column:
    """SQL substring that is empty for a non-positive position or length."""
    return F.when((pos >= 1) & (length > 0), F.substring(s, pos, length)).otherwise(F.lit(""))


def config_name_from_param(value: Column | str) -> Column:
    """Configuration name cut from a launch variable, ignoring case.

    The marker is the first '-pe-' when the value is like '%-pe-% -o %', else
    the first '-gl-'. The name runs from 4 characters before the marker up to,
    not including, the first ' -o ' from there on. A marker at position 8 or
    earlier gives an empty name. Null when neither pattern holds.
    """
    v = _c(value)
    lv = F.lower(v)
    out = F.lit(None).cast("string")
    for pattern, marker in reversed(R.CONFIG_VARIABLE_PATTERNS):
        p = F.instr(lv, marker)
        start = p - 4
        rest = F.substring(lv, start, 1 << 30)
        length = F.instr(rest, R.CONFIG_NAME_END) - 1
        name = F.when(p <= 8, F.lit("")).otherwise(_guarded_substring(v, start, length))
        out = F.when(v.ilike(pattern), name).otherwise(out)
    return out


def transfer_id_from_command(cmd: Column | str) -> Column:
    """Transfer id cut from a command line, ignoring case.

    From the word 'transferId' on: the text after its first space, of length
    (position of its first '-n') - (position of that space) - 3; empty when
    that length is not positive. Null when the word is absent.
    """
    c = _c(cmd)
    p = F.instr(F.lower(c), R.TRANSFER_ID_WORD)
    tail = F.substring(c, p, 1 << 30)
    ltail = F.lower(tail)
    sp = F.instr(ltail, " ")
    dash_n = F.instr(ltail, R.TRANSFER_ID_END)
    length = dash_n - sp - 3
    return F.when(p > 0, _guarded_substring(tail, sp + 1, length))


def _fold(pairs, default) -> Column:
    """First-match-wins fold of (condition, label) pairs."""
    out = F.lit(default) if default is not None else F.lit(None).cast("string")
    for cond, label in reversed(pairs):
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def execution_category(
    sub_application: Column | str = "sub_application",
    folder: Column | str = "folder",
    job_name: Column | str = "job_name",
    rules=R.EXECUTION_CATEGORY_RULES,
    default=R.EXECUTION_CATEGORY_DEFAULT,
) -> Column:
    """Workload category by the ordered rules; a null input matches nothing."""
    cols = {"sub_application": _c(sub_application), "folder": _c(folder), "job_name": _c(job_name)}
    pairs = [(F.coalesce(cols[c].ilike(p), F.lit(False)), label) for c, p, label in rules]
    return _fold(pairs, default)


def folder_frequency(
    folder: Column | str = "folder",
    rules=R.REPORT_FREQUENCY_RULES,
    default=R.REPORT_FREQUENCY_DEFAULT,
) -> Column:
    """Cadence of a folder from its name by the ordered rules."""
    f = _c(folder)
    pairs = [(F.coalesce(f.ilike(p), F.lit(False)), label) for p, label in rules]
    return _fold(pairs, default)


def is_apx_folder(folder: Column | str) -> Column:
    f = _c(folder)
    cond = F.lit(False)
    for p in R.APX_FOLDER_PATTERNS:
        cond = cond | F.coalesce(f.ilike(p), F.lit(False))
    return cond


def execution_type(
    inventory_job_type: Column | str,
    folder_matched: Column | str,
    temporary_json_name: Column | str,
    folder: Column | str,
) -> Column:
    """Ownership class of a failed run.

    Inventoried job: Reliability; folder reserved by a team: Proyectos;
    requested temporary job: Temporales; APX folder: APX; else Otros.
    """
    pairs = [
        (_c(inventory_job_type).isNotNull(), R.TYPE_RELIABILITY),
        (_c(folder_matched), R.TYPE_PROJECTS),
        (_c(temporary_json_name).isNotNull(), R.TYPE_TEMPORARY),
        (is_apx_folder(folder), R.TYPE_APX),
    ]
    return _fold(pairs, R.TYPE_OTHER)


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(_c(c), F.lit(""))


def blacklist_flag(register_date: Column | str) -> Column:
    """'No' when the registration date is null, even for a listed job; else 'Si'."""
    return F.when(_c(register_date).isNull(), F.lit(R.BLACKLISTED_NO)).otherwise(F.lit(R.BLACKLISTED_YES))


def days_in_blacklist(register_date: Column | str, as_of: dt.date) -> Column:
    """Days from a yyyy-MM-dd registration date to ``as_of``; null when unparseable."""
    d = F.try_to_date(_c(register_date), "yyyy-MM-dd")
    return F.datediff(F.lit(as_of), d).cast("int")


def predecessor_name(condition: Column | str) -> Column:
    """Text of an in-condition name before its first hyphen; empty without one."""
    c = _c(condition)
    return F.when(F.instr(c, "-") > 0, F.substring_index(c, "-", 1)).otherwise(
        F.when(c.isNotNull(), F.lit(""))
    )


def parse_max_wait(c: Column | str) -> Column:
    """MAXWAIT text to tinyint; null unless an integer in range."""
    c = _c(c)
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("tinyint"))
