"""Date, hour and local-time expressions.

All local times are zoneless wall-clock values (``timestamp_ntz``) computed
by arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Offset of the service's local clock (UTC+7) in seconds.
LOCAL_OFFSET_S = 7 * 3600

_THREE_PARTS = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,4}$"
_COMPACT = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """Calendar date from integer parts, null when impossible (31 February, month 13)."""
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0)
    )
    return ts.cast("date")


def parse_day_first(col: Column | str, iso_day_first: bool = False) -> Column:
    """Read a loosely written date, preferring day before month.

    ``/`` and ``.`` become ``-``; the whole text is then tried as
    ``yyyy-M-d``, ``d-M-yyyy``, ``M-d-yyyy`` and ``yyyyMMdd`` in that order
    and the first valid date wins.  Years have exactly four digits.  With
    ``iso_day_first`` a year-first text is read as ``yyyy-d-M`` before
    ``yyyy-M-d``, as a day-first parser would.
    """
    s = F.translate(_col(col), "/.", "--")
    parts = F.split(s, "-")
    p0, p1, p2 = parts[0], parts[1], parts[2]
    three = s.rlike(_THREE_PARTS)
    year_first = three & (F.length(p0) == 4) & (F.length(p2) <= 2)
    year_last = three & (F.length(p0) <= 2) & (F.length(p2) == 4)
    candidates = [F.when(year_first, _ymd(p0, p1, p2))]
    if iso_day_first:
        candidates.insert(0, F.when(year_first, _ymd(p0, p2, p1)))
    compact = s.rlike(_COMPACT)
    candidates += [
        F.when(year_last, _ymd(p2, p1, p0)),
        F.when(year_last, _ymd(p2, p0, p1)),
        F.when(compact, _ymd(F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))),
    ]
    return F.coalesce(*candidates)


def extract_hour(col: Column | str) -> Column:
    """Hour of day from the first run of ASCII digits, null unless 0 to 23.

    Leading zeros are fine (``007`` is 7); a run of any length above 23 is
    invalid; text without digits gives null.
    """
    run = F.regexp_extract(_col(col), "[0-9]+", 0)
    digits = F.regexp_replace(run, "^0+(?=[0-9])", "")
    hour = F.when(F.length(digits).between(1, 2), digits.try_cast("int"))
    return F.when(hour <= 23, hour)


def target_timestamp(date: Column, hour: Column) -> Column:
    """Local hour key: midnight of ``date`` plus ``hour`` hours (timestamp_ntz)."""
    return F.timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


_PREDICTION_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?$"


def parse_prediction_hour(col: Column | str) -> Column:
    """Read a prediction file's ``datetime`` text as a local timestamp_ntz.

    Accepts ``yyyy-MM-dd HH:mm[:ss]`` with a space or ``T``; anything else,
    including impossible dates, gives null.
    """
    c = _col(col)
    day = F.regexp_extract(c, _PREDICTION_TIME, 1)
    hm = F.regexp_extract(c, _PREDICTION_TIME, 2)
    sec = F.regexp_extract(c, _PREDICTION_TIME, 3)
    text = F.concat(day, F.lit(" "), hm, F.when(sec == "", F.lit(":00")).otherwise(sec))
    return F.when(c.rlike(_PREDICTION_TIME), text.try_cast("timestamp_ntz"))


def epoch_to_local(epoch_s: Column, offset_s: Column | int) -> Column:
    """Wall-clock time of epoch seconds shifted by a UTC offset in seconds."""
    off = offset_s if isinstance(offset_s, Column) else F.lit(offset_s)
    return F.timestamp_add("SECOND", epoch_s + off, F.expr(_EPOCH_NTZ))


def local_steps(start_s: Column, offset_s: Column, step_s: Column, n: Column) -> Column:
    """The wall-clock times of ``n`` steps from an epoch second on, as an array; ``n`` is at least 1.

    Cheaper by far than ``epoch_to_local`` for each step, since most steps are plain additions.
    """
    first = epoch_to_local(start_s, offset_s)
    last = epoch_to_local(start_s + (n - 1) * step_s, offset_s)
    return F.when(n == 1, F.array(first)).otherwise(F.sequence(first, last, step_s * F.expr("INTERVAL '1' SECOND")))


def local_day(instant: Column, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Calendar date of an instant (timestamp) on the UTC+7 local clock."""
    return epoch_to_local(F.unix_seconds(instant), offset_s).cast("date")


def local_wallclock(instant: Column, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """An instant rendered as local wall-clock timestamp_ntz."""
    return epoch_to_local(F.unix_seconds(instant), offset_s)


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zoneless, so no daylight-saving shifts)."""
    return F.timestamp_diff("SECOND", start, end)
