"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a company id and a code, as in '1||E280...' or '1||28'.
COMPANY_SEPARATOR = "||"
# Text of a load stamp: day/month/year hour:minute, local wall-clock time.
STAMP_FORMAT = "dd/MM/yyyy HH:mm"
# Queue status of a put-away tag, and the placeholder bin of an unallocated line.
STATUS_SHELVED = "Reposto"
STATUS_NOT_STARTED = "Reposição não Iniciada"
BIN_TO_COMPUTE = "a calcular"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after_separator(c: Column | str, sep: str = COMPANY_SEPARATOR) -> Column:
    """Text after the first ``sep``; later separators are kept; NULL without one."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + F.lit(len(sep)), 1 << 30))


def extract_epc(c: Column | str) -> Column:
    """The RFID code of an EPC id: the text after its company prefix."""
    return after_separator(c)


def label_code(c: Column | str) -> Column:
    """Code of a 'code - text' label: text before the first ' -', else all of it."""
    return F.substring_index(_col(c), " -", 1)


def company_key(c: Column | str, company: int | str = 1) -> Column:
    """Prefix a code with its company and the separator; NULL stays NULL."""
    return F.concat(F.lit(f"{company}{COMPANY_SEPARATOR}"), _col(c))


def whole_number(c: Column | str) -> Column:
    """A text of decimal digits as a bigint; NULL for '', NULL or any other text."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def pieces_or_zero(c: Column | str) -> Column:
    """Posted pieces as an integer, 0 when missing or not a whole number."""
    return F.coalesce(whole_number(c), F.lit(0).cast("bigint"))


def outstanding_need(suggested: Column | str, checked: Column | str) -> Column:
    """Pieces still to pick: suggested minus checked, possibly zero or negative."""
    return _col(suggested) - _col(checked)


def guarded_subtract(need: Column | str, taken: Column | str) -> Column:
    """``need - taken`` while need is positive, else 0 (not a clamp at zero)."""
    need = _col(need)
    return F.when(need > 0, need - _col(taken)).otherwise(F.lit(0).cast("bigint"))


def wall_clock(value) -> Column:
    """A timestamp_ntz literal of a wall-clock time (datetime, date or text).

    Built from text, so no session time zone shifts it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def calendar_day(value) -> Column:
    """A date literal of a day (date, datetime or text)."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value.isoformat() if isinstance(value, _dt.date) else str(value)).cast("date")


def load_stamp(run_ts) -> Column:
    """The load stamp text of a run time (a datetime or a timestamp column)."""
    return F.date_format(wall_clock(run_ts), STAMP_FORMAT)


def parse_stamp(c: Column | str) -> Column:
    """A load stamp read back as timestamp_ntz; NULL when it does not parse."""
    iso = F.regexp_extract(_col(c), r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$", 0)
    # Read as text, so a clock change in the session time zone moves nothing.
    text = F.concat(F.substring(iso, 7, 4), F.lit("-"), F.substring(iso, 4, 2), F.lit("-"),
                    F.substring(iso, 1, 2), F.lit(" "), F.substring(iso, 12, 5), F.lit(":00"))
    return text.try_cast("timestamp_ntz")


def queue_status(user: Column | str) -> Column:
    """Put-away status: shelved when a user is known, else not started."""
    return F.when(_col(user).isNotNull(), F.lit(STATUS_SHELVED)).otherwise(F.lit(STATUS_NOT_STARTED))


def starts_with_any(c: Column | str, prefixes) -> Column:
    """True when the text starts with one of ``prefixes`` (exact case).

    A NULL text gives NULL, which a filter treats as false; kept as a plain
    OR of prefix tests so Parquet scans can push it down.
    """
    c = _col(c)
    cond = None
    for p in prefixes:
        cond = c.startswith(p) if cond is None else cond | c.startswith(p)
    return cond if cond is not None else F.lit(False)
