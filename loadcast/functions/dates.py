"""Day parsing and calendar helpers as built-in column expressions.

The exports write the day as ``yyyy/M/d`` text, padded or not, sometimes with a
``0:00`` time suffix. Everything else is rejected rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
TIME_SUFFIX = r" 0:00$"
DAY_FORMAT = "yyyy/M/d"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised_day_text(text: Column | str) -> Column:
    """Surrounding white space trimmed, then a trailing ' 0:00' removed."""
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, TIME_SUFFIX, "")


def parse_day(text: Column | str, fmt: str = DAY_FORMAT) -> Column:
    """The calendar date the text names, or null when it names none."""
    t = normalised_day_text(text)
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(t, fmt))


def day_reject_reason(text: Column | str, fmt: str = DAY_FORMAT) -> Column:
    """Why a day text is unusable; null for a valid day."""
    raw = _col(text)
    t = normalised_day_text(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(t == "", F.lit("blank"))
        .when(~t.rlike(DAY_PATTERN), F.lit("unrecognised format"))
        .when(F.try_to_date(t, fmt).isNull(), F.lit("no such calendar day"))
    )


def shift_days(day: Column | str, n: int) -> Column:
    return F.date_add(_col(day), n)


def epoch_seconds(day: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the day's midnight UTC, as a double."""
    return (F.unix_date(_col(day)).cast("long") * F.lit(86400)).cast("double")


def month_shift_text(day: Column | str, months: int) -> Column:
    """Same day of another month, clamped to that month's end, as unpadded ``yyyy/M/d``."""
    return F.date_format(F.add_months(_col(day), months), "yyyy/M/d")


def padded_text(day: Column | str) -> Column:
    return F.date_format(_col(day), "yyyy/MM/dd")


def meter_day_key(mp_id: Column | str, day: Column | str) -> Column:
    """Text key ``<meter>,<yyyy-MM-dd>`` for reports; joins use the typed columns."""
    return F.concat_ws(",", _col(mp_id).cast("string"), F.date_format(_col(day), "yyyy-MM-dd"))


def month_start(day: Column | str) -> Column:
    return F.trunc(_col(day), "month")
