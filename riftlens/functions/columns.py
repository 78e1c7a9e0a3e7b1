"""Column expressions: time, rounding, scaling and text.

Time helpers work on epoch values, so results do not depend on the session
time zone: epoch milliseconds, ``timestamp`` (an instant) and
``timestamp_ntz`` (a UTC wall clock) convert into each other exactly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MS_PER_DAY = 86_400_000
MICROS_PER_HOUR = 3_600_000_000

# The five positions of a team, in the order the game lists them.
POSITIONS = ["TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_date(c: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(col(c) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms_hour(c: str | Column) -> Column:
    """An epoch-millisecond value floored to the UTC hour, as a timestamp."""
    ms = col(c)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))


def floor_instant(c: str | Column, micros: int) -> Column:
    """A timestamp floored to a multiple of ``micros`` since the epoch (UTC)."""
    us = F.unix_micros(col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def instant_hour(c: str | Column) -> Column:
    """A timestamp floored to the UTC hour."""
    return floor_instant(c, MICROS_PER_HOUR)


def instant_to_utc_ntz(c: str | Column) -> Column:
    """A timestamp as the timestamp_ntz of its UTC wall clock."""
    return _ntz_from_micros(F.unix_micros(col(c)))


def _ntz_from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_hour_text(c: str | Column) -> Column:
    """A timestamp_ntz floored to the hour, as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(col(c), "yyyy-MM-dd HH:00:00")


def half_even(c: str | Column, scale: int = 1) -> Column:
    """Round half to even at ``scale`` decimals, as NumPy rounds doubles."""
    factor = float(10 ** scale)
    return F.rint(col(c) * F.lit(factor)) / F.lit(factor)


def percent_half_even(c: str | Column, scale: int = 1) -> Column:
    """A share as a percentage rounded half to even at ``scale`` decimals."""
    return half_even(col(c) * F.lit(100.0), scale)


def minmax(c: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """``(x - lo) / (hi - lo)``, NULL when the range is empty."""
    x, a, b = col(c), col(lo), col(hi)
    return F.when(b != a, (x - a) / (b - a))


def patch_of(version: str | Column) -> Column:
    """The patch of a game version: its first two '.'-separated parts."""
    return F.array_join(F.slice(F.split(col(version), r"\."), 1, 2), ".")


def patch_order(patch: str | Column) -> list[Column]:
    """Sort keys ordering patches numerically by major, then minor."""
    parts = F.split(col(patch), r"\.")
    return [F.try_element_at(parts, F.lit(1)).try_cast("int"),
            F.try_element_at(parts, F.lit(2)).try_cast("int"),
            col(patch)]


def count_true(c: str | Column) -> Column:
    """Number of rows where a flag is true; NULL counts as not true."""
    return F.count_if(F.coalesce(col(c), F.lit(False)))


@F.pandas_udf(T.StringType())
def nfc_trim(s: pd.Series) -> pd.Series:
    """Unicode NFC form with surrounding white space removed (NULL stays NULL)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())
