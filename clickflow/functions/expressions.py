"""Column expressions shared by several operators."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the first traffic day; day numbers count whole UTC days from here.
EPOCH_DAY0 = "2026-05-04"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def truncated_pct(part: Column, total: Column) -> Column:
    """``floor(part * 10000 / total) / 100`` in integer arithmetic; NULL on empty."""
    scaled = part.cast("long") * F.lit(10000)
    return F.when(total > 0, (scaled - F.pmod(scaled, total.cast("long"))) / total.cast("long") / F.lit(100.0))


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def log_loss_term(y: Column, p: Column, eps: float) -> Column:
    """Per-row binary cross-entropy with ``p`` clipped to ``[eps, 1 - eps]``."""
    q = clip(p.cast("double"), eps, 1.0 - eps)
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def days_since_epoch(ts: Column) -> Column:
    """Whole UTC days since the first traffic day (independent of session time zone)."""
    return F.floor((F.unix_micros(ts) - day0_micros()) / F.lit(MICROS_PER_DAY)).cast("int")


def day0_micros() -> Column:
    # 2026-05-04T00:00:00Z in microseconds since the Unix epoch.
    return F.lit(1_777_852_800_000_000)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


_INT_TEXT = r"^-?[0-9]+\z"


def parse_int32(text: Column) -> Column:
    """Integer of an optional ``-`` and ASCII digits within 32-bit range, else NULL."""
    as_long = F.when(text.rlike(_INT_TEXT) & (F.length(F.regexp_replace(text, "^-?0*", "")) <= 10),
                     text.try_cast("long"))
    return F.when(as_long.between(-(2**31), 2**31 - 1), as_long.cast("int"))


def natural_key(name: str):
    """Sort key comparing digit runs as numbers, case-insensitively (``i2`` < ``i10``)."""
    return [(0, int(tok), "") if tok.isdigit() else (1, 0, tok) for tok in re.split(r"(\d+)", name.lower()) if tok != ""]
