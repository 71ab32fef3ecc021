"""ISO-8601 timestamp text as written by the step collector."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optional time (minutes, seconds, fraction) and optional zone: Z or +hh:mm / +hhmm.
ISO_RE = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_timestamp(text) -> Column:
    """TIMESTAMP for ISO text; text without a zone is read as UTC; null when not ISO."""
    t = F.trim(_col(text))
    has_zone = F.regexp_extract(t, ISO_RE, 1) != ""
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    # A bare date gets midnight so the zone suffix can be attached.
    with_zone = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit("T00:00:00Z"))).otherwise(with_zone)
    return F.when(t.rlike(ISO_RE), F.try_to_timestamp(with_zone))


def iso_to_epoch(text) -> Column:
    """Epoch seconds (floor) of ISO text, null when unparsable."""
    return F.floor(F.unix_micros(iso_to_timestamp(text)) / F.lit(1_000_000)).cast("bigint")


def iso_utc(ts) -> Column:
    """ISO-8601 UTC text with '+00:00' (microseconds shown when non-zero), as datetime.isoformat()."""
    t = _col(ts)
    micros = F.unix_micros(t) % 1_000_000
    # Shift by the session zone's offset so formatting in the session zone prints UTC wall time.
    base = F.date_format(F.to_utc_timestamp(t, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))
