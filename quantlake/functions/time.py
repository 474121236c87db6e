"""Time expressions that do not depend on the session time zone.

Instants are Spark timestamps (UTC microseconds).  Local calendar work is
done on the wall-clock microseconds that ``from_utc_timestamp`` yields, so
the same plan gives the same answer under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
NEW_YORK = "America/New_York"

# Epoch milliseconds of the years 1 to 9999, the range of timestamps.
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
_GRAIN_MICROS = {"hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * MICROS_PER_DAY)


def local_bucket_start(c: str | Column, grain: str, zone: str = NEW_YORK) -> Column:
    """Start of the local hour or day containing an instant, as an instant.

    The instant is turned into local wall-clock time, truncated to the grain
    and turned back.  A repeated local hour (the autumn clock change) is one
    bucket labelled with the later of its two readings: when one hour after
    the converted bucket still shows the same wall clock, that later instant
    is the label.
    """
    grain_us = _GRAIN_MICROS[grain]
    local_us = F.unix_micros(F.from_utc_timestamp(col(c), zone))
    trunc_us = local_us - F.pmod(local_us, F.lit(grain_us))
    earlier = F.to_utc_timestamp(F.timestamp_micros(trunc_us), zone)
    later = earlier + F.expr("INTERVAL 1 HOUR")
    same_wall = F.unix_micros(F.from_utc_timestamp(later, zone)) == trunc_us
    return F.when(same_wall, later).otherwise(earlier)


def local_bucket_floor(c: str | Column, grain: str, zone: str = NEW_YORK) -> Column:
    """Start of the local bucket containing an instant (used for window bounds)."""
    return local_bucket_start(c, grain, zone)


def epoch_millis_to_instant(c: str | Column) -> Column:
    """Epoch milliseconds (number or numeric text) to an instant; bad values give null."""
    ms = col(c).cast("string").try_cast("decimal(38,6)").try_cast("bigint")
    return F.when(ms.between(*EPOCH_MILLIS), F.timestamp_millis(ms))


def parse_instant(c: str | Column) -> Column:
    """ISO-8601 text to an instant.

    Offsets may be written ``Z``, ``+hh:mm``, ``+hhmm`` or ``+hh``; text without
    an offset means UTC and a date alone its midnight.  Null, empty and unparseable
    text gives null, as does a time without a date.
    """
    s = F.trim(col(c).cast("string"))
    s = F.when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.concat(s, F.lit("T00:00:00Z"))).otherwise(s)
    s = F.regexp_replace(s, r"(:\d{2}(?:\.\d+)?[+-]\d{2})$", "$1:00")
    s = F.regexp_replace(s, r"([+-]\d{2})(\d{2})$", "$1:$2")
    zoned = F.when(s.rlike(r"(Z|[+-]\d{2}:\d{2})$"), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(r"^\d{4}-"), zoned.try_cast("timestamp"))


def instant_text(c: str | Column) -> Column:
    """An instant rendered as UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    wall = F.from_utc_timestamp(col(c), "UTC")
    micros = F.unix_micros(col(c))
    date_part = F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))
    tod = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hh = F.lpad((tod / MICROS_PER_HOUR).cast("long").cast("string"), 2, "0")
    mm = F.lpad(F.pmod((tod / 60_000_000).cast("long"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod((tod / 1_000_000).cast("long"), F.lit(60)).cast("string"), 2, "0")
    ms = F.lpad(F.pmod((tod / 1000).cast("long"), F.lit(1000)).cast("string"), 3, "0")
    text = F.concat(date_part.cast("string"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss,
                    F.lit("."), ms, F.lit("Z"))
    return F.when(wall.isNotNull(), text)


def epoch_millis(c: str | Column) -> Column:
    """An instant as epoch milliseconds."""
    return F.unix_millis(col(c))
