"""Column expressions for raw access-log lines.

A log line is ``address \\x04 local time with offset \\x04 user name``.  Fields
are taken by position; nothing is trimmed, so odd lines keep their odd text.
The routing rules (address prefix buckets and month buckets) compare text
exactly, as the log writer wrote it: no CIDR arithmetic, no time-zone shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEP = "\x04"

# Address-range buckets by the text before the first '.' of the address:
# 0 private (10, 172, 192), 1 Africa (41, 102, 105), 2 Europe (62, 81, 217),
# 3 Latin America (200), 4 IBM (9), 5 Apple (17); everything else is OTHER_IP_BUCKET.
IP_PREFIX_BUCKETS = {
    0: ("10", "172", "192"),
    1: ("41", "102", "105"),
    2: ("62", "81", "217"),
    3: ("200",),
    4: ("9",),
    5: ("17",),
}
OTHER_IP_BUCKET = 6

# Month buckets: 0..11 for January..December of MONTH_YEAR, 12 for anything else.
MONTH_YEAR = 2014
OTHER_MONTH_BUCKET = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing CR (lines from CRLF files)."""
    line = _col(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def fields(line: Column | str) -> Column:
    """All \\x04-separated fields of the line, empty ones included."""
    return F.split(_col(line), FIELD_SEP, -1)


def field(line: Column | str, position: int) -> Column:
    """Field `position` (1-based), NULL when the line has fewer fields."""
    return F.get(fields(line), position - 1)


def address(line: Column | str) -> Column:
    """Field 1: the text before the first \\x04, the whole line if none."""
    return F.substring_index(_col(line), FIELD_SEP, 1)


def address_prefix(addr: Column | str) -> Column:
    """Text before the first '.', all of it if none."""
    return F.substring_index(_col(addr), ".", 1)


def month_text(ts_text: Column | str) -> Column:
    """First seven characters of the time text; NULL when shorter or NULL."""
    ts_text = _col(ts_text)
    return F.when(F.length(ts_text) >= 7, F.substring(ts_text, 1, 7))


def ip_bucket(prefix: Column | str, buckets: dict[int, tuple[str, ...]] | None = None,
              other: int = OTHER_IP_BUCKET) -> Column:
    """Bucket of an address prefix by exact text equality."""
    prefix = _col(prefix)
    rules = buckets or IP_PREFIX_BUCKETS
    expr = None
    for bucket, prefixes in rules.items():
        cond = prefix.isin(list(prefixes))
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(other)).cast("int")


def month_bucket(ts_text: Column | str, year: int = MONTH_YEAR,
                 other: int = OTHER_MONTH_BUCKET, on_error: str = "other") -> Column:
    """m-1 when the written month is `year`-01..`year`-12, else `other`.

    The local date as written decides.  A missing time text or one under
    seven characters goes to `other` (``on_error="other"``) or fails the job
    (``on_error="raise"``).
    """
    if on_error not in ("other", "raise"):
        raise ValueError("on_error must be 'other' or 'raise'")
    ts_text = _col(ts_text)
    month = F.substring(ts_text, 1, 7)
    months = [f"{year:04d}-{m:02d}" for m in range(1, 13)]
    bucket = F.when(month.isin(months), F.substring(month, 6, 2).cast("int") - 1)
    if on_error == "raise":
        bucket = bucket.when(ts_text.isNull() | (F.length(ts_text) < 7),
                             F.raise_error(F.lit("log line without a usable month")))
    return bucket.otherwise(F.lit(other)).cast("int")


# Shape of a well-formed line, checked in this order.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS_SHAPE = f"\\A{_OCTET}(?:\\.{_OCTET}){{3}}\\z"
TIME_SHAPE = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\\z"


def line_problem(line: Column | str) -> Column:
    """First failing shape check of a log line, NULL when it is well formed.

    'fields': not exactly three \\x04-separated fields; 'address': field 1 is
    not a dotted quad of 0-255 without signs, blanks or leading zeros;
    'time': field 2 is not ``yyyy-MM-dd HH:mm:ss ±hhmm``; 'user': field 3 empty.
    """
    parts = fields(line)
    return (F.when(F.size(parts) != 3, F.lit("fields"))
            .when(~F.get(parts, 0).rlike(ADDRESS_SHAPE), F.lit("address"))
            .when(~F.get(parts, 1).rlike(TIME_SHAPE), F.lit("time"))
            .when(F.get(parts, 2) == "", F.lit("user")))


def written_instant(ts_text: Column | str) -> Column:
    """The UTC instant of a ``yyyy-MM-dd HH:mm:ss ±hhmm`` time text; NULL for any other spelling."""
    ts_text = _col(ts_text)
    return F.when(ts_text.rlike(TIME_SHAPE), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss Z")))


# Arrival delay bands: received before written, within an hour, within three days, later.
DELAY_BANDS = (("early", None, 0), ("under_1h", 0, 3600), ("1h_to_72h", 3600, 72 * 3600), ("over_72h", 72 * 3600, None))
UNPARSED_BAND = "unparsed"


def delay_band(written: Column, received: Column) -> Column:
    """Band of (received - written) in seconds, or 'unparsed' when the written time is unknown."""
    delay = received.cast("double") - written.cast("double")
    expr = F.when(written.isNull(), F.lit(UNPARSED_BAND))
    for name, low, high in DELAY_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (delay >= low)
        if high is not None:
            cond = cond & (delay < high)
        expr = expr.when(cond, F.lit(name))
    return expr
