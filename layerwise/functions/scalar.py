"""Scalar helpers used by the warehouse models.

All of them compose Spark built-ins; none is a Python UDF. They behave the
same with ANSI mode on or off: divisions use ``try_divide`` and parsing
failures are raised explicitly with ``raise_error``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Separator and NULL marker of surrogate keys.
KEY_SEPARATOR = "-"
KEY_NULL_MARKER = "_null_"

EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.609344


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: ColumnOrName, nulls_as_empty: bool = False) -> Column:
    """MD5 hex key of several fields.

    Each field is cast to text; NULL becomes a marker so that NULL and ''
    give different keys (or '' for the legacy behaviour)."""
    marker = "" if nulls_as_empty else KEY_NULL_MARKER
    parts = [F.coalesce(_col(c).cast("string"), F.lit(marker)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def safe_add(*cols: ColumnOrName) -> Column:
    """Sum with every NULL counted as 0."""
    total = F.coalesce(_col(cols[0]), F.lit(0))
    for c in cols[1:]:
        total = total + F.coalesce(_col(c), F.lit(0))
    return total


def safe_subtract(*cols: ColumnOrName) -> Column:
    """Left-to-right difference with every NULL counted as 0."""
    total = F.coalesce(_col(cols[0]), F.lit(0))
    for c in cols[1:]:
        total = total - F.coalesce(_col(c), F.lit(0))
    return total


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Quotient, NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def width_bucket(x: ColumnOrName, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket: 0 below ``lo``, ``n + 1`` at or above ``hi``."""
    v = _col(x)
    inner = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(n)) + F.lit(1)
    return (
        F.when(v.isNull(), F.lit(None).cast("bigint"))
        .when(v < F.lit(lo), F.lit(0).cast("bigint"))
        .when(v >= F.lit(hi), F.lit(n + 1).cast("bigint"))
        .otherwise(inner.cast("bigint"))
    )


def url_host(url: ColumnOrName) -> Column:
    """Host of a URL: scheme prefixes removed, cut at the first '/' and
    then the first '?'. A port stays, unlike ``parse_url``."""
    s = _col(url)
    for prefix in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(prefix), F.lit(""))
    return F.substring_index(F.substring_index(s, "/", 1), "?", 1)


def url_path(url: ColumnOrName) -> Column:
    """Text after the first '/' and before the first '?', with the scheme
    removed; a bare host comes back unchanged (cut at '?')."""
    s = _col(url)
    for prefix in ("http://", "https://"):
        s = F.replace(s, F.lit(prefix), F.lit(""))
    slash = F.instr(s, "/")
    after = F.when(slash > 0, s.substr(slash + 1, F.lit(1 << 30))).otherwise(s)
    return F.substring_index(after, "?", 1)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Value of one query parameter: empty text for ``ref=``, NULL when absent."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    s = _col(url)
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1))


def clean_text(s: ColumnOrName) -> Column:
    """Delete '(', ')', '*', newlines and tabs, then trim spaces at both ends."""
    return F.trim(F.regexp_replace(_col(s), r"[()*\n\t]", ""))


def extract_number(s: ColumnOrName) -> Column:
    """First run of ASCII digits as BIGINT, NULL when there is none."""
    digits = F.regexp_extract(_col(s), r"[0-9]+", 0)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def split_change(s: ColumnOrName) -> Column:
    """'1.5 (2.3%)' -> ['1.5', '2.3']: drop parentheses, pipes and '%', split on white space."""
    cleaned = F.trim(F.regexp_replace(_col(s), r"[()|%]", ""))
    return F.array_remove(F.split(cleaned, r"\s+"), "")


def parse_date(s: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to TIMESTAMP_NTZ; text that does not parse fails the job."""
    text = _col(s)
    parsed = F.to_timestamp_ntz(text, F.lit(fmt))
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable date text: "), text)).cast("timestamp_ntz"),
    ).otherwise(parsed)


def reformat_date(s: ColumnOrName, from_fmt: str, to_fmt: str) -> Column:
    """Rewrite date text from one pattern into another."""
    return F.date_format(parse_date(s, from_fmt), to_fmt)


def haversine_distance(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName, unit: str = "mi"
) -> Column:
    """Great-circle distance on a sphere of radius 6371 km, in 'km' or 'mi'."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    km = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
    if unit == "km":
        return km
    if unit == "mi":
        return km / F.lit(KM_PER_MILE)
    raise ValueError(f"unit must be 'km' or 'mi', got {unit!r}")


def timestamp_text(ts: ColumnOrName) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus the fraction without trailing zeros."""
    return _col(ts).cast("string")


def number_text(x: ColumnOrName) -> Column:
    """Shortest round-trip decimal text of a number, without exponent or a
    trailing '.0' (12.5, 12, 7.25)."""
    v = _col(x)
    plain = v.cast("string")
    as_decimal = F.regexp_replace(
        F.regexp_replace(v.cast("decimal(38,18)").cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", ""
    )
    trimmed = F.when(plain.endswith(".0"), F.substring_index(plain, ".", 1)).otherwise(plain)
    return F.when(plain.contains("E"), as_decimal).otherwise(trimmed)
