"""Column builders for codes, measures, rounding and report validation.

All of them return ``Column`` expressions evaluated inside the JVM, so they
stay within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never truncating."""
    s = _col(c).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def to_number(c) -> Column:
    """Read signed, zero-padded decimal text (``-092.3000000``) as a double; null if unreadable."""
    return F.trim(_col(c)).try_cast("double")


def households_with_vehicles(buckets) -> Column:
    """Row sum of the household buckets with missing values counted as 0."""
    total = F.lit(0).cast("long")
    for b in buckets:
        total = total + F.coalesce(_col(b), F.lit(0).cast("long"))
    return total


def land_area_km2(aland) -> Column:
    """Land area in square kilometres from the square-metre attribute."""
    return _col(aland).cast("double") / F.lit(1e6)


def safe_density(numerator, area) -> Column:
    """``numerator / area`` with spreadsheet-style division semantics.

    x/0 is +inf for x > 0 and -inf for x < 0; 0/0 and a missing operand give
    null.  Spark's ANSI division would raise instead, so zero is handled here.
    """
    num = _col(numerator).cast("double")
    den = _col(area).cast("double")
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den == 0, F.when(num > 0, F.lit(POS_INF))
                  .when(num < 0, F.lit(NEG_INF))
                  .otherwise(F.lit(None).cast("double")))
            .otherwise(num / den))


def round_half_even_2(c) -> Column:
    """Round to two decimals, half to even on the scaled value (``rint(x*100)/100``)."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def fill_and_round(c) -> Column:
    """Missing becomes 0, then round half-even to two decimals."""
    return round_half_even_2(F.coalesce(_col(c).cast("double"), F.lit(0.0)))


def fill_count(c) -> Column:
    """A missing count becomes 0."""
    return F.coalesce(_col(c), F.lit(0)).cast("long")


def hail_risk_score(count, density) -> Column:
    """Report count times density; 0 x inf (not a number) becomes null."""
    product = _col(count).cast("double") * _col(density).cast("double")
    return F.when(F.isnan(product), F.lit(None).cast("double")).otherwise(product)


def nan_to_null(c) -> Column:
    """Not-a-number becomes null."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def is_finite(c) -> Column:
    """True for a non-null value that is neither infinite nor not-a-number."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(POS_INF))


def report_day_from_file_name(c) -> Column:
    """The report day named by ``YYYY-MM-DD.csv``; null for any other name or an invalid date."""
    name = _col(c)
    day = F.substring(name, 1, 10).try_cast("date")
    # Written out again it must give the name, which costs far less than matching a pattern for every row.
    return F.when((F.concat(day.cast("string"), F.lit(".csv")) == name) & (day >= F.lit("0001-01-01").cast("date")), day)


def report_file_name(day) -> Column:
    """The file name of a report day (the reverse of ``report_day_from_file_name``)."""
    return F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit(".csv"))


def valid_time(c) -> Column:
    """``HHMM`` in UTC with lost leading zeros allowed: 1 to 4 digits, hours 00-23, minutes 00-59."""
    t = _col(c)
    padded = F.lpad(t, 4, "0")
    return (F.coalesce(t.rlike(r"^[0-9]{1,4}$"), F.lit(False))
            & (F.substring(padded, 1, 2).try_cast("int") <= 23)
            & (F.substring(padded, 3, 2).try_cast("int") <= 59))


def report_hour(c) -> Column:
    """The UTC hour of a valid report time, else null."""
    t = _col(c)
    return F.when(valid_time(t), F.substring(F.lpad(t, 4, "0"), 1, 2).try_cast("int"))


def report_minute(c) -> Column:
    """Minutes of a valid report time since 12:00 UTC, when a report day starts, else null."""
    t = F.lpad(_col(c), 4, "0")
    return F.when(valid_time(_col(c)), (F.substring(t, 1, 2).try_cast("int") * 60 + F.substring(t, 3, 2).try_cast("int") + 720) % 1440)


def make_point(lon="Lon", lat="Lat") -> Column:
    """A point as ``struct<x, y>`` (x = longitude, y = latitude)."""
    return F.struct(_col(lon).cast("double").alias("x"), _col(lat).cast("double").alias("y"))


# Coordinate systems the tract and report data come in: NAD83 and WGS84 geographic degrees.
GEOGRAPHIC_SRIDS = (4269, 4326)


def align_srid(srid_col, target: int) -> Column:
    """Relabel a geographic SRID to ``target``; NAD83 and WGS84 degrees are treated as equal.

    Any other pair fails the query instead of silently mixing systems.
    """
    c = _col(srid_col)
    if target not in GEOGRAPHIC_SRIDS:
        raise ValueError(f"unsupported target SRID {target}")
    return F.when(c.isin(*GEOGRAPHIC_SRIDS), F.lit(target)).otherwise(
        F.raise_error(F.concat(F.lit("cannot align SRID "), c.cast("string"), F.lit(f" to {target}"))))


def null_infinities(df):
    """Replace +/-infinity (and not-a-number) with null in every floating-point column."""
    cols = []
    for name, dtype in df.dtypes:
        if dtype in ("double", "float"):
            x = F.col(name)
            cols.append(F.when(F.isnan(x) | (F.abs(x) == F.lit(POS_INF)), F.lit(None).cast(dtype))
                        .otherwise(x).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
