"""Column -> Column helpers shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# Text such as "NaN", "Infinity", "1d" or "." is not a number here, although Spark's cast accepts some of it.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DATE_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"
# Leading and trailing white space, tabs included (Spark's trim strips spaces only).
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_id(origin: str | Column, dest: str | Column) -> Column:
    """Directional market key ``"<origin>_<dest>"``; NULL when either side is NULL."""
    return F.concat(col_of(origin).cast("string"), F.lit("_"), col_of(dest).cast("string"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` that is NULL for a zero or NULL denominator instead of failing."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def clip(x: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into ``[lo, hi]``; NULL stays NULL (``greatest`` would turn NULL into ``lo``)."""
    c = col_of(x)
    out = c
    if lo is not None and hi is not None:
        out = F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)
    elif lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(c)
    elif hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(c)
    return out


def round_half_even(x: str | Column, digits: int) -> Column:
    """Scale by ``10**digits``, round half to even, unscale: the NumPy rounding rule."""
    scale = float(10**digits)
    return F.rint(col_of(x) * F.lit(scale)) / F.lit(scale)


def log_floor(x: str | Column, floor: float) -> Column:
    """Natural log of ``max(x, floor)``; NULL stays NULL."""
    return F.log(clip(x, lo=floor))


def is_number_text(x: str | Column) -> Column:
    return col_of(x).rlike(NUMBER_PATTERN)


def parse_number(x: str | Column) -> Column:
    """Text -> double, NULL when the trimmed text is not a plain decimal number."""
    t = F.regexp_replace(col_of(x).cast("string"), EDGE_SPACE_PATTERN, "")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integer(x: str | Column) -> Column:
    """Text -> bigint, NULL unless the trimmed text is a whole number (``"1.00"`` counts as 1)."""
    d = parse_number(x)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def nan_to_null(x: str | Column) -> Column:
    c = col_of(x)
    return F.when(~F.isnan(c), c)


def strip_space(x: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(col_of(x), EDGE_SPACE_PATTERN, "")


def flag(cond: Column) -> Column:
    """Boolean -> tinyint 0/1, never NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def carrier_flags(carrier: str | Column, lcc: Iterable[str], legacy: Iterable[str],
                  singles: Iterable[str]) -> list[Column]:
    """Carrier indicator columns: is_lcc, is_legacy and one is_<code> per single carrier."""
    c = col_of(carrier)
    cols = [flag(c.isin(list(lcc))).alias("is_lcc"), flag(c.isin(list(legacy))).alias("is_legacy")]
    for code in singles:
        cols.append(flag(c == F.lit(code)).alias(f"is_{code.lower()}"))
    return cols


def first_year_in(text: str | Column) -> Column:
    """First run of four digits in ``text`` as an int, NULL when there is none."""
    return F.regexp_extract(col_of(text), r"(\d{4})", 1).try_cast("int")
