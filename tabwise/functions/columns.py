"""Column expressions used across the operators.

Everything here returns a ``Column`` built from Spark's native functions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.DoubleType, T.FloatType)
_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
            T.ByteType, T.DecimalType)

# 2^52: a keyed uniform takes the top 52 bits of a 64-bit hash.
_TWO_52 = float(2 ** 52)


def col_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def is_floating_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def clean(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (only floating columns hold NaN)."""
    c = F.col(f"`{name}`")
    if is_floating_type(col_type(df, name)):
        return F.when(~F.isnan(c), c)
    return c


def clean_double(df: DataFrame, name: str) -> Column:
    """The column as a double, NaN turned into NULL."""
    return clean(df, name).cast("double")


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is NULL or NaN."""
    c = F.col(f"`{name}`")
    if is_floating_type(col_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_half_up(c: Column, places: int) -> Column:
    """floor(x * 10^p + 0.5) / 10^p, computed in doubles.

    Spark's ``round`` and ``bround`` differ from this on ties and on values
    whose decimal form is not exact; the floor form is what the metric
    reports and their floors are compared with.
    """
    scale = float(10 ** places)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def label_from_text(c: Column, positive: str = "yes", negative: str = "no") -> Column:
    """1 for the positive word, 0 for the negative one, NULL otherwise.

    The text is trimmed of surrounding white space and compared without case.
    """
    t = F.lower(F.trim(c))
    return (F.when(t == F.lit(positive.lower()), F.lit(1))
             .when(t == F.lit(negative.lower()), F.lit(0))
             .cast("int"))


def keyed_uniform(seed: int, salt: str, *cols: Column) -> Column:
    """A uniform draw in [0, 1) that depends only on seed, salt and the values.

    It is a pure function of the row's content, so the draw does not change
    with row order, partitioning or the number of executors.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(salt)), *cols)
    # Keep 52 bits: shift right by 12 (logical, so the sign bit is dropped).
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(_TWO_52)


def row_content(df: DataFrame, names: list[str] | None = None) -> list[Column]:
    """Columns that identify a row's content, NULL and NaN kept apart."""
    names = names or df.columns
    return [F.col(f"`{n}`") for n in names]


def row_digest(df: DataFrame, names: list[str] | None = None) -> Column:
    """An MD5 hex digest of the row's values; NULL, NaN and text are told apart."""
    names = names or df.columns
    parts = []
    for n in names:
        c = F.col(f"`{n}`")
        parts.append(F.when(c.isNull(), F.lit("\u0000")).otherwise(
            F.concat(F.lit("v"), c.cast("string"))))
    return F.md5(F.concat_ws("\u001f", *parts))


def double_text(c: Column) -> Column:
    """A double as text in shortest round-trip form with a decimal point.

    Spark's cast prints 37.0, 0.2 and 0.84 as Python's ``repr`` does, but
    switches to exponent form from 1e7 up, so large whole values are printed
    from their integer form instead.
    """
    as_text = c.cast("string")
    whole = (F.abs(c) >= F.lit(1e7)) & (F.abs(c) < F.lit(1e16)) & (c == F.floor(c))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(whole, F.concat(c.cast("bigint").cast("string"), F.lit(".0")))
             .otherwise(as_text))


def value_text(df: DataFrame, name: str) -> Column:
    """Any column's value as text: strings as stored, ints as digits, doubles as ``double_text``."""
    dtype = col_type(df, name)
    c = F.col(f"`{name}`")
    if is_floating_type(dtype):
        return double_text(clean(df, name).cast("double"))
    return c.cast("string")
