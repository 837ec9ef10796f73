"""Column roles and the expressions that turn raw columns into analysable numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.BooleanType,
)


def col(name: str) -> Column:
    """Reference a column by its exact name, dots, spaces and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def dtype_name(dtype: T.DataType) -> str:
    """Spark's short type name: int, bigint, tinyint, double, decimal(6,4), boolean, string, timestamp."""
    return dtype.simpleString()


def numeric_columns(df: DataFrame, exclude: Iterable[str | None] = ()) -> list[str]:
    skip = {c for c in exclude if c}
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def as_double(df: DataFrame, name: str) -> Column:
    """The column as double: booleans as 1/0, decimals at their value, NaN turned into NULL."""
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, T.BooleanType):
        c = c.cast("int")
    c = c.cast("double")
    if is_floating(dtype):
        c = F.nanvl(c, F.lit(None).cast("double"))
    return c


def is_missing(c: Column, fill_value: float | None = None) -> Column:
    """NULL (NaN was already turned into NULL) or, when given, the fill sentinel."""
    if fill_value is None:
        return c.isNull()
    return c.isNull() | (c == F.lit(float(fill_value)))


def label_ok(target: Column) -> Column:
    """Rows whose label is 0 or 1; other values and NULL are left out of supervised statistics."""
    return target.isNotNull() & target.isin(0, 1)


def to_long(
    df: DataFrame,
    features: list[str],
    target: str | None,
    keep: Iterable[str] = (),
    value_of=None,
) -> DataFrame:
    """Unpivot features into (keep..., _label, feature, value) rows, value as double with NaN as NULL.

    ``value_of(df, name)`` may replace the per-column expression, for instance to fill missing values.
    """
    keep = list(keep)
    make = value_of or as_double
    cols = [col(k).alias(k) for k in keep]
    if target is not None:
        cols.append(col(target).cast("int").alias("_label"))
    # stack() emits (name literal, value) pairs, so any feature name is safe and nothing is looked up per row.
    pairs = [x for f in features for x in (F.lit(f), make(df, f))]
    ids = keep + (["_label"] if target is not None else [])
    return df.select(*cols, F.stack(F.lit(len(features)), *pairs).alias("feature", "value"))
