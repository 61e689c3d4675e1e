"""Column names: quoting, feature-name templates and schema checks.

Derived features are named by their formula, so names hold dots, slashes,
brackets and stars (``np.log1p(gold/kills)``).  Spark reads a dot as a
qualifier, so every lookup goes through :func:`col`.  Wide result tables use
the *plain* form of a name (``log1p_gold_per_kills``), which needs no quoting.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Templates of derived-feature names (the public naming scheme):
#   product    "({a}*{b})"        e.g. (gold*playtime)
#   ratio      "{a}/{b}"          e.g. gold/kills, value gold/(kills+1)
#   transform  "{function}({x})"  e.g. np.log1p(gold/kills)
#   aggregate  "{function}_({x})" e.g. skew_(gold)
PRODUCT_TEMPLATE = "({a}*{b})"
RATIO_TEMPLATE = "{a}/{b}"
TRANSFORM_TEMPLATE = "{function}({x})"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and symbols are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that treats every character of ``name`` literally."""
    return F.col(quote(name))


def product_name(a: str, b: str) -> str:
    return PRODUCT_TEMPLATE.format(a=a, b=b)


def ratio_name(a: str, b: str) -> str:
    return RATIO_TEMPLATE.format(a=a, b=b)


def transform_name(function: str, x: str) -> str:
    return TRANSFORM_TEMPLATE.format(function=function, x=x)


_RUNS_OF_UNDERSCORE = re.compile(r"_+")


def plain_name(name: str) -> str:
    """The plain form of a feature name, usable without quoting.

    ``np.`` is dropped, ``/`` becomes ``_per_``, ``*`` becomes ``_x_``, each
    bracket becomes ``_``, runs of ``_`` are merged and the ends trimmed:
    ``np.log1p(gold/kills)`` -> ``log1p_gold_per_kills``.
    """
    text = name.replace("np.", "").replace("/", "_per_").replace("*", "_x_")
    text = text.replace("(", "_").replace(")", "_")
    return _RUNS_OF_UNDERSCORE.sub("_", text).strip("_")


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType, T.BooleanType)


def check_columns(df: DataFrame, names: Iterable[str], numeric: bool = False) -> None:
    """Fail before any job runs if a name is absent, repeated up to case, or
    (with ``numeric``) not a number column.  The error names the column."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    seen: dict[str, str] = {}
    for name in names:
        if name not in fields:
            raise ValueError(f"column {name!r} is not in the table")
        folded = name.lower()
        if folded in seen and seen[folded] != name:
            raise ValueError(f"columns {seen[folded]!r} and {name!r} differ only in case")
        seen[folded] = name
        if numeric and not isinstance(fields[name], NUMERIC_TYPES):
            raise ValueError(f"column {name!r} is not numeric ({fields[name].simpleString()})")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Number columns of ``df`` in table order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def unique_in_order(names: Iterable[str]) -> list[str]:
    """Names with repeats removed, first occurrence kept."""
    seen: set[str] = set()
    out = []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out
