"""Column selection and value filters.

Selections are projections; template expansion works on names only, so no
job runs until the selected table is used.  The long-form filters
(:func:`filter_expressed`) unpivot the chosen features into
(keys, feature, value) rows in the same scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import check_columns, col
from featurelab.functions.numeric import as_double


def select_features(df: DataFrame, chosen: Sequence[str] | Callable[[str], bool],
                    keys: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Keep the chosen feature columns, in table order, and return the
    recorded list.  ``chosen`` is a list of names or a predicate on names.
    A name that is not a column is an error; a repeat is kept once."""
    if callable(chosen):
        names = [c for c in df.columns if c not in keys and chosen(c)]
    else:
        check_columns(df, chosen)
        wanted = set(chosen)
        names = [c for c in df.columns if c in wanted and c not in keys]
    return df.select(*[col(k) for k in keys], *[col(n) for n in names]), names


# Prefixes of the three measures kept per kind of goods: held, gained, spent.
GOODS_PREFIXES = ("my", "get", "use")


def goods_columns(goods: Sequence[str], prefixes: Sequence[str] = GOODS_PREFIXES) -> list[str]:
    """``gold`` -> ``mygold, getgold, usegold``: name first, then prefix."""
    return [p + g for g in goods for p in prefixes]


_SLOT_N = re.compile(r"(?<![^_])n(?![^_])")


def slot_columns(templates: Sequence[str], n: int) -> list[str]:
    """Expand slot templates: ``medal_n_level`` -> ``medal_1_level`` ...

    Only an ``n`` standing alone between underscores or name ends is
    replaced, so ``weapon_n`` gives ``weapon_1``.  Slot first, then template.
    """
    return [_SLOT_N.sub(str(k), t) for k in range(1, n + 1) for t in templates]


def unpivot_features(df: DataFrame, keys: Sequence[str], features: Sequence[str],
                     bound: bool = False) -> DataFrame:
    """Long form (keys, feature, value) of the chosen features, as double.
    NULL values are kept; filter them where they are not wanted.  With ``bound``
    the features are already double with NULL for NaN."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), (col(f) if bound else as_double(col(f))).alias("value"))
                                for f in features]))
    return (df.select(*[col(k) for k in keys], pairs.alias("kv"))
            .select(*[col(k) for k in keys], "kv.feature", "kv.value"))


def filter_expressed(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys, feature, value) for every value that is neither NULL nor 0."""
    long = unpivot_features(df, keys, features)
    return long.where(F.col("value").isNotNull() & (F.col("value") != 0))


def threshold_split(value, threshold: float):
    """``'data'`` for a non-NULL value <= threshold, ``'data_outlier'`` above
    it, NULL for NULL."""
    return (F.when(value <= F.lit(float(threshold)), F.lit("data"))
            .when(value > F.lit(float(threshold)), F.lit("data_outlier")))
