"""Feature construction: merged bases, products, ratios and transforms.

All operators here are projections: they add or select columns in a single
``select``, so Spark runs them in one narrow stage with no shuffle, however
many features are built.  Each returns the new table together with a
:class:`FeaturePlan` that records how every new column was made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from featurelab.functions.columns import check_columns, plain_name, unique_in_order
from featurelab.functions.numeric import ROW_REDUCERS
from featurelab.functions.transforms import resolve_transforms
from featurelab.plans.feature_plan import (FeaturePlan, column_spec, merge_spec, product_spec,
                                           ratio_spec, transform_spec)

PartnerMap = Mapping[str, Sequence[str]]


def _out_name(name: str, plain: bool) -> str:
    return plain_name(name) if plain else name


def merge_base(df: DataFrame, name: str, inputs: Sequence[str], bases: Sequence[str] = (),
               reducer: str | Callable[[list[Column]], Column] = "sum",
               remove_inputs: bool = True) -> tuple[DataFrame, list[str], FeaturePlan]:
    """Add ``name`` = a row-wise reduction of ``inputs`` as a new base.

    ``reducer`` is ``sum`` (NULL if any input is NULL), ``nansum`` (NULLs
    skipped, 0 when all are NULL), ``max``, ``min``, ``mean`` or a callable
    from a list of Columns to a Column, kept in the plan under the new base's name.  The inputs stay in the table; with
    ``remove_inputs`` they leave the base list.  Returns the table, the new
    base list and the plan entry.
    """
    check_columns(df, inputs, numeric=True)
    functions = {}
    if callable(reducer):
        rname = f"{getattr(reducer, '__name__', 'reducer')}:{name}"
        functions[rname] = reducer
    else:
        if reducer not in ROW_REDUCERS:
            raise ValueError(f"unknown row reducer {reducer!r}")
        rname = reducer
    plan = FeaturePlan([merge_spec(name, inputs, rname)], functions)
    out = df.select("*", plan.column(name).alias(name)) if name not in df.columns else \
        df.withColumn(name, plan.column(name))
    new_bases = [b for b in bases if not (remove_inputs and b in inputs)]
    if name not in new_bases:
        new_bases.append(name)
    return out, new_bases, plan


def interaction_features(df: DataFrame, bases: Sequence[str], others: Sequence[str] = ("playtime",),
                         plain: bool = False) -> tuple[DataFrame, FeaturePlan]:
    """Add ``base * other`` for every base and every interaction column, a
    column with itself included.  All columns are kept; products are not
    bases."""
    check_columns(df, list(bases) + list(others), numeric=True)
    plan = FeaturePlan(product_spec(b, o) for b in bases for o in others)
    new = [n for n in plan.names if _out_name(n, plain) not in df.columns]
    return df.select("*", *[plan.column(n).alias(_out_name(n, plain)) for n in new]), plan


def partner_pairs(partner_map: PartnerMap) -> list[tuple[str, str]]:
    """(base, partner) pairs in map order, self pairs and repeats removed."""
    pairs = []
    for base, partners in partner_map.items():
        for p in unique_in_order(partners):
            if p != base:
                pairs.append((base, p))
    return pairs


def ratio_features(df: DataFrame, partner_map: PartnerMap, offset: float = 1.0,
                   plain: bool = False) -> tuple[DataFrame, FeaturePlan]:
    """Add ``base / (partner + offset)`` for each partner of each base.

    NULL when either side is NULL or the divisor is 0.  ``offset=0`` gives the
    plain quotient."""
    pairs = partner_pairs(partner_map)
    check_columns(df, unique_in_order([x for p in pairs for x in p]), numeric=True)
    plan = FeaturePlan(ratio_spec(b, p, offset) for b, p in pairs)
    return df.select("*", *[plan.column(n).alias(_out_name(n, plain)) for n in plan.names]), plan


def add_transforms(df: DataFrame, columns: Sequence[str], functions: Iterable | None = None,
                   plain: bool = False) -> tuple[DataFrame, FeaturePlan]:
    """Add each function of each column (column first, then function)."""
    check_columns(df, columns, numeric=True)
    transforms = resolve_transforms(functions)
    plan = FeaturePlan(functions={t.name: t.fn for t in transforms if t.label == t.name})
    plan.extend(transform_spec(t, c) for c in columns for t in transforms)
    return df.select("*", *[plan.column(n).alias(_out_name(n, plain)) for n in plan.names]), plan


def expansion_plan(bases: Sequence[str], partner_map: PartnerMap | None = None,
                   functions: Iterable | None = None, add_to_defaults: bool = False,
                   offset: float = 1.0, base_plan: FeaturePlan | None = None) -> FeaturePlan:
    """The plan of :func:`engineer_features`.

    Per base: the base, its ratios, then each function of each of those
    (column first, then function).  A name produced twice keeps its first
    definition.  ``base_plan`` supplies bases that are themselves derived,
    such as a merged base.
    """
    transforms = resolve_transforms(functions, add_to_defaults)
    plan = FeaturePlan(functions={t.name: t.fn for t in transforms if t.label == t.name})
    if base_plan is not None:
        plan.functions.update(base_plan.functions)
    partner_map = partner_map or {}
    for base in bases:
        base_spec = base_plan[base] if base_plan is not None and base in base_plan else column_spec(base)
        if base_plan is not None:
            plan.extend(s for s in base_plan.lineage(base) if s.name != base)
        members = [base_spec] + [ratio_spec(base, p, offset)
                                 for _, p in partner_pairs({base: partner_map.get(base, [])})]
        expanded = members + [transform_spec(t, m.name) for m in members for t in transforms]
        plan.extend(expanded)
    return plan


def engineer_features(df: DataFrame, bases: Sequence[str], partner_map: PartnerMap | None = None,
                      functions: Iterable | None = None, add_to_defaults: bool = False,
                      keys: Sequence[str] = (), offset: float = 1.0, plain: bool = False,
                      base_plan: FeaturePlan | None = None) -> tuple[DataFrame, FeaturePlan]:
    """Expand each base into itself, its ratios and the transforms of all of
    these, dropping every other column except ``keys``.

    ``p`` partners and ``f`` functions give ``(1+p)(1+f)`` columns per base.
    The default functions are log1p then sqrt; the caller's list replaces
    them, or follows them with ``add_to_defaults``.  An empty list gives
    bases and ratios only.  One projection; no shuffle.
    """
    plan = expansion_plan(bases, partner_map, functions, add_to_defaults, offset, base_plan)
    needed = plan.sources()
    check_columns(df, list(keys) + needed)
    check_columns(df, needed, numeric=True)
    out_names = [n for n in plan.names if plan.base_of(n) in bases]
    return plan.apply(df, keys, out_names, plain=plain), plan.select(out_names)
