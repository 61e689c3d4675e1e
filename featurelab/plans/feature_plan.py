"""Feature plans: the lineage of derived features, saved as JSON, replayed.

Every derived feature is recorded as a :class:`FeatureSpec` — its name, kind,
direct inputs and function — so it can be rebuilt on any table that has the
source columns, with no earlier session.  Names follow the templates of
:mod:`featurelab.functions.columns`; a bare list of names can be turned back
into a plan by :func:`resolve_names`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame

from featurelab.functions.columns import col, plain_name, product_name, ratio_name, transform_name
from featurelab.functions.numeric import ROW_REDUCERS, as_double, product, ratio
from featurelab.functions.transforms import BUILTIN_TRANSFORMS, BuiltinCall, Transform, resolve_transform

KINDS = ("column", "ratio", "product", "transform", "merge", "unknown")


@dataclass(frozen=True)
class FeatureSpec:
    """One feature: ``kind`` is column, ratio, product, transform or merge."""

    name: str
    kind: str
    inputs: tuple[str, ...] = ()
    function: str | None = None
    params: tuple[tuple[str, float], ...] = field(default_factory=tuple)

    def to_dict(self) -> dict:
        d = asdict(self)
        d["inputs"] = list(self.inputs)
        d["params"] = dict(self.params)
        return d

    @staticmethod
    def from_dict(d: Mapping) -> FeatureSpec:
        return FeatureSpec(d["name"], d["kind"], tuple(d.get("inputs", ())), d.get("function"),
                           tuple(sorted((d.get("params") or {}).items())))


def column_spec(name: str) -> FeatureSpec:
    return FeatureSpec(name, "column", (name,))


def ratio_spec(a: str, b: str, offset: float = 1.0) -> FeatureSpec:
    return FeatureSpec(ratio_name(a, b), "ratio", (a, b), "divide", (("offset", float(offset)),))


def product_spec(a: str, b: str) -> FeatureSpec:
    return FeatureSpec(product_name(a, b), "product", (a, b), "multiply")


def transform_spec(t: Transform, x: str) -> FeatureSpec:
    return FeatureSpec(transform_name(t.label, x), "transform", (x,), t.name)


def merge_spec(name: str, inputs: Sequence[str], reducer: str) -> FeatureSpec:
    return FeatureSpec(name, "merge", tuple(inputs), reducer)


class FeaturePlan:
    """An ordered set of feature specs, addressable by name.

    ``functions`` holds caller-supplied transforms and row reducers by name,
    so plans that use them can be rebuilt; built-ins need no registration.  A
    :class:`BuiltinCall` is saved with the plan, other functions must be given
    again when it is loaded.
    """

    def __init__(self, specs: Iterable[FeatureSpec] = (), functions: Mapping[str, Callable] | None = None):
        self._specs: dict[str, FeatureSpec] = {}
        self.functions = dict(functions or {})
        for s in specs:
            self.add(s)

    # -- building ---------------------------------------------------------
    def add(self, spec: FeatureSpec) -> FeaturePlan:
        """Add a spec; a name already present keeps its first definition."""
        if spec.name not in self._specs:
            self._specs[spec.name] = spec
        return self

    def extend(self, specs: Iterable[FeatureSpec]) -> FeaturePlan:
        for s in specs:
            self.add(s)
        return self

    def merged(self, other: FeaturePlan) -> FeaturePlan:
        out = FeaturePlan(self.specs, {**self.functions, **other.functions})
        return out.extend(other.specs)

    # -- access -------------------------------------------------------------
    @property
    def specs(self) -> list[FeatureSpec]:
        return list(self._specs.values())

    @property
    def names(self) -> list[str]:
        return list(self._specs)

    def __contains__(self, name: str) -> bool:
        return name in self._specs

    def __getitem__(self, name: str) -> FeatureSpec:
        return self._specs[name]

    def __len__(self) -> int:
        return len(self._specs)

    def select(self, names: Sequence[str]) -> FeaturePlan:
        """The sub-plan needed for ``names``: the features and their lineage."""
        out = FeaturePlan(functions=self.functions)
        for n in names:
            for s in self.lineage(n):
                out.add(s)
        return out

    def lineage(self, name: str) -> list[FeatureSpec]:
        """The spec of ``name`` preceded by the specs it is built from."""
        if name not in self._specs:
            return [column_spec(name)]
        spec = self._specs[name]
        out: list[FeatureSpec] = []
        if spec.kind != "column":
            for i in spec.inputs:
                out.extend(self.lineage(i))
        out.append(spec)
        return out

    def sources(self, name: str | None = None) -> list[str]:
        """Source columns the plan (or one feature) reads, in first-use order."""
        names = [name] if name else self.names
        out: list[str] = []
        for n in names:
            for s in self.lineage(n):
                if s.kind == "column" and s.name not in out:
                    out.append(s.name)
        return out

    def base_of(self, name: str) -> str:
        """The base a feature belongs to: a column or merge is its own base;
        a ratio, product or transform belongs to the base of its first input."""
        spec = self._specs.get(name)
        if spec is None or spec.kind in ("column", "merge") or not spec.inputs:
            return name
        return self.base_of(spec.inputs[0])

    def family(self, base: str) -> list[str]:
        """``base`` and every feature derived from it, in plan order."""
        return [n for n in self.names if self.base_of(n) == base]

    # -- expressions --------------------------------------------------------
    def column(self, name: str, bound: bool = False, made: Mapping[str, str] | None = None) -> Column:
        """The expression of ``name`` over source columns.

        With ``bound`` the source columns are already double with NULL for
        NaN; otherwise they are bound on the fly.  ``made`` names the columns
        of features that the table holds already.
        """
        if made and name in made:
            return col(made[name])
        spec = self._specs.get(name) or column_spec(name)
        if spec.kind == "column":
            return col(spec.name) if bound else as_double(col(spec.name))
        args = [self.column(i, bound, made) for i in spec.inputs]
        if spec.kind == "ratio":
            return ratio(args[0], args[1], dict(spec.params).get("offset", 1.0))
        if spec.kind == "product":
            return product(args[0], args[1])
        if spec.kind == "transform":
            return self._transform(spec.function)(args[0])
        if spec.kind == "merge":
            reducer = self.functions.get(spec.function) or ROW_REDUCERS.get(spec.function)
            if reducer is None:
                raise ValueError(f"row reducer {spec.function!r} of {name!r} is not registered")
            return as_double(reducer(args))
        raise ValueError(f"feature {name!r} cannot be built (kind {spec.kind!r})")

    def _transform(self, function: str) -> Transform:
        if function in self.functions:
            return resolve_transform((function, self.functions[function]))
        if function in BUILTIN_TRANSFORMS:
            return BUILTIN_TRANSFORMS[function]
        raise ValueError(f"transform {function!r} is not registered")

    def apply(self, df: DataFrame, keys: Sequence[str] = (), names: Sequence[str] | None = None,
              plain: bool = False, bound: bool = False) -> DataFrame:
        """``keys`` plus the chosen features (all by default), in list order.
        ``plain`` names the columns by :func:`plain_name`.

        A ratio or other feature that further ones are made from is a column
        first: the null rules name their argument several times, so expressions
        within each other would grow with every step.  No step shuffles."""
        chosen = self.names if names is None else list(names)
        made: dict[str, str] = {}
        for level in self._inner(chosen):
            new = {n: f"_made_{len(made) + k}" for k, n in enumerate(level)}
            df = df.select("*", *[self.column(n, bound, made).alias(c) for n, c in new.items()])
            made |= new
        exprs = [self.column(n, bound, made).alias(plain_name(n) if plain else n) for n in chosen]
        return df.select(*[col(k) for k in keys], *exprs)

    def _inner(self, names: Sequence[str]) -> list[list[str]]:
        """Derived features that ``names`` are made from, those made from source
        columns alone first."""
        depth: dict[str, int] = {}
        inner: dict[str, int] = {}
        for spec in (s for n in names for s in self.lineage(n)):
            derived = [i for i in spec.inputs if spec.kind != "column" and depth.get(i)]
            depth[spec.name] = 0 if spec.kind == "column" else 1 + max([depth[i] for i in derived], default=0)
            inner |= {i: depth[i] for i in derived}
        return [[n for n, d in inner.items() if d == level] for level in range(1, max(inner.values(), default=0) + 1)]

    # -- persistence --------------------------------------------------------
    def to_json(self) -> str:
        used = {s.function for s in self.specs}
        calls = {name: asdict(f) for name, f in self.functions.items() if name in used and isinstance(f, BuiltinCall)}
        return json.dumps({"features": [s.to_dict() for s in self.specs]} | ({"functions": calls} if calls else {}), ensure_ascii=False)

    @staticmethod
    def from_json(text: str, functions: Mapping[str, Callable] | None = None) -> FeaturePlan:
        data = json.loads(text)
        calls = {name: BuiltinCall(f["function"], tuple(f["arguments"])) for name, f in data.get("functions", {}).items()}
        return FeaturePlan([FeatureSpec.from_dict(d) for d in data["features"]], calls | dict(functions or {}))


# -- resolving bare names ------------------------------------------------------
_TRANSFORM_RE = re.compile(r"^([A-Za-z_][\w.]*)\((.+)\)$")
_PRODUCT_RE = re.compile(r"^\(([^()*/]+)\*([^()*/]+)\)$")
_RATIO_RE = re.compile(r"^([^()*/]+)/([^()*/]+)$")


def resolve_name(name: str, columns: Sequence[str], offset: float = 1.0,
                 labels: Mapping[str, Transform] | None = None) -> list[FeatureSpec] | None:
    """Specs for a bare feature name (the feature last), or ``None``.

    A name is a source column (exact, case counts), ``a/b`` or ``(a*b)`` of
    two columns, or ``label(x)`` of a known transform where ``x`` is itself a
    valid name.  A column whose name looks like a formula is a column.
    """
    cols = set(columns)
    table = labels if labels is not None else {t.label: t for t in BUILTIN_TRANSFORMS.values()}
    if name in cols:
        return [column_spec(name)]
    m = _PRODUCT_RE.match(name)
    if m and m.group(1) in cols and m.group(2) in cols:
        return [column_spec(m.group(1)), column_spec(m.group(2)), product_spec(m.group(1), m.group(2))]
    m = _RATIO_RE.match(name)
    if m and m.group(1) in cols and m.group(2) in cols:
        return [column_spec(m.group(1)), column_spec(m.group(2)), ratio_spec(m.group(1), m.group(2), offset)]
    m = _TRANSFORM_RE.match(name)
    if m and m.group(1) in table:
        inner = resolve_name(m.group(2), columns, offset, table)
        if inner is not None:
            return inner + [transform_spec(table[m.group(1)], m.group(2))]
    return None


def resolve_names(names: Sequence[str], columns: Sequence[str], offset: float = 1.0,
                  labels: Mapping[str, Transform] | None = None) -> FeaturePlan:
    """A plan for a bare name list; an unresolvable name raises naming it."""
    plan = FeaturePlan()
    for n in names:
        specs = resolve_name(n, columns, offset, labels)
        if specs is None:
            raise ValueError(f"feature name {n!r} matches no column or template")
        plan.extend(specs)
    return plan
