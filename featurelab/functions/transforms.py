"""Scalar transforms applied to bases and ratios.

A transform has a *label*, used in the feature name (``np.log1p`` gives
``np.log1p(gold)``), and a column function.  Built-ins are looked up by name;
callers may add their own as :class:`Transform` objects or ``(name, fn)``
pairs, where ``fn`` maps a Column to a Column (or is a scalar pandas UDF).
Every result goes through :func:`finite_or_null`, so out-of-domain inputs
give NULL rather than NaN or infinity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.functions.numeric import finite_or_null


@dataclass(frozen=True)
class Transform:
    """A named scalar function of one column."""

    name: str                      # registry key, e.g. "log1p"
    label: str                     # name prefix in feature names, e.g. "np.log1p"
    fn: Callable[[Column], Column]

    def __call__(self, c: Column) -> Column:
        return finite_or_null(self.fn(c.cast("double")))


def _domain(cond: Callable[[Column], Column], fn: Callable[[Column], Column]):
    return lambda c: F.when(cond(c), fn(c))


@dataclass(frozen=True)
class BuiltinCall:
    """A call of one of Spark's functions on the column, with fixed further
    arguments: ``BuiltinCall("power", (2.0,))`` squares.  Unlike a Python function
    it can be saved with a plan."""

    function: str
    arguments: tuple[float | str, ...] = ()

    def __call__(self, c: Column) -> Column:
        return F.call_function(self.function, c, *map(F.lit, self.arguments))


# Built-in transforms, keyed by name.  Labels carry the "np." prefix of the
# numeric library the names come from; log1p and sqrt are the defaults.
BUILTIN_TRANSFORMS: dict[str, Transform] = {
    t.name: t for t in [
        Transform("log1p", "np.log1p", _domain(lambda c: c > -1, F.log1p)),
        Transform("sqrt", "np.sqrt", _domain(lambda c: c >= 0, F.sqrt)),
        Transform("log", "np.log", _domain(lambda c: c > 0, F.log)),
        Transform("log2", "np.log2", _domain(lambda c: c > 0, F.log2)),
        Transform("log10", "np.log10", _domain(lambda c: c > 0, F.log10)),
        Transform("exp", "np.exp", F.exp),
        Transform("expm1", "np.expm1", F.expm1),
        Transform("abs", "np.abs", F.abs),
        Transform("cbrt", "np.cbrt", F.cbrt),
        Transform("tanh", "np.tanh", F.tanh),
        Transform("sign", "np.sign", F.signum),
        Transform("pow", "np.square", lambda c: F.pow(c, F.lit(2.0))),
    ]
}

DEFAULT_TRANSFORMS = ("log1p", "sqrt")


def resolve_transform(spec) -> Transform:
    """A :class:`Transform` from a registry name (``"log1p"`` or
    ``"np.log1p"``), a ``(name, fn)`` pair or a Transform."""
    if isinstance(spec, Transform):
        return spec
    if isinstance(spec, str):
        key = spec[3:] if spec.startswith("np.") else spec
        if key not in BUILTIN_TRANSFORMS:
            raise ValueError(f"unknown transform {spec!r}")
        return BUILTIN_TRANSFORMS[key]
    if isinstance(spec, tuple) and len(spec) == 2 and callable(spec[1]):
        name, fn = spec
        return Transform(name, name, fn)
    raise TypeError(f"cannot use {spec!r} as a transform")


def resolve_transforms(functions: Iterable | None = None, add_to_defaults: bool = False) -> list[Transform]:
    """The transform list: the caller's functions replace the defaults, or
    follow them when ``add_to_defaults``.  ``None`` gives the defaults and an
    empty list gives no transforms."""
    if functions is None:
        chosen = list(DEFAULT_TRANSFORMS)
    elif add_to_defaults:
        chosen = list(DEFAULT_TRANSFORMS) + list(functions)
    else:
        chosen = list(functions)
    out: list[Transform] = []
    seen: set[str] = set()
    for spec in chosen:
        t = resolve_transform(spec)
        if t.label not in seen:
            seen.add(t.label)
            out.append(t)
    return out


def transform_by_label(label: str) -> Transform | None:
    """The built-in transform whose name label is ``label`` (``np.log1p``)."""
    for t in BUILTIN_TRANSFORMS.values():
        if t.label == label:
            return t
    return None
