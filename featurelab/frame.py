"""A chainable, immutable handle on a working table.

``FeatureFrame`` carries the table, its key columns, the current base list
and the feature plan, and returns a new frame from every step, so a whole
exploration reads as one chain::

    ff = (FeatureFrame.bind(lines, ["logid", "logdetailid", "pid"], ["getgold", "usegold", "kills"])
          .merge_base("gold_total", ["getgold", "usegold"], reducer="nansum")
          .discover_partners(threshold=0.5)
          .engineer())
    players = ff.rollup("pid")
    screen = players.scale().screen("sum_getgold", 3.0)
    ff.replay(other_lines, ["getgold/kills", "np.log1p(getgold/kills)"])

Every step is one of the library's operators, so each stays a lazy Spark
plan; only partner discovery and scaler fits run a job, and they collect
results bounded by the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from featurelab.functions.columns import numeric_columns
from featurelab.operators import anomaly, correlation, expansion, rollup, scaling, selection
from featurelab.plans.feature_plan import FeaturePlan, resolve_names
from featurelab.sources.lines import bind_table

_FITS = {"robust": scaling.fit_robust, "standard": scaling.fit_standard, "minmax": scaling.fit_minmax,
         "maxabs": scaling.fit_maxabs}


@dataclass(frozen=True)
class FeatureFrame:
    df: DataFrame
    keys: tuple[str, ...]
    bases: tuple[str, ...]
    plan: FeaturePlan = field(default_factory=FeaturePlan)
    partner_map: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @staticmethod
    def bind(df: DataFrame, keys: Sequence[str], bases: Sequence[str],
             features: Sequence[str] | None = None) -> FeatureFrame:
        """Keys plus numeric features as double (NaN and infinities NULL);
        ``features`` defaults to every numeric non-key column."""
        feats = list(features) if features is not None else numeric_columns(df, exclude=keys)
        for b in bases:
            if b not in feats:
                feats.append(b)
        return FeatureFrame(bind_table(df, keys, feats), tuple(keys), tuple(bases))

    @property
    def features(self) -> list[str]:
        return [c for c in self.df.columns if c not in self.keys]

    def merge_base(self, name: str, inputs: Sequence[str], reducer="sum", remove_inputs: bool = True
                   ) -> FeatureFrame:
        df, bases, plan = expansion.merge_base(self.df, name, inputs, self.bases, reducer, remove_inputs)
        return replace(self, df=df, bases=tuple(bases), plan=self.plan.merged(plan))

    def interaction(self, others: Sequence[str] = ("playtime",)) -> FeatureFrame:
        df, plan = expansion.interaction_features(self.df, self.bases, others)
        return replace(self, df=df, plan=self.plan.merged(plan))

    def discover_partners(self, threshold: float = 0.5, exclude: Sequence[str] = ("logid", "logdetailid", "itemid"),
                          defaults: Sequence[str] | None = None, picks: Sequence[int] | None = None
                          ) -> FeatureFrame:
        """Automatic partners (r > threshold), or, with ``picks``, the defaults
        followed by the picked positions of each base's ranked candidates."""
        cands = [c for c in self.features if c not in exclude]
        base_corr = correlation.base_correlations(self.df, self.bases, cands)
        if picks is None:
            pmap = correlation.partner_map(correlation.partners_auto(base_corr, threshold), self.bases)
        else:
            pmap = correlation.partners_pick(correlation.ranked_candidates(base_corr), self.bases,
                                             list(defaults or []), list(picks), threshold)
        return replace(self, partner_map=pmap)

    def add_partners(self, pairs: Iterable[tuple[str, str]]) -> FeatureFrame:
        """Merge domain-knowledge (base, partner) pairs into the partner map."""
        rows = correlation.partners_union(self.partner_map, list(pairs), self.features)
        pmap: dict[str, list[str]] = {}
        for base, partner, _, _ in rows:
            pmap.setdefault(base, []).append(partner)
        return replace(self, partner_map=pmap)

    def engineer(self, functions=None, add_to_defaults: bool = False, offset: float = 1.0) -> FeatureFrame:
        """Expand the bases with their partners and transforms; other
        columns are dropped, keys are kept."""
        df, plan = expansion.engineer_features(self.df, self.bases, self.partner_map, functions, add_to_defaults,
                                               self.keys, offset, base_plan=self.plan)
        return replace(self, df=df, plan=self.plan.merged(plan))

    def select(self, chosen) -> FeatureFrame:
        df, names = selection.select_features(self.df, chosen, self.keys)
        return replace(self, df=df, plan=self.plan.select(names))

    def family(self, base: str) -> FeatureFrame:
        return self.select(self.plan.family(base))

    def rollup(self, key: str, aggregates=rollup.DEFAULT_AGGREGATES) -> FeatureFrame:
        """One row per entity with the aggregates of every base."""
        df = rollup.entity_rollup(self.df, key, self.bases, aggregates)
        return FeatureFrame(df, (key,), tuple(c for c in df.columns if c != key))

    def scale(self, kind: str = "robust", columns: Sequence[str] | None = None) -> FeatureFrame:
        cols = list(columns or self.features)
        fitted = _FITS[kind](self.df, cols)
        return replace(self, df=fitted.transform(self.df, cols, keep_other=True))

    def screen(self, feature: str, threshold: float, level: int | None = None) -> DataFrame:
        """Entities with rows at or above ``threshold``, ranked."""
        return anomaly.search_anomaly(self.df, feature, threshold, list(self.keys), level)

    def replay(self, other: DataFrame, names: Sequence[str] | None = None, plain: bool = False) -> DataFrame:
        """Recompute features on another table (normally the full one), in
        list order; names not in the plan are resolved from their templates."""
        chosen = list(names) if names is not None else [n for n in self.plan.names if n not in self.keys]
        plan = self.plan.merged(resolve_names([n for n in chosen if n not in self.plan], other.columns))
        return plan.apply(other, list(self.keys), chosen, plain=plain)
