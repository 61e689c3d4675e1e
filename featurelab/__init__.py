"""featurelab: feature engineering and anomaly screening on Spark DataFrames.

The library turns a wide activity table (one row per logged line, or per
entity and day) into engineered features and screening reports:

* ``sources``    typed reads of the activity tables, line de-duplication,
                 whitelists, repeatable samples and the batch ingest job.
* ``functions``  column-level rules shared by every operator: quoting,
                 feature names, null rules for non-finite values, the
                 transform registry, seeded draws and small statistics.
* ``operators``  DataFrame -> DataFrame operators: merges, products,
                 ratios and transforms, correlation and partner discovery,
                 entity roll-ups, scalers, distribution tables, threshold
                 screens and table profiles.
* ``plans``      feature plans: the lineage of every derived feature, saved
                 as JSON and replayed on new data.
* ``streaming``  Structured Streaming versions of ingest, daily roll-up,
                 screening, whitelist filtering and replay.
* ``jobs``       end-to-end jobs that read a folder of tables and return a
                 result DataFrame.
* ``frame``      ``FeatureFrame``, an immutable handle that chains the steps
                 above on one working table.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs", "frame"]
