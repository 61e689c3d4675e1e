"""Declared schemas of the activity tables and typed readers.

Tables are read with their declared schema, so a file with a drifted type
fails at the scan rather than deep inside a job.  Readers take the folder
that holds ``<name>.parquet`` for each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAY_LOGS_SCHEMA = _schema(
    ("logid", _L), ("logdetailid", _L), ("pid", _L), ("server_id", _S), ("log_type", _S),
    ("event_time", _TS), ("ingest_time", _TS), ("itemid", _L), ("playtime", _D),
    ("kills", _L), ("deaths", _L), ("getexp", _D), ("mygold", _D), ("getgold", _D),
    ("usegold", _D), ("mygem", _D), ("getgem", _D), ("usegem", _D),
    ("fire_essence", _D), ("water_essence", _D), ("earth_essence", _D), ("sky_essence", _D),
    ("client_info", _S),
)

PLAYER_SNAPSHOTS_SCHEMA = _schema(
    ("pid", _L), ("snapshot_date", _DATE), ("dumped_at", _TS), ("char_level", _I),
    *[(f"medal_{k}_level", _D) for k in range(1, 7)],
    *[(f"weapon_{k}", _D) for k in range(1, 5)],
)

PLAYERS_SCHEMA = _schema(
    ("pid", _L), ("nickname", _S), ("country", _S), ("platform", _S),
    ("created_at", _TS), ("status", _S),
)

WHITELIST_SCHEMA = _schema(("pid", _L), ("reason", _S), ("added_at", _TS))

ITEM_CATALOG_SCHEMA = _schema(
    ("itemid", _L), ("item_name", _S), ("goods", _S), ("category", _S), ("price", _D))

DOMAIN_PAIRS_SCHEMA = _schema(("base", _S), ("partner", _S), ("note", _S))

FEATURE_PICKS_SCHEMA = _schema(("plan_id", _S), ("position", _I), ("feature_name", _S))

SCHEMAS = {
    "play_logs": PLAY_LOGS_SCHEMA,
    "player_snapshots": PLAYER_SNAPSHOTS_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "whitelist": WHITELIST_SCHEMA,
    "item_catalog": ITEM_CATALOG_SCHEMA,
    "domain_pairs": DOMAIN_PAIRS_SCHEMA,
    "feature_picks": FEATURE_PICKS_SCHEMA,
}

# Key and id columns of a log line; they are never features.
LINE_KEY = ("logid", "logdetailid")
ID_COLUMNS = ("logid", "logdetailid", "itemid", "pid")

# The numeric measures of a log line, in table order.
LINE_MEASURES = ("playtime", "kills", "deaths", "getexp", "mygold", "getgold", "usegold",
                 "mygem", "getgem", "usegem", "fire_essence", "water_essence",
                 "earth_essence", "sky_essence")

ESSENCES = ("fire_essence", "water_essence", "earth_essence", "sky_essence")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; the declared schema is used when there is one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
