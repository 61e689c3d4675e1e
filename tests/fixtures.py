"""Small tables built by the tests."""

from pyspark.sql import SparkSession

EDGE_SCHEMA = "row_id long, pid long, gold double, playtime double, kills double"

# Eight lines with zeros, NULLs, a negative, an outlier and repeated keys.
EDGE_ROWS = [
    (1, 1, 10.0, 4.0, 1.0),
    (2, 1, 0.0, 0.0, 0.0),
    (3, 1, 30.0, 9.0, 4.0),
    (4, 2, None, 2.0, 2.0),
    (5, 2, 20.0, 3.0, None),
    (6, 3, 1000.0, 1.0, 5.0),
    (7, 3, -1.0, -1.0, 0.0),
    (8, 4, None, 5.0, 0.0),
]


def edge(spark: SparkSession):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def by_id(df, key="row_id"):
    return {r[key]: r for r in df.collect()}
