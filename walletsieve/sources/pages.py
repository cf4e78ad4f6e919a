"""History pages as returned by the history service.

A page is one JSON object per request: the request id, the address and chain it
asked for, and for a successful request a ``history_list`` of items.  Pages are
read with a declared schema and flattened to one row per item, tagged with the
page's request, source and chain.  A page without a list gives no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("tx_hash", T.StringType()),
        T.StructField("time_at", T.DoubleType()),
        T.StructField("cate_id", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("tx", T.StringType()),
        T.StructField("usd_value", T.DoubleType()),
    ]
)
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("chain_id", T.StringType()),
        T.StructField("history_list", T.ArrayType(ITEM_SCHEMA)),
    ]
)
FLAT_COLUMNS = ["tx_hash", "source", "chain_id", "time_at", "cate_id", "project_id", "tx", "usd_value", "request_id"]


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages stored as JSON lines under ``path``."""
    return spark.read.schema(PAGE_SCHEMA).option("mode", "PERMISSIVE").json(path)


def flatten(pages: DataFrame) -> DataFrame:
    """One row per item of every page's ``history_list``; missing or empty lists give none."""
    return pages.select("request_id", "source", "chain_id", F.inline("history_list")).select(*FLAT_COLUMNS)
