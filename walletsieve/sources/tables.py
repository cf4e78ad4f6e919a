"""Declared schemas of the input tables and a reader for a folder of them.

Every input is read with its schema declared, never inferred, so a value such
as ``NA`` stays text and a column that is absent from a file reads as null.
A folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    # One row per history item as downloaded from the referral address's history.
    "history_items": _schema(
        ("tx_hash", S), ("source", S), ("chain_id", S), ("time_at", D), ("cate_id", S),
        ("project_id", S), ("tx", S), ("usd_value", D), ("request_id", L), ("fetched_at", TS),
    ),
    # One row per page request of the history download.
    "fetch_log": _schema(
        ("request_id", L), ("run_no", I), ("source", S), ("chain_id", S), ("page_no", I),
        ("start_time", L), ("status", I), ("n_items", I), ("requested_at", TS),
    ),
    "software_registry": _schema(
        ("software_id", L), ("software", S), ("repo_url", S), ("source", S), ("dedicated", B),
    ),
    "blacklist": _schema(("wallet", S), ("list_name", S)),
    "snapshot": _schema(
        ("snap_tx", S), ("sender_wallet", S), ("source_chain", S), ("destination_chain", S),
        ("project", S), ("sent_at", TS), ("amount_usd", D),
    ),
    "balances": _schema(("wallet", S), ("balance_usd", T.DecimalType(18, 2)), ("scraped_at", TS)),
    "wallet_labels": _schema(("wallet", S), ("label", S), ("scraped_at", TS)),
    "action_rules": _schema(("rule_no", L), ("action", S), ("min_interactions", D)),
    "action_review": _schema(("action", S), ("verdict", S), ("note", S)),
    "action_types": _schema(("action", S), ("action_type", S), ("review_round", I)),
    "wallet_funding": _schema(
        ("wallet", S), ("funder", S), ("funder_kind", S), ("funded_at", TS), ("amount_usd", D), ("first_use_s", L), ("median_gap_s", D),
    ),
    "code_files": _schema(("repo_url", S), ("path", S), ("content", S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Bytes of files that a stream takes up at once.  Every batch looks into what is already
# loaded, so many small files must not become as many batches.
BATCH_BYTES = 512 * 1024 * 1024


def file_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder``, ``BATCH_BYTES`` or ``files_per_batch`` files at a time."""
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS[name]).option(*size).parquet(f"{folder.rstrip('/')}/{name}*.parquet")


class Inputs:
    """Lazy access to the tables of one input folder: ``Inputs(spark, folder).snapshot``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
