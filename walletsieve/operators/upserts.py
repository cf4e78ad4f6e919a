"""Tables kept current by merging later batches into them.

A table lives in a folder of immutable versions.  An upsert writes a new version
next to the current one and then appends one row to the folder's version log;
readers take the newest logged version.  A stopped upsert leaves an unlogged
version folder behind that no reader sees, and rerunning it is safe.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import addresses


def log_row(spark: SparkSession, log: str, **values) -> None:
    """Append one row to the JSON dataset ``log``; planned as constants, so it starts no Python worker."""
    row = spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(name) for name, value in values.items()])
    row.write.mode("append").json(log)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = f"{self.path}/_versions"

    def current(self):
        """``(version, folder)`` of the newest committed version, or ``(0, None)``."""
        try:
            rows = self.spark.read.schema("version long, folder string").json(self.log).orderBy(F.desc("version")).limit(1).collect()
        except AnalysisException:
            return 0, None
        return (rows[0].version, rows[0].folder) if rows else (0, None)

    def read(self):
        _, folder = self.current()
        return None if folder is None else self.spark.read.parquet(folder)

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and log it."""
        version, _ = self.current()
        folder = f"{self.path}/v{version + 1:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        log_row(self.spark, self.log, version=version + 1, folder=folder)
        return folder


BALANCE_COLUMNS = ["wallet", "balance_usd", "scraped_at", "scrapes"]


def _scrape_rank(b="balance_usd"):
    """Order of scrapes of one wallet: newer first, then a known balance, then a larger one."""
    return F.struct("scraped_at", F.col(b).isNotNull(), F.col(b))


def latest_per_wallet(rows: DataFrame) -> DataFrame:
    """Best scrape per wallet of rows ``wallet, balance_usd, scraped_at``."""
    return rows.groupBy("wallet").agg(
        F.max_by("balance_usd", _scrape_rank()).alias("balance_usd"), F.max("scraped_at").alias("scraped_at")
    )


def upsert_balances(spark: SparkSession, batch: DataFrame, path: str) -> str:
    """Merge one batch of raw scrapes into the balance table at ``path``; return the committed folder.

    A newer scrape replaces an older one; at equal times the larger balance wins
    and a failed (null) scrape ranks lowest, so a failed newest scrape stays null.
    ``scrapes`` counts distinct scrape times, kept in an append-only log of
    ``(wallet, scraped_at)`` that ignores scrapes it already holds, so merging
    a batch twice changes nothing.
    """
    rows = batch.select(addresses.normalize("wallet").alias("wallet"), "balance_usd", "scraped_at")
    log_path = f"{path}/scrapes"
    try:
        seen = spark.read.parquet(log_path)
    except AnalysisException:
        seen = spark.createDataFrame([], "wallet string, scraped_at timestamp")
    fresh = rows.select("wallet", "scraped_at").distinct().join(seen, ["wallet", "scraped_at"], "left_anti")
    fresh.write.mode("append").parquet(log_path)

    table = VersionedTable(spark, f"{path}/latest")
    current = table.read()
    candidates = latest_per_wallet(rows)
    if current is not None:
        candidates = latest_per_wallet(current.select("wallet", "balance_usd", "scraped_at").unionByName(candidates))
    counts = spark.read.parquet(log_path).groupBy("wallet").agg(F.count(F.lit(1)).alias("scrapes"))
    merged = candidates.join(counts, "wallet", "left").select(
        "wallet", "balance_usd", "scraped_at", F.coalesce("scrapes", F.lit(0)).cast("long").alias("scrapes")
    )
    return table.commit(merged)


class ItemTable:
    """The clean history as a set of immutable batch folders named in a log.

    A merge writes the batch's new items to a fresh folder and then appends the
    folder to the log; readers see only logged folders.  A stopped merge leaves
    an unlogged folder that nothing reads, and rerunning the batch finds every
    item already logged and adds nothing twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = f"{self.path}/_log"

    def _entries(self):
        try:
            return self.spark.read.schema("batch string, folder string").json(self.log).collect()
        except AnalysisException:
            return []

    def folders(self):
        return sorted({r.folder for r in self._entries()})

    def batches(self):
        return {r.batch for r in self._entries()}

    def append(self, rows: DataFrame, batch: str) -> None:
        """Add ``rows`` as batch ``batch`` unless that batch is already logged."""
        if batch in self.batches():
            return
        folder = f"{self.path}/batch-{batch}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(folder)
        log_row(self.spark, self.log, batch=batch, folder=folder)

    def read(self):
        folders = self.folders()
        return self.spark.read.parquet(*folders) if folders else None

    def merge(self, items: DataFrame, batch: str, key) -> str:
        """Insert the rows of ``items`` whose ``key`` is not in the table yet."""
        if batch in self.batches():
            return None
        current = self.read()
        new = items if current is None else items.join(current.select(*key), list(key), "left_anti")
        folder = f"{self.path}/batch-{batch}-{uuid.uuid4().hex[:8]}"
        new.write.mode("errorifexists").parquet(folder)
        log_row(self.spark, self.log, batch=batch, folder=folder)
        return folder
