"""Loading history items continuously, with running per-wallet and per-day counts.

Each micro-batch is handled in ``foreachBatch``.  The batch is decoded and
de-duplicated like a full load (the copy fetched first wins), and a batch item
is inserted when the table holds no copy of it or only a copy fetched later;
the table's item is always its earliest-fetched copy, so the final table equals
a batch load however rows are split into batches or ordered across them.

The running counts are signed deltas derived from exactly those insertions: a
new item adds one to its (wallet, action) and (source, day, wallet); an item
replaced by an earlier copy first takes one away from the values it had.
Interactions, action sets, items per day and distinct wallets per day are sums
of the deltas, so nothing is counted twice and a replaced copy leaves no trace.
With every batch, the new counts of the wallets it touched are written as
updates for consumers that follow the counts as they change.

Every table is a set of batch folders named in a log, and a batch id already in
a table's log is skipped, so a restart that replays a batch adds nothing twice.
The streaming checkpoint records which input files have been read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators.upserts import ItemTable
from ..sources.tables import file_stream

ORDER = ["fetched_at", "request_id"]


def history_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the ``history_items`` files of ``folder`` in file order."""
    return file_stream(spark, folder, "history_items", files_per_batch)


def _earliest(rows: DataFrame) -> DataFrame:
    """Per item key, the copy with the smallest (fetched_at, request_id)."""
    values = [c for c in rows.columns if c not in history.ITEM_KEY]
    first = F.min_by(F.struct(*values), F.struct(*ORDER))
    return rows.groupBy(*history.ITEM_KEY).agg(first.alias("r")).select(*history.ITEM_KEY, "r.*")


class HistoryLoader:
    """State and sinks of the history stream under ``path``."""

    def __init__(self, spark: SparkSession, path: str, wallet_counts: bool = False, daily: bool = False):
        self.spark = spark
        self.items = ItemTable(spark, f"{path}/history")
        self.unreadable = ItemTable(spark, f"{path}/unreadable_tx")
        self.deltas = ItemTable(spark, f"{path}/deltas") if (wallet_counts or daily) else None
        self.updates = ItemTable(spark, f"{path}/wallet_updates") if wallet_counts else None

    def process(self, raw: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:012d}"
        self.unreadable.append(history.unreadable_items(raw), batch)
        if batch not in self.items.batches():
            cand = history.clean_items(raw, with_fetch_order=True).persist()
            current = self.items.read()
            if current is None:
                winners, replaced = cand, None
            else:
                held = _earliest(current.join(cand.select(*history.ITEM_KEY), history.ITEM_KEY, "left_semi"))
                h = held.select(*history.ITEM_KEY, F.struct(*ORDER).alias("held_order"))
                winners = cand.join(h, history.ITEM_KEY, "left").where(
                    F.col("held_order").isNull() | (F.struct(*ORDER) < F.col("held_order"))
                ).drop("held_order")
                replaced = held.join(winners.select(*history.ITEM_KEY), history.ITEM_KEY, "left_semi")
            if self.deltas is not None:
                day = history.utc_day("time_at")
                plus = winners.select("source", day.alias("day"), "wallet", "action", F.lit(1).alias("n"))
                if replaced is not None:
                    minus = replaced.select("source", day.alias("day"), "wallet", "action", F.lit(-1).alias("n"))
                    plus = plus.unionByName(minus)
                delta = plus.groupBy("source", "day", "wallet", "action").agg(F.sum("n").cast("long").alias("n"))
                delta = delta.persist()
                self.deltas.append(delta, batch)
                if self.updates is not None:
                    touched = delta.where("wallet is not null").select("wallet").distinct()
                    self.updates.append(self._updated(touched).withColumn("batch", F.lit(batch_id).cast("long")), batch)
                delta.unpersist()
            self.items.append(winners, batch)
            cand.unpersist()

    def _updated(self, touched: DataFrame) -> DataFrame:
        """Present counts of the ``touched`` wallets; zero and no actions where a wallet lost its last item."""
        counts = self.wallet_counts(self.deltas.read().join(touched, "wallet", "left_semi"))
        return touched.join(counts, "wallet", "left").select(
            "wallet",
            F.coalesce("interactions", F.lit(0)).cast("long").alias("interactions"),
            F.coalesce("actions", F.array().cast("array<string>")).alias("actions"),
        )

    def wallet_updates(self) -> DataFrame:
        """``wallet, interactions, actions, batch``: the counts of each touched wallet after each batch."""
        return self.updates.read()

    # final views
    def history_table(self) -> DataFrame:
        return _earliest(self.items.read()).select(*history.HISTORY_COLUMNS)

    @staticmethod
    def _delta_sum(deltas: DataFrame, keys) -> DataFrame:
        return deltas.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0)

    def wallet_counts(self, deltas: DataFrame | None = None) -> DataFrame:
        deltas = self.deltas.read() if deltas is None else deltas
        per_action = self._delta_sum(deltas, ["wallet", "action"]).where(F.col("wallet").isNotNull())
        return per_action.groupBy("wallet").agg(
            F.sum("n").cast("long").alias("interactions"), F.array_sort(F.collect_list("action")).alias("actions")
        )

    def daily_activity(self) -> DataFrame:
        per_wallet = self._delta_sum(self.deltas.read(), ["source", "day", "wallet"])
        return per_wallet.groupBy("source", "day").agg(
            F.sum("n").cast("long").alias("items"), F.count("wallet").alias("wallets")
        )


def run_history_stream(
    spark: SparkSession, folder: str, path: str, wallet_counts: bool = False, daily: bool = False, files_per_batch: int | None = None
) -> HistoryLoader:
    """Process every history file available in ``folder`` and stop; state and checkpoint live in ``path``."""
    loader = HistoryLoader(spark, path, wallet_counts, daily)
    query = (
        history_stream(spark, folder, files_per_batch)
        .writeStream.foreachBatch(loader.process)
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return loader
