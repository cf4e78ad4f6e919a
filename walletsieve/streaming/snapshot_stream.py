"""Running transaction counts per snapshot sender while the snapshot export arrives.

A streaming aggregation in update mode keeps the count per valid sender in the
state store; each micro-batch's changed counts are appended, tagged with the
batch id, to a table whose log skips replayed batches.  The current count of a
wallet is its row from the latest batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import addresses
from ..operators.upserts import ItemTable
from ..sources.tables import file_stream


def snapshot_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, folder, "snapshot", files_per_batch)


def run_snapshot_counts(spark: SparkSession, folder: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Count snapshot rows per sender over every file available in ``folder``; return the counts."""
    table = ItemTable(spark, f"{path}/counts")

    def emit(updated: DataFrame, batch_id: int) -> None:
        batch = f"{batch_id:012d}"
        table.append(updated.withColumn("batch", F.lit(batch)), batch)

    counts = (
        snapshot_stream(spark, folder, files_per_batch)
        .select(addresses.clean("sender_wallet").alias("wallet"))
        .where(F.col("wallet").isNotNull())
        .groupBy("wallet")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(emit)
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = table.read()
    if rows is None:
        return spark.createDataFrame([], "wallet string, transactions long")
    return rows.groupBy("wallet").agg(F.max_by("transactions", "batch").alias("transactions"))
