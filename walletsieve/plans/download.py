"""The download job: every registered address on every chain, to be continued where it stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..sources import paging


def history_fetch(spark: SparkSession, registry: DataFrame, get_page: paging.GetPage, folder: str, chains: list[str] = paging.CHAINS, **settings) -> DataFrame:
    """Fetch what ``folder`` does not hold yet, add it there, and return all pages.

    Called again with the same folder, the job asks only for streams that are new
    to it or unfinished.  ``settings`` are those of :func:`paging.fetch_pages`.
    """
    path = f"{folder.rstrip('/')}/pages"
    todo = paging.streams(registry, chains)
    try:
        held = spark.read.parquet(path)
    except AnalysisException:  # the first run
        held = None
    if held is not None:
        new = todo.join(held.select("source", "chain_id").distinct(), ["source", "chain_id"], "left_anti")
        todo = new.unionByName(paging.unfinished(held))
    paging.fetch_pages(todo, get_page, **settings).write.mode("append").parquet(path)
    return spark.read.parquet(path)
