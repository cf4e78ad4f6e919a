"""Jobs that look for shared control of wallets and weigh the report's figures; each takes ``(spark, folder)``."""

from pyspark.sql import DataFrame, SparkSession

from ..operators import distribution, history, matching, patterns, screening
from ..sources.tables import Inputs
from .workspace import stored


def _items(t: Inputs) -> DataFrame:
    return history.clean_items(t.history_items)


def _shortlist(t: Inputs, items: DataFrame) -> DataFrame:
    return screening.shortlist(screening.wallet_profile(items, t.blacklist, t.snapshot, t.balances, t.wallet_labels))


def funding_bursts(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return patterns.funding_bursts(t.wallet_funding, t.blacklist)


def lockstep_wallets(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.lockstep_wallets(_items(Inputs(spark, folder)))


def blacklist_completion(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    items = stored(_items(t), "blacklist_completion")
    return matching.blacklist_completion(t.blacklist, matching.known_wallets(items, t.snapshot), _shortlist(t, items))


def action_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.action_combinations(_items(Inputs(spark, folder)))


def partial_scripts(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.partial_scripts(_items(Inputs(spark, folder)))


def similar_labels(spark: SparkSession, folder: str) -> DataFrame:
    return matching.similar_labels(Inputs(spark, folder).wallet_labels)


def share_certainty(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    items = stored(_items(t), "share_certainty")
    short = stored(_shortlist(t, items).select("wallet", "balance"), "share_certainty")
    return distribution.share_certainty(distribution.measured_shares(items, t.software_registry, short))


def balance_concentration(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return distribution.balance_concentration(_shortlist(t, _items(t)))
