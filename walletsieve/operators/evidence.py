"""What supports a shortlist: a test against known lists, each wallet's events in order, and the operators behind it."""

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions import addresses
from ..plans.workspace import stored
from .graph import component_labels
from .history import wallet_items
from .screening import ADDRESS_RE, SCREENING_CTES, blacklisted_wallets, has_allowed_action, snapshot_counts

EVENT_COLUMNS = ["wallet", "step", "kind", "event_at", "chain_id", "tx_hash", "party", "detail", "usd"]
# Seconds of a wallet's history that are put in order together.
ORDERED_SPAN = 3600


def blacklist_backtest(per_wallet: DataFrame, blacklist: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per blacklist, and for all together (null ``list_name``), how many of its active wallets the screening flags.

    ``per_wallet`` holds ``wallet, actions``.  Active wallets sent a transaction in
    the snapshot; those with an allowed action are flagged, listed or not.
    ``lift`` compares the flagged share of a list with that of all active wallets.
    """
    flagged = per_wallet.where(has_allowed_action()).select("wallet", F.lit(True).alias("flagged"))
    active = snapshot_counts(snapshot).join(flagged, "wallet", "left").select("wallet", F.coalesce("flagged", F.lit(False)).alias("flagged"))
    active = stored(active, "blacklist_backtest")
    # a list without a valid wallet keeps a row with none
    entries = stored(
        blacklist.select("list_name", addresses.clean("wallet").alias("wallet")).distinct().join(active, "wallet", "left"), "blacklist_backtest"
    )
    counts = [F.count("wallet").alias("listed"), F.count("flagged").alias("active"), F.count_if("flagged").alias("found")]
    lists = entries.groupBy("list_name").agg(*counts)
    together = entries.select("wallet", "flagged").distinct().agg(*counts).select(F.lit(None).cast("string").alias("list_name"), "*")
    base = active.agg(F.try_divide(F.count_if("flagged"), F.count("wallet"))).scalar()
    rates = lists.union(together).withColumns({"recall": F.try_divide("found", "active"), "base_rate": base})
    return rates.withColumn("lift", F.try_divide("recall", "base_rate"))


def evidence_timeline(short: DataFrame, items: DataFrame, snapshot: DataFrame, funding: DataFrame) -> DataFrame:
    """Every first funding, referral item and protocol transaction of the wallets in ``short``, numbered by time.

    Simultaneous events share a ``step``; exact repeats in the snapshot stay.
    A wallet's events are ordered hour by hour and the counts of the hours before
    are added, so a wallet with a large part of all events is spread over tasks.
    """
    none = F.lit(None).cast("string")

    def events(rows: DataFrame, wallet, kind: str, event_at, chain_id, tx_hash, party, detail, usd: str) -> DataFrame:
        return rows.select(
            wallet.alias("wallet"), F.lit(kind).alias("kind"), event_at.alias("event_at"), chain_id.alias("chain_id"),
            tx_hash.alias("tx_hash"), party.alias("party"), F.col(detail).alias("detail"), F.nanvl(usd, F.lit(None).cast("double")).alias("usd"),
        )

    def seconds(c: str) -> F.Column:
        return F.unix_micros(c) / F.lit(1_000_000)

    found = (
        events(items, F.col("wallet"), "referral", F.col("time_at"), F.col("chain_id"), F.col("tx_hash"), F.col("source"), "action", "usd_value")
        .union(events(snapshot, addresses.clean("sender_wallet"), "protocol", seconds("sent_at"), F.col("source_chain"), F.col("snap_tx"), none, "destination_chain", "amount_usd"))
        .union(events(funding, addresses.clean("wallet"), "funding", seconds("funded_at"), none, none, addresses.normalize("funder"), "funder_kind", "amount_usd"))
    )
    # the remainder of NaN is NaN, which sorts last like the time itself
    found = found.join(short.select("wallet"), "wallet", "left_semi").withColumn("span", F.col("event_at") - F.col("event_at") % ORDERED_SPAN)
    found = stored(found, "evidence_timeline")
    earlier = W.partitionBy("wallet").orderBy("span").rowsBetween(W.unboundedPreceding, -1)
    spans = found.groupBy("wallet", "span").agg(F.count(F.lit(1)).alias("n"))
    spans = spans.select("wallet", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.rank().over(W.partitionBy("wallet", "span").orderBy("event_at"))
    return found.join(spans, ["wallet", "span"]).withColumn("step", place + F.col("before")).select(*EVENT_COLUMNS)


def operator_members(links: DataFrame, funding: DataFrame, short: DataFrame) -> DataFrame:
    """``wallet, operator``: every address linked, at any distance, to a wallet in ``short``.

    Transfers (``links``, with ``src`` and ``dst``) and first funds from another
    wallet link two addresses.  An operator is named by its smallest address.
    """
    funds = funding.where("funder_kind = 'wallet'").select(addresses.clean("wallet").alias("a"), addresses.clean("funder").alias("b"))
    alone = short.select(F.col("wallet").alias("a"), F.col("wallet").alias("b"))
    pairs = links.select(F.col("src").alias("a"), F.col("dst").alias("b")).union(funds.where("a != b")).union(alone)
    members = stored(component_labels(pairs).select(F.col("v").alias("wallet"), F.col("label").alias("operator")), "operators")
    reported = members.join(short.select("wallet"), "wallet", "left_semi").select("operator").distinct()
    return members.join(reported, "operator", "left_semi").select("wallet", "operator")


def operator_report(members: DataFrame, short: DataFrame, items: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Per operator its addresses, reported and blacklisted ones, and what the reported ones did and hold."""
    listed = blacklisted_wallets(blacklist).withColumn("listed", F.lit(True))
    reported = short.select("wallet", "interactions", "balance")
    report = members.join(reported, "wallet", "left").join(listed, "wallet", "left").groupBy("operator").agg(
        F.count(F.lit(1)).alias("addresses"), F.count("interactions").alias("reported"), F.count("listed").alias("blacklisted"),
        F.sum("interactions").alias("interactions"), F.sum("balance").cast("decimal(28,2)").alias("balance"),
    )
    used = wallet_items(items).select("wallet", "source").distinct().join(reported.select("wallet"), "wallet", "left_semi")
    sources = used.join(members, "wallet").groupBy("operator").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    return report.join(sources, "operator").select("operator", "addresses", "reported", "blacklisted", "interactions", "balance", "sources")


# ---------------------------------------------------------------- reference SQL

BLACKLIST_BACKTEST_SQL = "WITH " + SCREENING_CTES + rf""",
flags AS (
  SELECT s.wallet, coalesce(list_has_any(p.actions, ['mint', 'safeMint', 'swap', 'swapCompact', 'onChainSwaps', '0', 'blank']), false) AS flagged
  FROM snap s LEFT JOIN per_wallet p USING (wallet)
),
entries AS (
  SELECT list_name, CASE WHEN regexp_full_match(lower(trim(wallet)), {ADDRESS_RE}) THEN lower(trim(wallet)) END AS wallet FROM blacklist
),
scopes AS (SELECT DISTINCT list_name, wallet FROM entries UNION ALL SELECT DISTINCT NULL, wallet FROM entries),
counts AS (
  SELECT list_name, count(e.wallet) AS listed, count(f.wallet) AS active, count(*) FILTER (WHERE flagged) AS found,
    (SELECT count(*) FILTER (WHERE flagged) / nullif(count(*), 0) FROM flags) AS base_rate
  FROM scopes e LEFT JOIN flags f USING (wallet) GROUP BY list_name
)
SELECT list_name, listed, active, found, found / nullif(active, 0) AS recall, base_rate,
  found / nullif(active, 0) / nullif(base_rate, 0) AS lift FROM counts"""

EVIDENCE_TIMELINE_SQL = "WITH " + SCREENING_CTES + """,
happened AS (
  SELECT wallet, 'referral' AS kind, time_at AS event_at, chain_id, tx_hash, source AS party, action AS detail, usd_value AS usd FROM items
  UNION ALL
  SELECT lower(trim(sender_wallet)), 'protocol', epoch_us(sent_at) / 1000000, source_chain, snap_tx, NULL, destination_chain, amount_usd FROM snapshot
  UNION ALL
  SELECT lower(trim(wallet)), 'funding', epoch_us(funded_at) / 1000000, NULL, NULL, lower(trim(funder)), funder_kind, amount_usd FROM wallet_funding
)
SELECT wallet, rank() OVER (PARTITION BY wallet ORDER BY event_at) AS step, kind, event_at, chain_id, tx_hash, party, detail,
  CASE WHEN NOT isnan(usd) THEN usd END AS usd
FROM happened WHERE wallet IN (SELECT wallet FROM short)"""

OPERATOR_REPORT_SQL = "WITH RECURSIVE " + SCREENING_CTES + rf""",
pairs AS (
  SELECT wallet AS a, param0 AS b FROM items_all WHERE action IN ('relay', 'bridge') AND wallet IS NOT NULL AND param0 IS NOT NULL
  UNION
  SELECT lower(trim(wallet)), lower(trim(funder)) FROM wallet_funding WHERE funder_kind = 'wallet'
    AND regexp_full_match(lower(trim(wallet)), {ADDRESS_RE}) AND regexp_full_match(lower(trim(funder)), {ADDRESS_RE})
),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reached AS (
  SELECT wallet AS start, wallet AS v FROM short
  UNION
  SELECT start, b FROM reached JOIN links ON v = a
),
named AS (SELECT start, min(v) AS operator FROM reached GROUP BY start),
members AS (SELECT DISTINCT operator, v AS wallet FROM named JOIN reached USING (start)),
used AS (SELECT operator, list_sort(list(DISTINCT source)) AS sources FROM items JOIN named ON wallet = start GROUP BY operator)
SELECT operator, count(*) AS addresses, count(s.wallet) AS reported, count(l.wallet) AS blacklisted,
  sum(s.interactions)::BIGINT AS interactions, sum(s.balance)::DECIMAL(28, 2) AS balance, any_value(sources) AS sources
FROM members m LEFT JOIN short s USING (wallet) LEFT JOIN listed l USING (wallet) JOIN used USING (operator)
GROUP BY operator"""
