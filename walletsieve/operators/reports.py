"""Statistics over the history, the snapshot and the shortlist.

Every report is an aggregate in one pass where it can be; distinct counts per
group are left to Spark's two-level aggregation, which shuffles on the group
and the counted column together, so one hot source does not land in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import addresses, txrecord
from .common import unpivot_counts
from .history import CLEAN_HISTORY_CTES, SWAP_ACTIONS, utc_day, utc_timestamp, wallet_items
from .screening import ALLOWED_ACTIONS, OPTIONAL_ACTIONS, SCREENING_CTES

# Shares of the balance summary are of wallets strictly above these amounts.
BALANCE_MARKS = (500, 1000)


def _has_value(c="usd_value"):
    return F.col(c).isNotNull() & ~F.isnan(c)


def chain_activity(items: DataFrame) -> DataFrame:
    """Per (source, chain): items, distinct wallets, first and last item time."""
    return items.groupBy("source", "chain_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("wallet").alias("wallets"),
        F.min("time_at").alias("first_time"),
        F.max("time_at").alias("last_time"),
    )


def daily_activity(items: DataFrame) -> DataFrame:
    """Per (source, UTC day of time_at): items and distinct wallets."""
    return items.groupBy("source", utc_day("time_at").alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("wallet").alias("wallets")
    )


def wallet_timeline(items: DataFrame) -> DataFrame:
    """Per wallet: first and last interaction, active days, chains and sources."""
    return (
        wallet_items(items)
        .groupBy("wallet")
        .agg(
            F.min("time_at").alias("t0"),
            F.max("time_at").alias("t1"),
            F.count_distinct(utc_day("time_at")).alias("active_days"),
            F.array_sort(F.collect_set("chain_id")).alias("chains"),
            F.count_distinct("source").alias("sources"),
        )
        .select(
            "wallet",
            utc_timestamp("t0").alias("first_at"),
            utc_timestamp("t1").alias("last_at"),
            "active_days",
            "chains",
            "sources",
        )
    )


def self_referrals(items: DataFrame) -> DataFrame:
    """Sources whose own address appears as the sender of their items."""
    return (
        items.where(F.col("wallet") == F.col("source"))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("items"), F.array_sort(F.collect_set("chain_id")).alias("chains"))
    )


def value_coverage(items: DataFrame) -> DataFrame:
    """Share of wallet items with a USD value, per source and overall (null source)."""
    w = wallet_items(items).select("source", _has_value().alias("v"))
    per = w.groupBy("source").agg(F.count(F.lit(1)).alias("items"), F.count_if("v").alias("with_value"))
    total = w.agg(F.count(F.lit(1)).alias("items"), F.count_if("v").alias("with_value")).select(
        F.lit(None).cast("string").alias("source"), "items", "with_value"
    )
    return per.unionByName(total).withColumn(
        "share", F.try_divide(F.col("with_value").cast("double"), F.col("items"))
    )


def action_catalog(items: DataFrame) -> DataFrame:
    """Per distinct action of wallet items: wallets and items."""
    return (
        wallet_items(items)
        .groupBy("action")
        .agg(F.count_distinct("wallet").alias("wallets"), F.count(F.lit(1)).alias("items"))
    )


def action_origins(items: DataFrame, names_by_source: DataFrame, actions=tuple(OPTIONAL_ACTIONS)) -> DataFrame:
    """Where the given actions occur: per (action, chain, source, project) items and wallets."""
    hits = wallet_items(items).where(F.col("action").isin(list(actions)))
    per = hits.groupBy("action", "chain_id", "source", "project_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("wallet").alias("wallets")
    )
    return per.join(names_by_source, "source", "left").select(
        "action",
        "chain_id",
        "source",
        "project_id",
        F.coalesce("software", F.array().cast("array<string>")).alias("software"),
        "items",
        "wallets",
    )


def interaction_distribution(profile: DataFrame) -> DataFrame:
    """Number of wallets per interactions value."""
    return profile.groupBy("interactions").agg(F.count(F.lit(1)).alias("wallets"))


def top_wallets(profile: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` wallets with most interactions (ties by wallet), ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge,
    so only ``n`` rows per partition reach the final ranking.
    """
    top = profile.select("wallet", "interactions").orderBy(F.desc("interactions"), F.asc("wallet")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("interactions"), F.asc("wallet")))
    return top.select(rank.cast("int").alias("rank"), "wallet", "interactions")


def balance_summary(short: DataFrame) -> DataFrame:
    """Mean and maximum known balance, the richest wallet, and shares above the marks.

    One aggregation: the richest wallet is the row with the smallest
    ``(-balance, wallet)``, so ties on the largest balance go to the smallest address.
    """
    b = F.col("balance")
    lo, hi = BALANCE_MARKS
    order = F.when(b.isNotNull(), F.struct((-b).alias("nb"), F.col("wallet").alias("w")))
    agg = short.agg(
        F.count(F.lit(1)).alias("wallets"),
        F.count(b).alias("with_balance"),
        F.avg(b.cast("double")).alias("mean_balance"),
        F.max(b).alias("max_balance"),
        F.count_if(b > lo).alias("n_lo"),
        F.count_if(b > hi).alias("n_hi"),
        F.min_by(F.struct("wallet", "transactions"), order).alias("r"),
    )
    return agg.select(
        "wallets",
        "with_balance",
        "mean_balance",
        "max_balance",
        F.col("r.wallet").alias("richest_wallet"),
        F.col("r.transactions").alias("richest_transactions"),
        F.try_divide(F.col("n_lo").cast("double"), F.col("with_balance")).alias("share_over_500"),
        F.try_divide(F.col("n_hi").cast("double"), F.col("with_balance")).alias("share_over_1000"),
    )


def value_summary(items: DataFrame, short: DataFrame) -> DataFrame:
    """Per shortlisted wallet: items, items with a USD value, mean and maximum value."""
    v = F.when(_has_value(), F.col("usd_value"))
    per = (
        wallet_items(items)
        .join(short.select("wallet"), "wallet", "left_semi")
        .groupBy("wallet")
        .agg(F.count(F.lit(1)).alias("items"), F.count(v).alias("with_value"), F.avg(v).alias("avg_usd"), F.max(v).alias("max_usd"))
    )
    return per


def project_evidence(short_profile: DataFrame) -> DataFrame:
    """Swap-type shortlisted wallets grouped by how many projects they used."""
    swap = short_profile.where(F.arrays_overlap("actions", F.array(*[F.lit(a) for a in SWAP_ACTIONS])))
    n = F.size("projects")
    group = F.when(n == 0, "none").when(n == 1, "one").otherwise("several")
    return swap.groupBy(group.alias("project_group")).agg(
        F.count(F.lit(1)).alias("wallets"),
        F.min("interactions").alias("min_interactions"),
        F.avg("interactions").alias("avg_interactions"),
        F.count("balance").alias("with_balance"),
        F.avg(F.col("balance").cast("double")).alias("avg_balance"),
    )


def optional_action_effect(short: DataFrame) -> DataFrame:
    """Per optional action: shortlisted wallets with it, and those kept only through optional actions."""
    core = F.arrays_overlap("actions", F.array(*[F.lit(a) for a in ALLOWED_ACTIONS]))
    counts = short.agg(
        *[F.count_if(F.array_contains("actions", a)).alias(f"w{i}") for i, a in enumerate(OPTIONAL_ACTIONS)],
        *[F.count_if(F.array_contains("actions", a) & ~core).alias(f"o{i}") for i, a in enumerate(OPTIONAL_ACTIONS)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("action"), F.col(f"w{i}").alias("wallets"), F.col(f"o{i}").alias("only_optional"))
            for i, a in enumerate(OPTIONAL_ACTIONS)
        ]
    )
    return counts.select(F.inline(rows))


def snapshot_activity(snapshot: DataFrame) -> DataFrame:
    """Per valid snapshot sender: rows, distinct transactions, first and last send, destinations, USD sum."""
    amt = F.when(_has_value("amount_usd"), F.col("amount_usd"))
    return (
        snapshot.withColumn("wallet", addresses.clean("sender_wallet"))
        .where(F.col("wallet").isNotNull())
        .groupBy("wallet")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("snap_tx").alias("distinct_tx"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count_distinct("destination_chain").alias("destinations"),
            F.sum(amt).alias("amount_usd"),
        )
    )


def review_sample(short: DataFrame, per_stratum: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``per_stratum`` wallets per distinct action set, chosen by a seeded hash.

    The rank is a hash of the seed and the wallet, so the draw is repeatable and
    independent of partitioning; a window per stratum keeps only the first few.
    """
    stratum = F.array_join("actions", ", ")
    key = F.xxhash64(F.lit(seed), F.col("wallet"))
    w = Window.partitionBy("stratum").orderBy("k", "wallet")
    return (
        short.select("wallet", stratum.alias("stratum"), key.alias("k"))
        .withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= per_stratum)
        .select("wallet", "stratum")
    )


def address_quality(columns) -> DataFrame:
    """State of address columns: ``columns`` is a list of (table, column, DataFrame of ``value``, rows).

    Each DataFrame has one column ``value`` (raw text, null when missing) and one
    row per table row.
    """
    out = None
    for table, column, df in columns:
        v = F.col("value")
        missing = v.isNull() | (v == "")
        n = addresses.normalize(v)
        valid = ~missing & n.rlike(addresses.ADDRESS_PATTERN)
        padded = valid & (F.trim(v) != v)
        not_lower = valid & (F.trim(v) == v) & (F.lower(v) != v)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing).alias("missing"),
            F.count_if(~missing & ~F.coalesce(n.rlike(addresses.ADDRESS_PATTERN), F.lit(False))).alias("invalid"),
            F.count_if(padded).alias("padded"),
            F.count_if(not_lower).alias("not_lower"),
            F.count_distinct(F.when(valid, n)).alias("distinct_valid"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        out = agg if out is None else out.unionByName(agg)
    return out


def tx_sender_values(raw_items: DataFrame) -> DataFrame:
    """``value`` column for the ``from_addr`` of raw items; null when tx is null or unreadable."""
    return raw_items.select(txrecord.decode(F.col("tx"))["from_addr"].alias("value"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, used by the tests.

_HAS_VALUE = "(usd_value IS NOT NULL AND NOT isnan(usd_value))"

CHAIN_ACTIVITY_SQL = "WITH " + CLEAN_HISTORY_CTES + """
SELECT source, chain_id, count(*) AS items, count(DISTINCT wallet) AS wallets,
  min(time_at) AS first_time, max(time_at) AS last_time
FROM items GROUP BY source, chain_id"""

DAILY_ACTIVITY_SQL = "WITH " + CLEAN_HISTORY_CTES + """
SELECT source, DATE '1970-01-01' + CAST(floor(time_at / 86400) AS INTEGER) AS day,
  count(*) AS items, count(DISTINCT wallet) AS wallets
FROM items GROUP BY ALL"""

WALLET_TIMELINE_SQL = "WITH " + CLEAN_HISTORY_CTES + """
SELECT wallet,
  make_timestamp(CAST(round(min(time_at) * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS first_at,
  make_timestamp(CAST(round(max(time_at) * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS last_at,
  count(DISTINCT CAST(floor(time_at / 86400) AS INTEGER)) AS active_days,
  list_sort(list(DISTINCT chain_id)) AS chains, count(DISTINCT source) AS sources
FROM items WHERE wallet IS NOT NULL GROUP BY wallet"""

SELF_REFERRALS_SQL = "WITH " + CLEAN_HISTORY_CTES + """
SELECT source, count(*) AS items, list_sort(list(DISTINCT chain_id)) AS chains
FROM items WHERE wallet = source GROUP BY source"""

VALUE_COVERAGE_SQL = "WITH " + CLEAN_HISTORY_CTES + f"""
SELECT source, count(*) AS items, count_if({_HAS_VALUE}) AS with_value,
  count_if({_HAS_VALUE})::DOUBLE / count(*) AS share
FROM items WHERE wallet IS NOT NULL GROUP BY GROUPING SETS ((source), ())"""

ACTION_CATALOG_SQL = "WITH " + CLEAN_HISTORY_CTES + """
SELECT action, count(DISTINCT wallet) AS wallets, count(*) AS items
FROM items WHERE wallet IS NOT NULL GROUP BY action"""

ACTION_ORIGINS_SQL = "WITH " + CLEAN_HISTORY_CTES + """,
names AS (SELECT lower(trim(source)) AS source, list_sort(list(DISTINCT software)) AS software
          FROM software_registry GROUP BY 1),
per AS (
  SELECT action, chain_id, source, project_id, count(*) AS items, count(DISTINCT wallet) AS wallets
  FROM items WHERE wallet IS NOT NULL AND action IN ('0', 'blank') GROUP BY ALL
)
SELECT action, chain_id, source, project_id, coalesce(n.software, []::VARCHAR[]) AS software, items, wallets
FROM per LEFT JOIN names n USING (source)"""

INTERACTION_DISTRIBUTION_SQL = "WITH " + SCREENING_CTES + """
SELECT interactions, count(*) AS wallets FROM per_wallet GROUP BY interactions"""

TOP_WALLETS_SQL = "WITH " + SCREENING_CTES + """
SELECT CAST(row_number() OVER (ORDER BY interactions DESC, wallet) AS INTEGER) AS rank, wallet, interactions
FROM per_wallet QUALIFY rank <= 100"""

BALANCE_SUMMARY_SQL = "WITH " + SCREENING_CTES + """,
richest AS (SELECT wallet, transactions FROM short WHERE balance IS NOT NULL ORDER BY balance DESC, wallet LIMIT 1)
SELECT count(*) AS wallets, count(balance) AS with_balance, avg(balance::DOUBLE) AS mean_balance,
  max(balance) AS max_balance, (SELECT wallet FROM richest) AS richest_wallet,
  (SELECT transactions FROM richest) AS richest_transactions,
  CASE WHEN count(balance) = 0 THEN NULL ELSE count_if(balance > 500)::DOUBLE / count(balance) END AS share_over_500,
  CASE WHEN count(balance) = 0 THEN NULL ELSE count_if(balance > 1000)::DOUBLE / count(balance) END AS share_over_1000
FROM short"""

VALUE_SUMMARY_SQL = "WITH " + SCREENING_CTES + f"""
SELECT wallet, count(*) AS items, count(v) AS with_value, avg(v) AS avg_usd, max(v) AS max_usd
FROM (SELECT wallet, CASE WHEN {_HAS_VALUE} THEN usd_value END AS v FROM items
      WHERE wallet IN (SELECT wallet FROM short))
GROUP BY wallet"""

PROJECT_EVIDENCE_SQL = "WITH " + SCREENING_CTES + """
SELECT CASE len(projects) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'several' END AS project_group,
  count(*) AS wallets, min(interactions) AS min_interactions, avg(interactions) AS avg_interactions,
  count(balance) AS with_balance, avg(balance::DOUBLE) AS avg_balance
FROM short WHERE list_has_any(actions, ['swap', 'swapCompact', 'onChainSwaps', 'blank'])
GROUP BY 1"""

OPTIONAL_ACTION_EFFECT_SQL = "WITH " + SCREENING_CTES + """
SELECT o.action, count(s.wallet) AS wallets,
  count_if(NOT list_has_any(s.actions, ['mint', 'safeMint', 'swap', 'swapCompact', 'onChainSwaps'])) AS only_optional
FROM (VALUES ('0'), ('blank')) o(action) LEFT JOIN short s ON list_contains(s.actions, o.action)
GROUP BY o.action"""

SNAPSHOT_ACTIVITY_SQL = """
SELECT lower(trim(sender_wallet)) AS wallet, count(*) AS transactions, count(DISTINCT snap_tx) AS distinct_tx,
  min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(DISTINCT destination_chain) AS destinations,
  sum(CASE WHEN amount_usd IS NOT NULL AND NOT isnan(amount_usd) THEN amount_usd END) AS amount_usd
FROM snapshot WHERE regexp_full_match(lower(trim(sender_wallet)), '0x[0-9a-f]{40}')
GROUP BY 1"""


def _quality_block(table: str, column: str, source: str) -> str:
    valid = "(v IS NOT NULL AND v <> '' AND regexp_full_match(lower(trim(v)), '0x[0-9a-f]{40}'))"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
  count_if(v IS NULL OR v = '') AS missing,
  count_if(v IS NOT NULL AND v <> '' AND NOT regexp_full_match(lower(trim(v)), '0x[0-9a-f]{{40}}')) AS invalid,
  count_if({valid} AND trim(v) <> v) AS padded,
  count_if({valid} AND trim(v) = v AND lower(v) <> v) AS not_lower,
  count(DISTINCT CASE WHEN {valid} THEN lower(trim(v)) END) AS distinct_valid
FROM ({source})"""


ADDRESS_QUALITY_SQL = "WITH " + CLEAN_HISTORY_CTES + "\n" + "\nUNION ALL".join(
    [
        _quality_block("history_items", "source", "SELECT source AS v FROM history_items"),
        _quality_block("history_items", "tx.from_addr", "SELECT fa AS v FROM hist_fields"),
        _quality_block("blacklist", "wallet", "SELECT wallet AS v FROM blacklist"),
        _quality_block("snapshot", "sender_wallet", "SELECT sender_wallet AS v FROM snapshot"),
        _quality_block("balances", "wallet", "SELECT wallet AS v FROM balances"),
        _quality_block("wallet_labels", "wallet", "SELECT wallet AS v FROM wallet_labels"),
        _quality_block("software_registry", "source", "SELECT source AS v FROM software_registry"),
    ]
)
