"""Wallet screening: candidates, profiles and the shortlist.

A wallet that reached a referral address is a *candidate* when it is not on the
protocol blacklist and sent at least one transaction in the protocol snapshot.
The *profile* adds interactions, swap projects, balance and label to every
wallet, and the *shortlist* keeps active, unlisted wallets with an allowed action.

All wallet-keyed inputs are normalised (trimmed, lower-cased); malformed
addresses match nothing.  Per-wallet aggregates run with partial aggregation, so
a hot wallet that sends a large share of all rows is combined map-side before
the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses
from .history import CLEAN_HISTORY_CTES, SWAP_ACTIONS, wallet_items

# Actions that trace a wallet back to a tool, as reviewed.
ALLOWED_ACTIONS = ["mint", "safeMint", "swap", "swapCompact", "onChainSwaps"]
# Actions admitted only on request: a numeric name on one chain, and calls without a name.
OPTIONAL_ACTIONS = ["0", "blank"]

PROFILE_COLUMNS = ["wallet", "actions", "interactions", "projects", "transactions", "balance", "label", "blacklist"]
SHORTLIST_COLUMNS = ["wallet", "actions", "interactions", "transactions", "balance"]


def blacklisted_wallets(blacklist: DataFrame) -> DataFrame:
    """Distinct valid blacklisted addresses (``wallet``)."""
    w = addresses.clean("wallet")
    return blacklist.select(w.alias("wallet")).where(F.col("wallet").isNotNull()).distinct()


def snapshot_counts(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows per valid sender (``wallet``, ``transactions``); exact repeats count."""
    w = addresses.clean("sender_wallet")
    return (
        snapshot.select(w.alias("wallet"))
        .where(F.col("wallet").isNotNull())
        .groupBy("wallet")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def latest_balances(balances: DataFrame) -> DataFrame:
    """Newest scrape per wallet: ``wallet, balance_usd, scraped_at, scrapes``.

    At the newest ``scraped_at`` the largest balance wins and a null (failed
    scrape) ranks lowest; an older value never replaces a failed newest scrape.
    """
    b = F.col("balance_usd")
    order = F.struct("scraped_at", b.isNotNull(), b)
    return (
        balances.withColumn("wallet", addresses.normalize("wallet"))
        .groupBy("wallet")
        .agg(
            F.max_by(b, order).alias("balance_usd"),
            F.max("scraped_at").alias("scraped_at"),
            F.count_distinct("scraped_at").alias("scrapes"),
        )
    )


def trimmed_label(c) -> F.Column:
    """Label without surrounding white space; empty becomes null."""
    t = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
    return F.when(t != "", t)


def latest_labels(labels: DataFrame) -> DataFrame:
    """Newest label per wallet: ``wallet, label, scraped_at`` (ties: smallest label)."""
    lab = trimmed_label("label")
    order = F.struct((-F.unix_micros("scraped_at")).alias("t"), F.col("lab").isNull().alias("n"), F.col("lab").alias("l"))
    return (
        labels.withColumn("wallet", addresses.normalize("wallet"))
        .withColumn("lab", lab)
        .groupBy("wallet")
        .agg(F.min_by("lab", order).alias("label"), F.max("scraped_at").alias("scraped_at"))
    )


def wallet_actions(items: DataFrame) -> DataFrame:
    """Per wallet: sorted distinct actions and interactions (items)."""
    return (
        wallet_items(items)
        .groupBy("wallet")
        .agg(
            F.array_sort(F.collect_set("action")).alias("actions"),
            F.count(F.lit(1)).alias("interactions"),
        )
    )


def candidate_wallets(items: DataFrame, blacklist: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Unlisted wallets active in the snapshot: ``wallet, actions, transactions``."""
    per_wallet = (
        wallet_items(items).groupBy("wallet").agg(F.array_sort(F.collect_set("action")).alias("actions"))
    )
    return (
        per_wallet.join(blacklisted_wallets(blacklist), "wallet", "left_anti")
        .join(snapshot_counts(snapshot), "wallet", "inner")
        .select("wallet", "actions", "transactions")
    )


def wallet_profile(
    items: DataFrame,
    blacklist: DataFrame,
    snapshot: DataFrame,
    balances: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Unfiltered per-wallet profile (see ``PROFILE_COLUMNS``)."""
    per_wallet = (
        wallet_items(items)
        .groupBy("wallet")
        .agg(
            F.array_sort(F.collect_set("action")).alias("actions"),
            F.count(F.lit(1)).alias("interactions"),
            F.array_sort(
                F.collect_set(F.when(F.col("action").isin(SWAP_ACTIONS), F.col("project_id")))
            ).alias("projects"),
        )
    )
    listed = blacklisted_wallets(blacklist).withColumn("listed", F.lit(True))
    bal = latest_balances(balances).select("wallet", F.col("balance_usd").alias("balance"))
    lab = latest_labels(labels).select("wallet", "label")
    return (
        per_wallet.join(snapshot_counts(snapshot), "wallet", "left")
        .join(listed, "wallet", "left")
        .join(bal, "wallet", "left")
        .join(lab, "wallet", "left")
        .select(
            "wallet",
            "actions",
            "interactions",
            "projects",
            F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
            "balance",
            "label",
            F.when(F.col("listed"), "listed").otherwise("none").alias("blacklist"),
        )
    )


def allowed_actions(include_optional: bool = True) -> list:
    return ALLOWED_ACTIONS + (OPTIONAL_ACTIONS if include_optional else [])


def has_allowed_action(include_optional: bool = True) -> F.Column:
    return F.arrays_overlap("actions", F.array(*[F.lit(a) for a in allowed_actions(include_optional)]))


def shortlist(profile: DataFrame, include_optional: bool = True) -> DataFrame:
    """Active, unlisted profile wallets with at least one allowed action (all profile columns)."""
    return profile.where(
        (F.col("transactions") > 0) & (F.col("blacklist") == "none") & has_allowed_action(include_optional)
    )


def reported_wallets(profile: DataFrame, include_optional: bool = True) -> DataFrame:
    return shortlist(profile, include_optional).select(*SHORTLIST_COLUMNS)


def profile_cutoffs(short: DataFrame, min_balance=None, max_balance=None, min_interactions=None) -> DataFrame:
    """Shortlist rows within inclusive bounds; a bound left as None is off.

    A wallet with an unknown balance fails any balance bound that is set.
    """
    cond = F.lit(True)
    if min_balance is not None:
        cond = cond & F.coalesce(F.col("balance") >= F.lit(min_balance), F.lit(False))
    if max_balance is not None:
        cond = cond & F.coalesce(F.col("balance") <= F.lit(max_balance), F.lit(False))
    if min_interactions is not None:
        cond = cond & (F.col("interactions") >= F.lit(min_interactions))
    return short.where(cond).select("wallet", "balance", "interactions")


def source_shortlists(
    items: DataFrame, blacklist: DataFrame, snapshot: DataFrame, balances: DataFrame, labels: DataFrame,
    include_optional: bool = True,
) -> DataFrame:
    """Wallets kept per source when actions come only from that source's items: ``wallet, source``."""
    return kept_sources(items, wallet_profile(items, blacklist, snapshot, balances, labels), include_optional)


def kept_sources(items: DataFrame, profile: DataFrame, include_optional: bool = True) -> DataFrame:
    """As :func:`source_shortlists`, from a profile that is there already."""
    per_source = (
        wallet_items(items).groupBy("wallet", "source").agg(F.collect_set("action").alias("actions"))
    )
    gate = profile.where((F.col("transactions") > 0) & (F.col("blacklist") == "none")).select("wallet")
    return per_source.join(gate, "wallet", "left_semi").where(has_allowed_action(include_optional)).select(
        "wallet", "source"
    )


def merged_shortlist(per_source: DataFrame) -> DataFrame:
    """One row per wallet kept under any source, with the sorted sources that kept it."""
    return per_source.groupBy("wallet").agg(F.array_sort(F.collect_set("source")).alias("sources"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, built on the clean history CTEs.

ADDRESS_RE = "'0x[0-9a-f]{40}'"

SCREENING_CTES = CLEAN_HISTORY_CTES + rf""",
listed AS (
  SELECT DISTINCT lower(trim(wallet)) AS wallet FROM blacklist
  WHERE regexp_full_match(lower(trim(wallet)), {ADDRESS_RE})
),
snap AS (
  SELECT lower(trim(sender_wallet)) AS wallet, count(*) AS transactions FROM snapshot
  WHERE regexp_full_match(lower(trim(sender_wallet)), {ADDRESS_RE}) GROUP BY 1
),
bal AS (
  SELECT wallet, balance_usd AS balance FROM (
    SELECT lower(trim(wallet)) AS wallet, balance_usd,
      row_number() OVER (PARTITION BY lower(trim(wallet)) ORDER BY scraped_at DESC, balance_usd DESC NULLS LAST) AS rn
    FROM balances) WHERE rn = 1
),
lab AS (
  SELECT wallet, label FROM (
    SELECT lower(trim(wallet)) AS wallet, nullif(regexp_replace(label, '^\s+|\s+$', '', 'g'), '') AS label,
      row_number() OVER (PARTITION BY lower(trim(wallet))
        ORDER BY scraped_at DESC, nullif(regexp_replace(label, '^\s+|\s+$', '', 'g'), '') ASC NULLS LAST) AS rn
    FROM wallet_labels) WHERE rn = 1
),
per_wallet AS (
  SELECT wallet, list_sort(list(DISTINCT action)) AS actions, count(*) AS interactions,
    coalesce(list_sort(list(DISTINCT project_id) FILTER (WHERE project_id IS NOT NULL
      AND action IN ('swap', 'swapCompact', 'onChainSwaps', 'blank'))), []::VARCHAR[]) AS projects
  FROM items WHERE wallet IS NOT NULL GROUP BY wallet
),
profile AS (
  SELECT p.wallet, p.actions, p.interactions, p.projects, coalesce(s.transactions, 0)::BIGINT AS transactions,
    b.balance, l.label, CASE WHEN x.wallet IS NULL THEN 'none' ELSE 'listed' END AS blacklist
  FROM per_wallet p LEFT JOIN snap s USING (wallet) LEFT JOIN listed x USING (wallet)
    LEFT JOIN bal b USING (wallet) LEFT JOIN lab l USING (wallet)
),
short AS (
  SELECT * FROM profile WHERE transactions > 0 AND blacklist = 'none'
    AND list_has_any(actions, ['mint', 'safeMint', 'swap', 'swapCompact', 'onChainSwaps', '0', 'blank'])
)"""

CANDIDATE_WALLETS_SQL = "WITH " + SCREENING_CTES + """
SELECT p.wallet, p.actions, s.transactions FROM per_wallet p JOIN snap s USING (wallet)
WHERE p.wallet NOT IN (SELECT wallet FROM listed)"""

WALLET_PROFILE_SQL = "WITH " + SCREENING_CTES + "\nSELECT * FROM profile"

REPORTED_WALLETS_SQL = "WITH " + SCREENING_CTES + "\nSELECT wallet, actions, interactions, transactions, balance FROM short"

PROFILE_CUTOFFS_SQL = "WITH " + SCREENING_CTES + """
SELECT wallet, balance, interactions FROM short WHERE coalesce(balance <= 1000, false) AND interactions >= 2"""

BLACKLIST_LOAD_SQL = rf"""
SELECT lower(trim(wallet)) AS wallet, list_sort(list(DISTINCT list_name)) AS lists, count(*) AS listings
FROM blacklist WHERE regexp_full_match(lower(trim(wallet)), {ADDRESS_RE}) GROUP BY 1"""

SNAPSHOT_LOAD_SQL = rf"""
SELECT snap_tx, lower(trim(sender_wallet)) AS sender_wallet, source_chain, destination_chain, project, sent_at, amount_usd
FROM snapshot WHERE regexp_full_match(lower(trim(sender_wallet)), {ADDRESS_RE})"""

BALANCE_LATEST_SQL = r"""
SELECT wallet, arg_max_null(balance_usd, (scraped_at, balance_usd IS NOT NULL, balance_usd)) AS balance_usd,
  max(scraped_at) AS scraped_at, count(DISTINCT scraped_at) AS scrapes
FROM (SELECT lower(trim(wallet)) AS wallet, balance_usd, scraped_at FROM balances) GROUP BY wallet"""

LABEL_LATEST_SQL = r"""
SELECT wallet, label, scraped_at FROM (
  SELECT lower(trim(wallet)) AS wallet, nullif(regexp_replace(label, '^\s+|\s+$', '', 'g'), '') AS label, scraped_at,
    row_number() OVER (PARTITION BY lower(trim(wallet))
      ORDER BY scraped_at DESC, nullif(regexp_replace(label, '^\s+|\s+$', '', 'g'), '') ASC NULLS LAST) AS rn
  FROM wallet_labels) WHERE rn = 1"""

MERGED_SHORTLIST_SQL = "WITH " + SCREENING_CTES + """,
per_source AS (
  SELECT wallet, source, list(DISTINCT action) AS actions FROM items WHERE wallet IS NOT NULL GROUP BY wallet, source
)
SELECT wallet, list_sort(list(DISTINCT source)) AS sources
FROM per_source JOIN profile USING (wallet)
WHERE transactions > 0 AND blacklist = 'none'
  AND list_has_any(per_source.actions, ['mint', 'safeMint', 'swap', 'swapCompact', 'onChainSwaps', '0', 'blank'])
GROUP BY wallet"""

STREAM_WALLET_COUNTS_SQL = "WITH " + SCREENING_CTES + "\nSELECT wallet, interactions, actions FROM per_wallet"

SNAPSHOT_COUNTS_SQL = "WITH " + SCREENING_CTES + "\nSELECT wallet, transactions FROM snap"
