"""Questions that follow a screening: stricter lists, changes between lists, shared scripts, traffic and evidence.

Every operator takes the tables that the screening produced (items, profile,
shortlist) and adds joins and aggregates on wallet or source to them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions import addresses
from .attribution import ATTRIBUTION_CTES, referral_scan, software_report
from .history import wallet_items
from .rules import RULES_CTES, winning_rules
from .screening import SCREENING_CTES

# Steps that a trail needs before an equal one means a shared script.
MIN_STEPS = 3
SECONDS_PER_DAY = 86_400
LAST_DAY = 2**62


def ruled_shortlist(short: DataFrame, rules: DataFrame) -> DataFrame:
    """Shortlisted wallets that reach the minimum of one of their actions, with the actions that admit them."""
    met = (
        short.select("wallet", "interactions", F.explode("actions").alias("action"))
        .join(winning_rules(rules), "action")
        .where(F.col("interactions") >= F.col("min_interactions"))
        .groupBy("wallet")
        .agg(F.array_sort(F.collect_set("action")).alias("met_actions"))
    )
    return short.join(met, "wallet").select("wallet", "actions", "interactions", "met_actions")


def shortlist_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Wallets added to, removed from or changed between two shortlists."""
    old = before.select("wallet", F.col("actions").alias("old"), F.col("interactions").alias("interactions_before"))
    new = after.select("wallet", F.col("actions").alias("new"), F.col("interactions").alias("interactions_after"))
    none = F.array().cast("array<string>")
    differs = (F.col("old") != F.col("new")) | (F.col("interactions_before") != F.col("interactions_after"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    return (
        old.join(new, "wallet", "full_outer")
        .withColumn("change", change)
        .where("change is not null")
        .select(
            "wallet",
            "change",
            "interactions_before",
            "interactions_after",
            F.array_sort(F.array_except(F.coalesce("new", none), F.coalesce("old", none))).alias("new_actions"),
        )
    )


def placed_steps(items: DataFrame) -> DataFrame:
    """``wallet, place, chain_id, action``: every wallet's steps, numbered from 1 in time order.

    A trail is never gathered in one place.  Each step gets its position from the
    counts of the wallet's earlier days and its rank within the day.
    """
    day = F.when(F.isnan("time_at") | F.col("time_at").isNull(), F.lit(LAST_DAY)).otherwise(F.floor(F.col("time_at") / SECONDS_PER_DAY))
    steps = wallet_items(items).select("wallet", day.alias("day"), "time_at", "chain_id", "action")
    per_day = steps.groupBy("wallet", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("wallet").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    offsets = per_day.select("wallet", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = W.partitionBy("wallet", "day").orderBy(F.asc_nulls_last("time_at"), "chain_id", "action")
    placed = steps.withColumn("place", F.row_number().over(within)).join(offsets, ["wallet", "day"])
    return placed.select("wallet", (F.col("before") + F.col("place")).alias("place"), "chain_id", "action")


def script_twins(items: DataFrame, min_steps: int = MIN_STEPS) -> DataFrame:
    """Wallets that took the same steps (chain and action) in the same order as another wallet.

    A trail is the sum of two 64-bit hashes over position and step, which combines before the
    shuffle however long the trail of a busy wallet is.
    """
    code = [F.sum(F.xxhash64(F.lit(seed), "place", "chain_id", "action").cast("decimal(38,0)")).alias(f"code{seed}") for seed in (1, 2)]
    trails = placed_steps(items).groupBy("wallet").agg(F.count(F.lit(1)).alias("steps"), *code).where(F.col("steps") >= min_steps)
    trail = ["steps", "code1", "code2"]
    groups = trails.groupBy(*trail).agg(F.min("wallet").alias("twin_group"), F.count(F.lit(1)).alias("twins")).where("twins > 1")
    return trails.join(groups, trail).select("wallet", "twin_group", "twins", "steps")


def protocol_traffic_share(snapshot: DataFrame, short: DataFrame) -> DataFrame:
    """Transactions, senders and dollars per month and source chain: of everybody, and of shortlisted wallets.

    Rows are summed per sender first, so the shortlist joins one row per sender
    and distinct senders need no further shuffle of snapshot rows.
    """
    sent_day = F.date_from_unix_date(F.floor(F.unix_micros("sent_at") / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))
    amount = F.when(~F.isnan("amount_usd"), F.col("amount_usd"))
    per_sender = (
        snapshot.select(F.trunc(sent_day, "month").alias("month"), "source_chain", addresses.clean("sender_wallet").alias("wallet"), amount.alias("amount"))
        .groupBy("month", "source_chain", "wallet")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    marked = per_sender.join(short.select("wallet", F.lit(True).alias("reported")), "wallet", "left")
    reported = F.col("reported")
    return marked.groupBy("month", "source_chain").agg(
        F.sum("n").alias("transactions"),
        F.coalesce(F.sum(F.when(reported, F.col("n"))), F.lit(0)).cast("long").alias("reported_transactions"),
        F.count("wallet").alias("senders"),
        F.count("reported").alias("reported_senders"),
        F.sum("amount").alias("amount_usd"),
        F.sum(F.when(reported, F.col("amount"))).alias("reported_amount_usd"),
    )


def investigation_report(items: DataFrame, registry: DataFrame, short: DataFrame, code_files: DataFrame) -> DataFrame:
    """Per tool: repository, referral address, wallets found and kept, and every code line that names the address."""
    counts = software_report(items, registry, short).where("software_id is not null").select("software_id", "found", "kept").distinct()
    place = F.concat("repo_url", F.lit("/"), "path", F.lit(" - "), "line_no")
    evidence = (
        referral_scan(code_files, registry)
        .where("known")
        .groupBy(F.col("address").alias("source"))
        .agg(F.array_sort(F.collect_set(place)).alias("evidence"))
    )
    tools = registry.select("software_id", "software", "repo_url", addresses.normalize("source").alias("source"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (
        tools.join(counts, "software_id", "left")
        .join(evidence, "source", "left")
        .select(
            "software_id", "software", "repo_url", "source", zero("found"), zero("kept"),
            F.coalesce("evidence", F.array().cast("array<string>")).alias("evidence"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, used by the tests.

RULED_SHORTLIST_SQL = "WITH " + RULES_CTES + """,
met AS (
  SELECT s.wallet, list_sort(list(DISTINCT w.action)) AS met_actions
  FROM (SELECT wallet, interactions, unnest(actions) AS action FROM short) s JOIN won w USING (action)
  WHERE s.interactions >= w.min_interactions GROUP BY s.wallet
)
SELECT wallet, actions, interactions, met_actions FROM short JOIN met USING (wallet)"""

SCRIPT_TWINS_SQL = "WITH " + SCREENING_CTES + """,
trails AS (
  SELECT wallet, count(*) AS steps,
    list({'c': chain_id, 'a': action} ORDER BY time_at ASC NULLS LAST, chain_id NULLS FIRST, action) AS trail
  FROM items WHERE wallet IS NOT NULL GROUP BY wallet HAVING count(*) >= 3
),
twins AS (SELECT trail, min(wallet) AS twin_group, count(*) AS twins FROM trails GROUP BY trail HAVING count(*) > 1)
SELECT wallet, twin_group, twins, steps FROM trails JOIN twins USING (trail)"""

PROTOCOL_TRAFFIC_SHARE_SQL = "WITH " + SCREENING_CTES + """,
sent AS (
  SELECT CAST(date_trunc('month', sent_at) AS DATE) AS month, source_chain,
    CASE WHEN regexp_full_match(lower(trim(sender_wallet)), '0x[0-9a-f]{40}') THEN lower(trim(sender_wallet)) END AS wallet,
    CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS amount
  FROM snapshot
)
SELECT month, source_chain, count(*) AS transactions, count(k.wallet) AS reported_transactions,
  count(DISTINCT s.wallet) AS senders, count(DISTINCT k.wallet) AS reported_senders,
  sum(amount) AS amount_usd, sum(amount) FILTER (WHERE k.wallet IS NOT NULL) AS reported_amount_usd
FROM sent s LEFT JOIN short k ON k.wallet = s.wallet GROUP BY month, source_chain"""

INVESTIGATION_REPORT_SQL = "WITH " + ATTRIBUTION_CTES + """,
counts AS (
  SELECT a.software_id, count(*) AS found, count(k.wallet) AS kept
  FROM att a LEFT JOIN short k USING (wallet) GROUP BY a.software_id
),
lines AS (
  SELECT repo_url, path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
  FROM (SELECT repo_url, path, string_split(content, chr(10)) AS parts FROM code_files)
),
words AS (SELECT repo_url, path, line_no, unnest(regexp_extract_all(line, '[0-9A-Za-z_]+')) AS w FROM lines),
evidence AS (
  SELECT lower(w) AS source, list_sort(list(DISTINCT repo_url || '/' || path || ' - ' || line_no)) AS evidence
  FROM words WHERE regexp_full_match(w, '0x[0-9a-fA-F]{40}') GROUP BY 1
)
SELECT r.software_id, r.software, r.repo_url, lower(trim(r.source)) AS source,
  coalesce(c.found, 0) AS found, coalesce(c.kept, 0) AS kept, coalesce(e.evidence, []::VARCHAR[]) AS evidence
FROM software_registry r LEFT JOIN counts c USING (software_id) LEFT JOIN evidence e ON e.source = lower(trim(r.source))"""

# The earlier list: what was fetched before the cutoff, against the first blacklist round.
SHORTLIST_BEFORE_SQL = "WITH history_items AS (SELECT * FROM main.history_items WHERE fetched_at < TIMESTAMPTZ '2024-05-12 00:00:00+00'), " \
    "blacklist AS (SELECT * FROM main.blacklist WHERE list_name = 'round_1'), " + SCREENING_CTES.lstrip() + "\nSELECT * FROM short"

SHORTLIST_CHANGES_SQL = "WITH old AS (" + SHORTLIST_BEFORE_SQL + "),\nnew AS (WITH " + SCREENING_CTES + """
SELECT * FROM short)
SELECT wallet,
  CASE WHEN old.wallet IS NULL THEN 'added' WHEN new.wallet IS NULL THEN 'removed' ELSE 'changed' END AS change,
  old.interactions AS interactions_before, new.interactions AS interactions_after,
  list_sort(list_filter(coalesce(new.actions, []), lambda a: NOT list_contains(coalesce(old.actions, []), a))) AS new_actions
FROM old FULL JOIN new USING (wallet)
WHERE old.wallet IS NULL OR new.wallet IS NULL OR old.actions <> new.actions OR old.interactions <> new.interactions"""
