"""Traces of shared control: wallets funded in one go, acting in step, or combining the same actions and steps.

Every search works on time buckets or level by level, so neither a busy wallet
nor a busy funder gathers its rows in one task.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions import addresses
from ..plans.workspace import stored
from .followup import placed_steps
from .history import CLEAN_HISTORY_CTES, utc_day, wallet_items
from .screening import ADDRESS_RE, blacklisted_wallets

#: Seconds between two payments of one burst, at most.
MAX_GAP = 3600
#: Seconds between two items that meet, at most, and days on which a pair must meet.
MEETING = 300
MEETING_DAYS = 2
#: A combination or script counts if one in so many wallets has it ...
ONE_IN = 100
#: ... and a script if at least so many wallets follow its at least so many steps.
FOLLOWERS = 10
SCRIPT_STEPS = 3

_DAY_US = 86_400_000_000


def funding_bursts(funding: DataFrame, blacklist: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """Groups of wallets that one funder paid shortly after one another.

    Payments are compared within a funder's day; only the first and last payment
    of each day meet those of other days, so a funder with a third of all rows is spread over its days.
    """
    at = F.unix_micros("funded_at")
    paid = funding.select(
        addresses.clean("funder").alias("funder"), addresses.clean("wallet").alias("wallet"), at.alias("at"), F.floor(at / _DAY_US).alias("day"),
        F.when(~F.isnan("amount_usd"), F.col("amount_usd")).alias("amount"),
    ).where("funder is not null and wallet is not null")
    earlier = W.partitionBy("funder").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = paid.groupBy("funder", "day").agg(F.max("at").alias("last"))
    days = days.select("funder", "day", F.max("last").over(earlier).alias("before"))
    within = W.partitionBy("funder", "day").orderBy("at")
    gap = F.col("at") - F.coalesce(F.lag("at").over(within), F.col("before"))
    marked = paid.join(days, ["funder", "day"]).withColumn("start", F.when(gap.isNull() | (gap > max_gap * 1_000_000), F.col("at")))
    marked = stored(marked.drop("before"), "funding_bursts")
    # a burst that began on an earlier day is that day's last
    begun = marked.groupBy("funder", "day").agg(F.max("start").alias("start"))
    begun = begun.select("funder", "day", F.max("start").over(earlier).alias("running"))
    so_far = F.max("start").over(within.rowsBetween(W.unboundedPreceding, W.currentRow))
    placed = marked.withColumn("start", so_far).join(begun, ["funder", "day"]).withColumn("start", F.coalesce("start", "running"))
    per_wallet = placed.groupBy("funder", "start", "wallet").agg(F.max("at").alias("last"), F.sum("amount").alias("amount"))
    listed = blacklisted_wallets(blacklist).withColumn("listed", F.lit(True))
    return (
        per_wallet.join(listed, "wallet", "left")
        .groupBy("funder", "start")
        .agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("wallets"), F.sum("amount").alias("amount_usd"), F.count("listed").alias("blacklisted"))
        .where("wallets >= 2")
        .select("funder", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "wallets", "amount_usd", "blacklisted")
    )


def lockstep_wallets(items: DataFrame, window: int = MEETING, min_days: int = MEETING_DAYS) -> DataFrame:
    """Pairs of wallets that repeatedly act on the same chain within ``window`` seconds of each other.

    Time is cut into buckets of one window.  Per wallet and bucket only three times matter: the
    last one before it, any within, and the first one after it.  An item
    therefore meets one row of each other wallet, however often that wallet acts.
    Meetings carry numbers in the order of the addresses, which take far less room.
    """
    finite = F.col("time_at").isNotNull() & ~F.isnan("time_at") & (F.abs("time_at") < float("inf"))
    acts = wallet_items(items).where(finite).select("wallet", "chain_id", "time_at", F.floor(F.col("time_at") / window).alias("bucket"))
    acts = stored(acts, "lockstep_wallets")
    numbers = acts.select("wallet").distinct().orderBy("wallet").withColumn("number", F.monotonically_increasing_id())
    numbers = stored(numbers, "lockstep_wallets")
    acts = acts.join(numbers, "wallet").drop("wallet").withColumnRenamed("number", "wallet")
    active = acts.groupBy("wallet", "chain_id", "bucket").agg(F.min("time_at").alias("first"), F.max("time_at").alias("last"))
    seen_from = F.inline(F.array(*[
        F.struct((F.col("bucket") + step).alias("seen"), F.lit(step == 0).alias("within"), (F.col("last") if step == 1 else none).alias("before"), (F.col("first") if step == -1 else none).alias("after"))
        for none in [F.lit(None).cast("double")] for step in (-1, 0, 1)
    ]))
    others = (
        active.select(F.col("wallet").alias("other"), "chain_id", seen_from)
        .groupBy("other", "chain_id", F.col("seen").alias("bucket"))
        .agg(F.bool_or("within").alias("within"), F.max("before").alias("before"), F.min("after").alias("after"))
    )
    near = F.col("within") | (F.col("time_at") - F.col("before") <= window) | (F.col("after") - F.col("time_at") <= window)
    met = acts.join(others, ["chain_id", "bucket"]).where((F.col("wallet") != F.col("other")) & near)
    own = F.col("wallet") < F.col("other")
    per_day = met.groupBy(F.least("wallet", "other").alias("wallet_a"), F.greatest("wallet", "other").alias("wallet_b"), own.alias("own"), utc_day("time_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    pairs = per_day.groupBy("wallet_a", "wallet_b").agg(
        F.count_if("own").alias("days"), F.sum(F.when(F.col("own"), F.col("n"))).alias("matched_a"), F.sum(F.when(~F.col("own"), F.col("n"))).alias("matched_b")
    ).where(F.col("days") >= min_days)
    for x in ("wallet_a", "wallet_b"):
        pairs = pairs.join(numbers.toDF("address", x), x).drop(x).withColumnRenamed("address", x)
    return pairs.select("wallet_a", "wallet_b", "days", "matched_a", "matched_b")


def action_combinations(items: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Rules "who did these also did that", from the sets of actions that one wallet in ``one_in`` has, with at least half of the wallets agreeing."""
    sets = stored(wallet_items(items).groupBy("wallet").agg(F.collect_set("action").alias("items")), "action_combinations")
    wallets = sets.count()
    if not wallets:
        return sets.select(F.col("items").alias("given"), F.lit("").alias("also"), *[F.lit(0).cast(t).alias(c) for c, t in _RULE]).where("false")
    # half a wallet below the least count, so that rounding can't lose a set that just reaches it
    least = -(-wallets // one_in)
    frequent = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / wallets, minConfidence=0.0).fit(sets).freqItemsets
    frequent = stored(frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("wallets")), "action_combinations")
    rules = frequent.where(F.size("items") > 1).select("items", "wallets", F.explode("items").alias("also"))
    rules = rules.withColumn("given", F.array_remove("items", F.col("also")))
    known = frequent.select(F.col("items").alias("given"), F.col("wallets").alias("with_given"))
    alone = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("also"), F.col("wallets").alias("with_also"))
    confidence = F.col("wallets") / F.col("with_given")
    return (
        rules.join(known, "given").join(alone, "also").where(F.col("wallets") * 2 >= F.col("with_given"))
        .select("given", "also", "wallets", (F.col("wallets") / wallets).alias("support"), confidence.alias("confidence"), (confidence / (F.col("with_also") / wallets)).alias("lift"))
    )


_RULE = [("wallets", "long"), ("support", "double"), ("confidence", "double"), ("lift", "double")]


def partial_scripts(items: DataFrame, one_in: int = ONE_IN, followers: int = FOLLOWERS, min_steps: int = SCRIPT_STEPS) -> DataFrame:
    """Step sequences that many wallets went through in the same order, other steps between them allowed.

    Scripts grow by a step per round.  Of each wallet and script only the earliest place where the
    script can end is kept, and a round looks for the first of every step behind it; no trail is
    gathered in a row.  A script that too few follow isn't grown, since a longer one has no more followers.
    """
    steps = placed_steps(items).select("wallet", "place", F.concat_ws(":", "chain_id", "action").alias("step"))
    steps = stored(steps, "partial_scripts")
    wallets = steps.select("wallet").distinct().count()
    least = max(followers, -(-wallets // one_in))
    common = steps.groupBy("step").agg(F.count_distinct("wallet").alias("wallets")).where(F.col("wallets") >= least)
    steps = stored(steps.join(common.select("step"), "step"), "partial_scripts")
    reached = steps.groupBy("wallet", F.array("step").alias("script")).agg(F.min("place").alias("end"))
    found = None
    length = 1
    while True:
        onward = reached.join(steps, "wallet").where("place > end")
        grown = onward.groupBy("wallet", F.array_append("script", F.col("step")).alias("script")).agg(F.min("place").alias("end"))
        grown = stored(grown, "partial_scripts")
        length += 1
        kept = stored(grown.groupBy("script").agg(F.count(F.lit(1)).alias("wallets")).where(F.col("wallets") >= least), "partial_scripts")
        if length >= min_steps:
            scripts = kept.select("script", F.lit(length).cast("long").alias("steps"), "wallets")
            found = scripts if found is None else found.union(scripts)
        if length >= min_steps and kept.isEmpty():
            return found
        reached = grown.join(kept.select("script"), "script")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, used by the tests.

FUNDING_BURSTS_SQL = f"""
WITH paid AS (
  SELECT lower(trim(funder)) AS funder, lower(trim(wallet)) AS wallet, funded_at, CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS amount
  FROM wallet_funding
  WHERE regexp_full_match(lower(trim(funder)), {ADDRESS_RE}) AND regexp_full_match(lower(trim(wallet)), {ADDRESS_RE})
),
marked AS (
  SELECT *, CASE WHEN funded_at - lag(funded_at) OVER w <= INTERVAL 3600 SECOND THEN 0 ELSE 1 END AS opens
  FROM paid WINDOW w AS (PARTITION BY funder ORDER BY funded_at)
),
placed AS (SELECT *, sum(opens) OVER (PARTITION BY funder ORDER BY funded_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked),
listed AS (SELECT DISTINCT lower(trim(wallet)) AS wallet FROM blacklist)
SELECT funder, min(funded_at) AS started_at, max(funded_at) AS ended_at, count(DISTINCT p.wallet) AS wallets,
  sum(amount) AS amount_usd, count(DISTINCT l.wallet) AS blacklisted
FROM placed p LEFT JOIN listed l ON l.wallet = p.wallet GROUP BY funder, burst HAVING count(DISTINCT p.wallet) >= 2"""

LOCKSTEP_WALLETS_SQL = "WITH " + CLEAN_HISTORY_CTES + """,
acts AS (
  SELECT wallet, chain_id, time_at, row_number() OVER () AS id, CAST(floor(time_at / 86400) AS BIGINT) AS day
  FROM items WHERE wallet IS NOT NULL AND isfinite(time_at)
),
met AS (
  SELECT a.wallet AS wallet_a, b.wallet AS wallet_b, a.id AS item_a, b.id AS item_b, a.day
  FROM acts a JOIN acts b ON a.chain_id = b.chain_id AND a.wallet < b.wallet AND abs(a.time_at - b.time_at) <= 300
)
SELECT wallet_a, wallet_b, count(DISTINCT day) AS days, count(DISTINCT item_a) AS matched_a, count(DISTINCT item_b) AS matched_b
FROM met GROUP BY wallet_a, wallet_b HAVING count(DISTINCT day) >= 2"""
