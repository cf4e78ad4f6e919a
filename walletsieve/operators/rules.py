"""Per-action interaction thresholds.

A rule sheet maps an action to the minimum number of software interactions a
wallet needs.  Rows keep their sheet order in ``rule_no``; for an action listed
twice the later row wins, even when its minimum is empty.  A wallet matches when
any of its actions has a winning rule with a minimum at most the wallet's total
interactions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import unpivot_counts
from .screening import SCREENING_CTES

# Interaction thresholds of the sensitivity reports.
SHORTLIST_THRESHOLDS = [1, 2, 3, 10, 20]
ACTION_THRESHOLDS = [1, 2, 3, 5, 10, 20]


def winning_rules(rules: DataFrame) -> DataFrame:
    """One rule per action: ``action, rule_no, min_interactions`` (NaN read as null)."""
    action = F.when(F.col("action") == "", F.lit("blank")).otherwise(F.col("action"))
    m = F.col("min_interactions")
    return (
        rules.where(F.col("action").isNotNull() & F.col("rule_no").isNotNull())
        .withColumn("action", action)
        .withColumn("min_interactions", F.when(~F.isnan(m), m))
        .groupBy("action")
        .agg(F.max("rule_no").alias("rule_no"), F.max_by("min_interactions", "rule_no").alias("min_interactions"))
    )


def matching_wallets(profile: DataFrame, rules: DataFrame) -> DataFrame:
    """Profile wallets meeting at least one of their actions' winning rules: ``wallet``."""
    won = winning_rules(rules)
    exploded = profile.select("wallet", "interactions", F.explode("actions").alias("action"))
    return (
        exploded.join(won, "action")
        .where(F.col("interactions") >= F.col("min_interactions"))
        .select("wallet")
        .distinct()
    )


def rule_impact(profile: DataFrame, rules: DataFrame) -> DataFrame:
    """Per winning rule: wallets with the action, wallets it admits, wallets only it admits."""
    won = winning_rules(rules)
    exploded = profile.select("wallet", "interactions", F.explode("actions").alias("action"))
    hits = exploded.join(won, "action").withColumn(
        "admits", F.coalesce(F.col("interactions") >= F.col("min_interactions"), F.lit(False))
    )
    per_wallet = hits.groupBy("wallet").agg(F.count_if("admits").alias("n_admitting"))
    per_rule = (
        hits.join(per_wallet, "wallet")
        .groupBy("action")
        .agg(
            F.count(F.lit(1)).alias("with_action"),
            F.count_if("admits").alias("admitted"),
            F.count_if(F.col("admits") & (F.col("n_admitting") == 1)).alias("only_this"),
        )
    )
    return won.join(per_rule, "action", "left").select(
        "action",
        "rule_no",
        "min_interactions",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("with_action", "admitted", "only_this")],
    )


def threshold_sweep(short: DataFrame, thresholds=SHORTLIST_THRESHOLDS) -> DataFrame:
    """Shortlisted wallets with at least each threshold of interactions: ``threshold, wallets``."""
    counts = short.agg(*[F.count_if(F.col("interactions") >= t).alias(f"t{t}") for t in thresholds])
    return unpivot_counts(counts, [(t, f"t{t}") for t in thresholds], "threshold", "wallets", "int")


def action_threshold_sweep(profile: DataFrame, thresholds=ACTION_THRESHOLDS) -> DataFrame:
    """Per (action, threshold): wallets with that action reaching the threshold; zeros kept."""
    exploded = profile.select("interactions", F.explode("actions").alias("action"))
    counts = exploded.groupBy("action").agg(
        *[F.count_if(F.col("interactions") >= t).alias(f"t{t}") for t in thresholds]
    )
    return unpivot_counts(counts, [(t, f"t{t}") for t in thresholds], "threshold", "wallets", "int")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, used by the tests.

RULES_CTES = SCREENING_CTES + """,
won AS (
  SELECT action, max(rule_no) AS rule_no,
    arg_max_null(CASE WHEN isnan(min_interactions) THEN NULL ELSE min_interactions END, rule_no) AS min_interactions
  FROM (SELECT CASE WHEN action = '' THEN 'blank' ELSE action END AS action, rule_no, min_interactions
        FROM action_rules WHERE action IS NOT NULL AND rule_no IS NOT NULL)
  GROUP BY action
)"""

MATCHING_WALLETS_SQL = "WITH " + RULES_CTES + """
SELECT wallet FROM profile p
WHERE EXISTS (SELECT 1 FROM won w WHERE list_contains(p.actions, w.action) AND p.interactions >= w.min_interactions)"""

RULE_IMPACT_SQL = "WITH " + RULES_CTES + """,
hits AS (
  SELECT p.wallet, w.action, coalesce(p.interactions >= w.min_interactions, false) AS admits
  FROM (SELECT wallet, interactions, unnest(actions) AS action FROM profile) p JOIN won w USING (action)
),
n_admitting AS (SELECT wallet, count_if(admits) AS n FROM hits GROUP BY wallet)
SELECT w.action, w.rule_no, w.min_interactions, count(h.wallet) AS with_action,
  coalesce(count_if(h.admits), 0) AS admitted, coalesce(count_if(h.admits AND a.n = 1), 0) AS only_this
FROM won w LEFT JOIN hits h USING (action) LEFT JOIN n_admitting a USING (wallet)
GROUP BY w.action, w.rule_no, w.min_interactions"""

ACTION_THRESHOLD_SWEEP_SQL = "WITH " + SCREENING_CTES + """
SELECT action, CAST(t.threshold AS INTEGER) AS threshold, count_if(interactions >= t.threshold) AS wallets
FROM (SELECT interactions, unnest(actions) AS action FROM per_wallet) a,
     (VALUES (1), (2), (3), (5), (10), (20)) t(threshold)
GROUP BY action, t.threshold"""

THRESHOLD_SWEEP_SQL = "WITH " + SCREENING_CTES + """
SELECT CAST(t.threshold AS INTEGER) AS threshold, count(s.wallet) AS wallets
FROM (VALUES (1), (2), (3), (10), (20)) t(threshold) LEFT JOIN short s ON s.interactions >= t.threshold
GROUP BY t.threshold"""
