"""How firm the report's shares are, and how the shortlist's money is spread."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..plans.workspace import stored
from .attribution import registry_sources
from .history import wallet_items
from .screening import SCREENING_CTES

#: Draws that an interval is read from, and its ends.
DRAWS = 10_000
ENDS = (0.025, 0.975)
SEED = 7


def measured_shares(items: DataFrame, registry: DataFrame, short: DataFrame) -> DataFrame:
    """``measure, a, b, wallets``: each share is the sum of ``a`` over that of ``b``; wallets with equal values are counted together."""
    reached = wallet_items(items).join(short.select("wallet"), "wallet", "left_semi")
    has_value = F.col("usd_value").isNotNull() & ~F.isnan("usd_value")
    valued = reached.groupBy("wallet").agg(F.count_if(has_value).alias("a"), F.count(F.lit(1)).alias("b")).select(F.lit("with_value").alias("measure"), "a", "b")
    tools = registry_sources(registry).select("source", F.coalesce("dedicated", F.lit(False)).alias("dedicated"))
    found = reached.select("wallet", "source").distinct().join(tools, "source").groupBy("wallet").agg(F.bool_or("dedicated").cast("long").alias("a"))
    over = F.inline(F.array(*[F.struct(F.lit(f"over_{n}").alias("measure"), (F.col("balance") > n).cast("long").alias("a"), F.lit(1).cast("long").alias("b")) for n in (500, 1000)]))
    rows = valued.union(found.select(F.lit("via_dedicated"), "a", F.lit(1).cast("long"))).union(short.where("balance is not null").select(over))
    return rows.groupBy("measure", "a", "b").agg(F.count(F.lit(1)).alias("wallets"))


def share_certainty(shares: DataFrame, draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """Every share with its 95% interval under random weights of the wallets.

    The weight of a wallet is Poisson-distributed with mean 1, so that of n wallets
    with equal values is Poisson-distributed with mean n and drawn at once: the
    work depends on the number of different values, not of wallets.  Each class of wallets has its
    own seeded generator, and equal input gives equal intervals.
    """

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for measure, a, b, wallets in zip(batch["measure"], batch["a"], batch["b"], batch["wallets"]):
                weights = np.random.default_rng([seed, *measure.encode(), 0, a, b]).poisson(wallets, draws)
                sums.setdefault(measure, np.zeros((2, draws), np.int64))
                sums[measure] += np.outer([a, b], weights)
        for measure, (a, b) in sums.items():
            yield pd.DataFrame({"measure": measure, "draw": np.arange(draws), "a": a, "b": b})

    shares = stored(shares, "share_certainty")
    sums = shares.mapInPandas(drawn, "measure string, draw long, a long, b long").groupBy("measure", "draw").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ends = [F.percentile(F.try_divide("a", "b"), F.lit(end)).alias(name) for name, end in zip(("low", "high"), ENDS)]
    exact = shares.groupBy("measure").agg(F.try_divide(F.sum(F.col("a") * F.col("wallets")), F.sum(F.col("b") * F.col("wallets"))).alias("share"))
    names = shares.sparkSession.createDataFrame([(m,) for m in ("over_500", "over_1000", "via_dedicated", "with_value")], "measure string")
    return names.join(exact, "measure", "left").join(sums.groupBy("measure").agg(*ends), "measure", "left").select("measure", "share", "low", "high")


def balance_concentration(short: DataFrame) -> DataFrame:
    """Per distinct balance: the wallets with at most that much, what they hold together, and the Gini coefficient of all.

    Balances are sorted over all tasks; each sums up its own range, and what the
    ranges before it hold is added from one row per range.
    """
    amount = "decimal(28,2)"
    known = short.where("balance is not null").groupBy("balance").agg(F.count(F.lit(1)).alias("n"))
    known = known.withColumn("held", (F.col("balance") * F.col("n").cast("decimal(18,0)")).cast(amount))
    ranged = stored(stored(known, "balance_concentration").repartitionByRange("balance").withColumn("part", F.spark_partition_id()), "balance_concentration")
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n"), F.sum("held").alias("held"))
    # one row for each task of the sort
    before, every = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1), W.orderBy("part").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    parts = parts.select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"), F.coalesce(F.sum("held").over(before), F.lit(0)).alias("held_before"),
        F.sum("n").over(every).alias("all_wallets"), F.sum("held").over(every).cast("double").alias("all_held"),
    )
    so_far = W.partitionBy("part").orderBy("balance")
    curve = ranged.join(parts, "part").withColumns(
        {"wallets": F.sum("n").over(so_far) + F.col("n_before"), "amount": (F.sum("held").over(so_far) + F.col("held_before")).cast(amount)}
    )
    curve = stored(curve, "balance_concentration")
    # each wallet's distance to all poorer ones
    balance, poorer = F.col("balance").cast("double"), F.col("wallets") - F.col("n")
    distance = F.col("n") * (balance * poorer - (F.col("amount") - F.col("held")).cast("double"))
    gini = curve.agg(F.try_divide(F.sum(distance), F.max("all_wallets") * F.max("all_held")).alias("gini"))
    return curve.join(F.broadcast(gini)).select(
        "balance", "wallets", "amount", (F.col("wallets") / F.col("all_wallets")).alias("wallet_share"),
        F.try_divide(F.col("amount").cast("double"), F.col("all_held")).alias("balance_share"), "gini",
    )


BALANCE_CONCENTRATION_SQL = "WITH " + SCREENING_CTES + """,
known AS (SELECT balance FROM short WHERE balance IS NOT NULL),
gini AS (SELECT avg(abs(a.balance - b.balance)) / nullif(2 * (SELECT avg(balance) FROM known), 0) AS gini FROM known a, known b)
SELECT balance, wallets, amount, wallets / (SELECT count(*) FROM known) AS wallet_share,
  amount / nullif((SELECT sum(balance) FROM known), 0) AS balance_share, gini
FROM (SELECT DISTINCT balance, count(*) OVER w AS wallets, sum(balance) OVER w AS amount FROM known WINDOW w AS (ORDER BY balance)), gini"""
