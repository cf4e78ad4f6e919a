"""Approximate answers with bounded memory.

* Distinct wallets per stream use HyperLogLog++ (``approx_count_distinct``).
* Balance quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``).
* Heavy senders use a frequent-items summary (``approx_top_k``): one pass, and a
  summary of fixed size from each task, however many wallets there are.
* Tool overlap uses one-permutation MinHash: every (wallet, tool) pair is
  hashed once, the hash picks one of ``bins`` bins, and each tool keeps the
  smallest hash per bin.  A tool's signature is at most ``bins`` rows however
  many wallets it has, and Jaccard similarity is estimated from the bins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .history import wallet_items

# Registers of the distinct sketch as a power of two: an error below 1%, and exact for small sets.
DISTINCT_SKETCH_BITS = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# Share of all wallet items that makes a heavy sender; reported between the two bounds.
HEAVY_SHARE = 0.005
HEAVY_FLOOR = 0.0045
# Wallets that the summary follows; counts are off by at most about 3 / this of all items.
TRACKED_WALLETS = 12_000
MINHASH_BINS = 4096
MINHASH_SEED = 0x5EED
# Pairs are reported from this estimated similarity upwards.
OVERLAP_REPORT_FROM = 0.06


def approx_distinct_wallets(items: DataFrame, size_bits: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Estimated distinct wallets per (source, chain) that has items with a wallet."""
    return (
        wallet_items(items)
        .groupBy("source", "chain_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("wallet", F.lit(size_bits))).cast("double").alias("wallets_approx"))
    )


def approx_balance_quantiles(short: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate balance quantiles of wallets with a known balance; null when there are none."""
    q = F.percentile_approx(F.col("balance").cast("double"), list(quantiles), accuracy)
    return short.where(F.col("balance").isNotNull()).agg(q.alias("b")).select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.coalesce("b", F.array_repeat(F.lit(None).cast("double"), len(quantiles))).alias("balance"))
        )
    ).select(F.col("quantile").cast("double"), F.col("balance").cast("double"))


def heavy_senders(items: DataFrame, share: float = HEAVY_SHARE, floor: float = HEAVY_FLOOR) -> DataFrame:
    """Wallets sending at least ``floor`` of all wallet items (so every one above ``share``)."""
    least = min(share, floor)
    # at most 1 / least wallets can reach the share; the rest is room for overestimated ones
    most = F.expr(f"approx_top_k(wallet, {int(2 / least)}, {max(TRACKED_WALLETS, int(2 / least))})")
    summary = wallet_items(items).agg(F.count(F.lit(1)).alias("total"), most.alias("most"))
    found = summary.select("total", F.inline("most").alias("wallet", "items_approx"))
    return found.where(F.col("items_approx") >= least * F.col("total")).select("wallet", F.col("items_approx").cast("long"))


def minhash_bins(pairs: DataFrame, key: str, bins: int = MINHASH_BINS, seed: int = MINHASH_SEED) -> DataFrame:
    """One-permutation MinHash of the wallet sets of ``key``: ``key, bin, h`` (smallest hash per bin)."""
    h = F.xxhash64(F.lit(seed), F.col("wallet"))
    return (
        pairs.select(key, h.alias("h"))
        .withColumn("bin", F.pmod(F.col("h"), F.lit(bins)).cast("int"))
        .groupBy(key, "bin")
        .agg(F.min("h").alias("h"))
    )


def approx_overlap(pairs: DataFrame, key: str = "software_id", bins: int = MINHASH_BINS, report_from: float = OVERLAP_REPORT_FROM) -> DataFrame:
    """Estimated Jaccard similarity of the wallet sets of every pair ``a < b`` of ``key``.

    ``pairs`` holds distinct ``(wallet, key)``.  Candidate pairs share at least
    one bin minimum (a shared wallet); the estimate is the number of bins whose
    minima agree over the number of bins filled in either set.
    """
    sig = minhash_bins(pairs, key, bins).checkpoint(eager=True)
    a = sig.select(F.col(key).alias("a"), "bin", "h")
    b = sig.select(F.col(key).alias("b"), "bin", "h")
    matches = a.join(b, ["bin", "h"]).where(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_match")
    )
    filled = sig.groupBy(key).agg(F.array_sort(F.collect_list("bin")).alias("bins"))
    fa = filled.select(F.col(key).alias("a"), F.col("bins").alias("bins_a"))
    fb = filled.select(F.col(key).alias("b"), F.col("bins").alias("bins_b"))
    est = (
        matches.join(fa, "a")
        .join(fb, "b")
        .select(
            F.col("a").alias("software_a"),
            F.col("b").alias("software_b"),
            (
                F.col("n_match")
                / (F.size("bins_a") + F.size("bins_b") - F.size(F.array_intersect("bins_a", "bins_b")))
            ).alias("jaccard_approx"),
        )
    )
    return est.where(F.col("jaccard_approx") >= report_from)
