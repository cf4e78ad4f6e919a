"""Attribution of wallets to automation tools.

A tool is known by the referral address hard-coded in its source.  A wallet is
attributed to every registry row whose source (trimmed, lower-cased) equals the
normalised source of one of its items; tools sharing an address share wallets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses
from ..plans.workspace import stored
from .history import wallet_items
from .screening import SCREENING_CTES, has_allowed_action

# An address token in code: 0x and exactly 40 hex digits, not glued to a word character.
CODE_ADDRESS_PATTERN = r"(?<![0-9A-Za-z_])0x[0-9a-fA-F]{40}(?![0-9A-Za-z_])"


def registry_sources(registry: DataFrame) -> DataFrame:
    """Registry rows with ``source`` normalised."""
    return registry.withColumn("source", addresses.normalize("source"))


def software_by_source(registry: DataFrame) -> DataFrame:
    """Per normalised source: sorted distinct tool names (``source, software``)."""
    return registry_sources(registry).groupBy("source").agg(F.array_sort(F.collect_set("software")).alias("software"))


def wallet_software(items: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per (wallet, software_id) with the wallet's items under that tool's address."""
    per_source = wallet_items(items).groupBy("wallet", "source").agg(F.count(F.lit(1)).alias("items"))
    reg = registry_sources(registry).select("source", "software_id", "software")
    return per_source.join(reg, "source").select("wallet", "software_id", "software", "items")


def attributed_wallets(items: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (wallet, software_id) pairs."""
    sources = wallet_items(items).select("wallet", "source").distinct()
    reg = registry_sources(registry).select("source", "software_id")
    return sources.join(reg, "source").select("wallet", "software_id").distinct()


def software_report(items: DataFrame, registry: DataFrame, short: DataFrame) -> DataFrame:
    """Wallets found and kept per tool, plus a distinct total row with null id and name."""
    kept = short.select("wallet").withColumn("kept", F.lit(True))
    att = attributed_wallets(items, registry).join(kept, "wallet", "left").fillna(False, ["kept"])
    per_tool = att.groupBy("software_id").agg(
        F.count(F.lit(1)).alias("found"), F.count_if("kept").alias("kept")
    )
    tools = registry.select("software_id", "software").join(per_tool, "software_id", "left").select(
        "software_id",
        "software",
        F.coalesce("found", F.lit(0)).cast("long").alias("found"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )
    total = att.select("wallet", "kept").groupBy("wallet").agg(F.bool_or("kept").alias("kept")).agg(
        F.count(F.lit(1)).alias("found"), F.count_if("kept").alias("kept")
    )
    total = total.select(
        F.lit(None).cast("long").alias("software_id"), F.lit(None).cast("string").alias("software"), "found", "kept"
    )
    return tools.unionByName(total)


def drop_reasons(items: DataFrame, registry: DataFrame, profile: DataFrame) -> DataFrame:
    """Per tool (and a null-id total): found wallets split by the first reason they were not kept."""
    reason = (
        F.when(F.col("blacklist") == "listed", "blacklisted")
        .when(F.col("transactions") == 0, "inactive")
        .when(~has_allowed_action(True), "no_allowed_action")
        .otherwise("kept")
    )
    per_wallet = profile.select("wallet", reason.alias("reason"))
    att = attributed_wallets(items, registry).join(per_wallet, "wallet")
    reasons = ["blacklisted", "inactive", "no_allowed_action", "kept"]

    def counts(df):
        return [F.count(F.lit(1)).alias("found")] + [F.count_if(F.col("reason") == r).alias(r) for r in reasons]

    per_tool = att.groupBy("software_id").agg(*counts(att))
    tools = registry.select("software_id").join(per_tool, "software_id", "left").select(
        "software_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["found"] + reasons]
    )
    total = att.select("wallet", "reason").distinct().agg(*counts(att))
    total = total.select(F.lit(None).cast("long").alias("software_id"), "found", *reasons)
    return tools.unionByName(total)


def dedicated_share(items: DataFrame, registry: DataFrame, short: DataFrame) -> DataFrame:
    """Kept wallets attributed to any tool, and those reached through a referral-only address."""
    reg = registry_sources(registry).select("source", F.coalesce("dedicated", F.lit(False)).alias("dedicated"))
    sources = wallet_items(items).select("wallet", "source").distinct().join(short.select("wallet"), "wallet", "left_semi")
    per_wallet = sources.join(reg, "source").groupBy("wallet").agg(F.bool_or("dedicated").alias("dedicated"))
    return per_wallet.agg(
        F.count(F.lit(1)).alias("kept"), F.count_if("dedicated").alias("via_dedicated")
    ).select("kept", "via_dedicated", F.try_divide(F.col("via_dedicated").cast("double"), F.col("kept")).alias("share"))


def source_overlap(items: DataFrame, registry: DataFrame) -> DataFrame:
    """For every tool pair a < b sharing a wallet: shared wallets and wallets only one of them reached.

    Wallets are first grouped by the exact set of tools they reached, so pairs are
    formed once per distinct tool set (weighted by its wallet count), not per wallet.
    """
    att = attributed_wallets(items, registry)
    found = att.groupBy("software_id").agg(F.count(F.lit(1)).alias("found"))
    sets = (
        att.groupBy("wallet")
        .agg(F.array_sort(F.collect_set("software_id")).alias("tools"))
        .where(F.size("tools") >= 2)
        .groupBy("tools")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # members of a set meet in a join, so a wallet that reached many tools fills no single row with pairs
    sets = stored(sets.withColumn("set_id", F.monotonically_increasing_id()), "source_overlap")
    first = sets.select("set_id", "n", F.explode("tools").alias("software_a"))
    second = sets.select("set_id", F.explode("tools").alias("software_b"))
    pairs = first.join(second, "set_id").where("software_a < software_b")
    shared = pairs.groupBy("software_a", "software_b").agg(F.sum("n").alias("shared"))
    fa = found.select(F.col("software_id").alias("software_a"), F.col("found").alias("found_a"))
    fb = found.select(F.col("software_id").alias("software_b"), F.col("found").alias("found_b"))
    return shared.join(fa, "software_a").join(fb, "software_b").select(
        "software_a",
        "software_b",
        F.col("shared").cast("long").alias("shared"),
        (F.col("found_a") - F.col("shared")).cast("long").alias("only_a"),
        (F.col("found_b") - F.col("shared")).cast("long").alias("only_b"),
    )


def registry_coverage(registry: DataFrame, fetch_log: DataFrame, items: DataFrame) -> DataFrame:
    """Per address in the registry, the request log or the history: where it occurs."""
    reg = software_by_source(registry).withColumn("in_registry", F.lit(True))
    log = (
        fetch_log.withColumn("source", addresses.normalize("source"))
        .groupBy("source")
        .agg(F.count_distinct("chain_id").alias("chains_requested"))
        .withColumn("in_fetch_log", F.lit(True))
    )
    hist = items.groupBy("source").agg(F.count(F.lit(1)).alias("items")).withColumn("in_history", F.lit(True))
    joined = reg.join(log, "source", "full_outer").join(hist, "source", "full_outer")
    return joined.select(
        "source",
        F.coalesce("software", F.array().cast("array<string>")).alias("software"),
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce("in_fetch_log", F.lit(False)).alias("in_fetch_log"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
        F.coalesce("chains_requested", F.lit(0)).cast("long").alias("chains_requested"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
    )


def referral_scan(code_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Hard-coded addresses in source files with repository, path and line, marked when registered."""
    lines = code_files.select(
        "repo_url", "path", F.posexplode(F.split("content", "\n")).alias("pos", "line")
    ).where(F.col("line").contains("0x"))
    found = (
        lines.select(
            "repo_url",
            "path",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            F.explode(F.regexp_extract_all("line", F.lit(CODE_ADDRESS_PATTERN), 0)).alias("address"),
        )
        .withColumn("address", F.lower("address"))
        .distinct()
    )
    names = software_by_source(registry).withColumnRenamed("source", "address")
    return found.join(names, "address", "left").select(
        "repo_url",
        "path",
        "line_no",
        "address",
        F.col("software").isNotNull().alias("known"),
        F.coalesce("software", F.array().cast("array<string>")).alias("software"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, used by the tests.

ATTRIBUTION_CTES = SCREENING_CTES + """,
reg AS (SELECT software_id, software, lower(trim(source)) AS source, dedicated FROM software_registry),
names AS (SELECT source, list_sort(list(DISTINCT software)) AS software FROM reg GROUP BY source),
att AS (SELECT DISTINCT i.wallet, r.software_id FROM items i JOIN reg r USING (source) WHERE i.wallet IS NOT NULL)"""

WALLET_SOFTWARE_SQL = "WITH " + ATTRIBUTION_CTES + """
SELECT i.wallet, r.software_id, r.software, count(*) AS items
FROM items i JOIN reg r USING (source) WHERE i.wallet IS NOT NULL
GROUP BY i.wallet, r.software_id, r.software"""

SOFTWARE_REPORT_SQL = "WITH " + ATTRIBUTION_CTES + """
SELECT r.software_id, r.software, count(a.wallet) AS found, count(k.wallet) AS kept
FROM software_registry r LEFT JOIN att a USING (software_id) LEFT JOIN short k ON k.wallet = a.wallet
GROUP BY r.software_id, r.software
UNION ALL
SELECT NULL, NULL, count(DISTINCT a.wallet), count(DISTINCT k.wallet)
FROM att a LEFT JOIN short k USING (wallet)"""

DROP_REASONS_SQL = "WITH " + ATTRIBUTION_CTES + """,
reason AS (
  SELECT wallet, CASE WHEN blacklist = 'listed' THEN 'blacklisted' WHEN transactions = 0 THEN 'inactive'
    WHEN NOT list_has_any(actions, ['mint', 'safeMint', 'swap', 'swapCompact', 'onChainSwaps', '0', 'blank'])
    THEN 'no_allowed_action' ELSE 'kept' END AS reason
  FROM profile
)
SELECT r.software_id, count(a.wallet) AS found, coalesce(count_if(reason = 'blacklisted'), 0) AS blacklisted,
  coalesce(count_if(reason = 'inactive'), 0) AS inactive, coalesce(count_if(reason = 'no_allowed_action'), 0) AS no_allowed_action,
  coalesce(count_if(reason = 'kept'), 0) AS kept
FROM software_registry r LEFT JOIN att a USING (software_id) LEFT JOIN reason USING (wallet)
GROUP BY r.software_id
UNION ALL
SELECT NULL, count(*), count_if(reason = 'blacklisted'), count_if(reason = 'inactive'),
  count_if(reason = 'no_allowed_action'), count_if(reason = 'kept')
FROM (SELECT DISTINCT a.wallet, reason FROM att a JOIN reason USING (wallet))"""

DEDICATED_SHARE_SQL = "WITH " + ATTRIBUTION_CTES + """,
w AS (
  SELECT i.wallet, bool_or(coalesce(r.dedicated, false)) AS d
  FROM (SELECT DISTINCT wallet, source FROM items WHERE wallet IS NOT NULL) i JOIN reg r USING (source)
  WHERE i.wallet IN (SELECT wallet FROM short) GROUP BY i.wallet
)
SELECT count(*) AS kept, count_if(d) AS via_dedicated,
  CASE WHEN count(*) = 0 THEN NULL ELSE count_if(d)::DOUBLE / count(*) END AS share FROM w"""

SOURCE_OVERLAP_SQL = "WITH " + ATTRIBUTION_CTES + """,
found AS (SELECT software_id, count(*) AS n FROM att GROUP BY software_id)
SELECT a.software_id AS software_a, b.software_id AS software_b, count(*) AS shared,
  fa.n - count(*) AS only_a, fb.n - count(*) AS only_b
FROM att a JOIN att b ON a.wallet = b.wallet AND a.software_id < b.software_id
  JOIN found fa ON fa.software_id = a.software_id JOIN found fb ON fb.software_id = b.software_id
GROUP BY a.software_id, b.software_id, fa.n, fb.n"""

REGISTRY_COVERAGE_SQL = "WITH " + ATTRIBUTION_CTES + """,
addr AS (SELECT source FROM reg UNION SELECT lower(trim(source)) FROM fetch_log UNION SELECT source FROM items),
logged AS (SELECT lower(trim(source)) AS source, count(DISTINCT chain_id) AS chains FROM fetch_log GROUP BY 1),
stored AS (SELECT source, count(*) AS n FROM items GROUP BY source)
SELECT a.source, coalesce(n.software, []::VARCHAR[]) AS software,
  a.source IN (SELECT source FROM reg) AS in_registry,
  l.source IS NOT NULL AS in_fetch_log, s.source IS NOT NULL AS in_history,
  coalesce(l.chains, 0)::BIGINT AS chains_requested, coalesce(s.n, 0)::BIGINT AS items
FROM addr a LEFT JOIN names n USING (source) LEFT JOIN logged l USING (source) LEFT JOIN stored s USING (source)"""

# Words of code lines that are exactly an address; equivalent to the token rule above.
REFERRAL_SCAN_SQL = """
WITH reg AS (SELECT software, lower(trim(source)) AS source FROM software_registry),
names AS (SELECT source, list_sort(list(DISTINCT software)) AS software FROM reg GROUP BY source),
lines AS (
  SELECT repo_url, path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
  FROM (SELECT repo_url, path, string_split(content, chr(10)) AS parts FROM code_files)
),
words AS (SELECT repo_url, path, line_no, unnest(regexp_extract_all(line, '[0-9A-Za-z_]+')) AS w FROM lines),
found AS (
  SELECT DISTINCT repo_url, path, CAST(line_no AS INTEGER) AS line_no, lower(w) AS address
  FROM words WHERE regexp_full_match(w, '0x[0-9a-fA-F]{40}')
)
SELECT f.repo_url, f.path, f.line_no, f.address, n.software IS NOT NULL AS known,
  coalesce(n.software, []::VARCHAR[]) AS software
FROM found f LEFT JOIN names n ON n.source = f.address"""
