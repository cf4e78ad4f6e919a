"""Matching of values that are not quite equal: addresses cut short, and labels under differing spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses
from ..plans.workspace import stored
from .history import wallet_items
from .screening import ADDRESS_RE, SCREENING_CTES, latest_labels, snapshot_counts

#: Characters after which hardly any other address starts alike; longer entries are found through these.
SEED = 10
#: Labels are similar if they share at least this part of their grams, as numerator and denominator.
SIMILAR = (4, 5)
#: Characters in a gram.
GRAM = 3


def known_wallets(items: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct senders of the history and the snapshot."""
    return wallet_items(items).select("wallet").union(snapshot_counts(snapshot).select("wallet")).distinct()


def blacklist_completion(blacklist: DataFrame, known: DataFrame, reported: DataFrame) -> DataFrame:
    """Blacklist entries that were cut short, completed where exactly one known wallet starts with them.

    Entries and wallets meet on equal starts, of the entry's own length or ``SEED``
    characters if it is longer, so every wallet takes part with few keys.
    """
    short = addresses.normalize("wallet")
    entries = blacklist.select(short.alias("entry")).where(F.col("entry").rlike("^0x[0-9a-f]{1,39}$")).distinct()
    keyed = entries.withColumn("key", F.substring("entry", 1, SEED))
    starts = F.explode(F.array(*[F.substring("wallet", 1, n) for n in range(3, SEED + 1)]))
    found = keyed.join(known.select("wallet", starts.alias("key")), "key").where(F.col("wallet").startswith(F.col("entry")))
    counted = found.groupBy("entry").agg(F.count(F.lit(1)).alias("matches"), F.min("wallet").alias("wallet"))
    completed = entries.join(counted, "entry", "left").select(
        "entry", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), F.when(F.col("matches") == 1, F.col("wallet")).alias("wallet")
    )
    marked = completed.join(reported.select("wallet", F.lit(True).alias("reported")), "wallet", "left")
    return marked.select("entry", "matches", "wallet", F.when(F.col("wallet").isNotNull(), F.coalesce("reported", F.lit(False))).alias("reported"))


def _gram_code(gram: F.Column) -> F.Column:
    """The characters of ``gram`` as one number, 21 bits each; negative for fewer than ``GRAM``."""
    code = F.lit(0).cast("long")
    for i in range(GRAM):
        code = F.shiftleft(code, 21).bitwiseOR(F.ascii(F.substring(gram, i + 1, 1)).cast("long"))
    return F.when(F.length(gram) < GRAM, -code - F.length(gram)).otherwise(code)


def similar_labels(labels: DataFrame) -> DataFrame:
    """Pairs of current labels that are nearly the same text.

    Two sets that share four fifths of their grams share one among the rarest few of each,
    so labels only meet on those.  Both bring all their grams along and are compared in full
    where they meet on the first rare gram they share, so no list of candidates is ever held.
    """
    part, whole = SIMILAR
    text = F.btrim(F.regexp_replace(F.lower("label"), r"(?U)\s+", " "), F.lit(" "))
    texts = latest_labels(labels).select(text.alias("text")).where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("wallets"))
    pieces = F.transform(F.sequence(F.lit(1), F.length("text") - GRAM + 1), lambda i: _gram_code(F.substring("text", i, F.lit(GRAM))))
    grams = F.when(F.length("text") < GRAM, F.array(_gram_code(F.col("text")))).otherwise(F.array_distinct(pieces))
    each = stored(texts.select("text", "wallets", F.explode(grams).alias("gram")), "similar_labels")

    common = each.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    ordered = each.join(common, "gram").groupBy("text", "wallets").agg(F.sort_array(F.collect_list(F.struct("n", "gram")))["gram"].alias("grams"))
    size = F.size("grams")
    ordered = stored(ordered.withColumn("rare", F.slice("grams", 1, (size - F.ceil(size * part / whole) + 1).cast("int"))), "similar_labels")
    # a fixed number of parts, as few small rows can make very many pairs
    parts = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ordered.select("*", F.explode("rare").alias("gram")).repartition(parts, "gram")
    a, b = (keys.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in ordered.columns]) for x in "ab")

    size_a, size_b = F.size("grams_a"), F.size("grams_b")
    near_size = (size_a * whole >= size_b * part) & (size_b * whole >= size_a * part)
    first_met = F.get(F.array_intersect("rare_a", "rare_b"), 0) == F.col("gram")
    met = a.join(b, "gram").where((F.col("text_a") < F.col("text_b")) & near_size & first_met)
    shared = met.withColumn("shared", F.size(F.array_intersect("grams_a", "grams_b")))
    shared = shared.withColumn("either", size_a + size_b - F.col("shared"))
    return shared.where(F.col("shared") * whole >= F.col("either") * part).select(
        F.col("text_a").alias("label_a"), F.col("text_b").alias("label_b"),
        (F.col("shared") / F.col("either")).alias("similarity"), (F.col("wallets_a") + F.col("wallets_b")).alias("wallets"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, used by the tests.

BLACKLIST_COMPLETION_SQL = "WITH " + SCREENING_CTES + f""",
entries AS (SELECT DISTINCT lower(trim(wallet)) AS entry FROM blacklist WHERE regexp_full_match(lower(trim(wallet)), '0x[0-9a-f]{{1,39}}')),
known AS (
  SELECT wallet FROM items WHERE wallet IS NOT NULL
  UNION SELECT lower(trim(sender_wallet)) FROM snapshot WHERE regexp_full_match(lower(trim(sender_wallet)), {ADDRESS_RE})
),
counted AS (
  SELECT entry, count(wallet) AS matches, CASE WHEN count(wallet) = 1 THEN min(wallet) END AS wallet
  FROM entries LEFT JOIN known ON starts_with(wallet, entry) GROUP BY entry
)
SELECT entry, matches, wallet, CASE WHEN wallet IS NOT NULL THEN wallet IN (SELECT wallet FROM short) END AS reported FROM counted"""

SIMILAR_LABELS_SQL = "WITH " + SCREENING_CTES + r""",
texts AS (
  SELECT text, count(*) AS wallets FROM (SELECT trim(regexp_replace(lower(label), '[\s\x{0085}\p{Z}]+', ' ', 'g')) AS text FROM lab)
  WHERE text <> '' GROUP BY text
),
grams AS (
  SELECT text, wallets, CASE WHEN length(text) < 3 THEN [text]
    ELSE list_distinct(list_transform(range(1, length(text) - 1), lambda i: substring(text, i, 3))) END AS g
  FROM texts
),
pairs AS (
  SELECT a.text AS label_a, b.text AS label_b, a.wallets + b.wallets AS wallets, len(list_intersect(a.g, b.g)) AS shared, len(a.g) + len(b.g) AS total
  FROM grams a JOIN grams b ON a.text < b.text
)
SELECT label_a, label_b, shared / (total - shared) AS similarity, wallets FROM pairs WHERE shared * 5 >= (total - shared) * 4"""
