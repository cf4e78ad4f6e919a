"""Checks of the raw download and of the protocol inputs.

The history download pages through each (source, chain) stream 20 items at a
time.  A short or empty page ends a stream; an error or a stopped run leaves it
unfinished, and a later run may fetch it again.  These operators audit the
request log against the stored items, plan a resume, measure dirt in the raw
history, and load the blacklist and snapshot with invalid rows set aside.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses
from .history import CLEAN_HISTORY_CTES, decode_items

PAGE_SIZE = 20
RAW_HISTORY_COLUMNS = [
    "tx_hash", "source", "chain_id", "time_at", "cate_id", "project_id", "tx", "usd_value", "request_id", "fetched_at",
]


def last_requests(fetch_log: DataFrame) -> DataFrame:
    """Per stream (source and chain as written): its last request and whether the stream finished."""
    last = F.max_by(
        F.struct("request_id", "status", "n_items", "start_time"), F.struct("requested_at", "request_id")
    )
    return (
        fetch_log.groupBy("source", "chain_id")
        .agg(last.alias("last"))
        .select(
            "source",
            "chain_id",
            F.col("last.request_id").alias("last_request"),
            F.col("last.status").alias("last_status"),
            F.col("last.n_items").alias("last_items"),
            F.col("last.start_time").alias("last_start"),
        )
        .withColumn(
            "complete",
            F.coalesce((F.col("last_status") == 200) & (F.col("last_items") < PAGE_SIZE), F.lit(False)),
        )
    )


def fetch_audit(fetch_log: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Per stream: requests, errors, runs, items logged versus stored, finished and empty flags."""
    stored = raw_items.groupBy("request_id").agg(F.count(F.lit(1)).alias("stored"))
    ok = F.col("status") == 200
    per = (
        fetch_log.join(stored, "request_id", "left")
        .groupBy("source", "chain_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(~ok).alias("errors"),
            F.count_distinct("run_no").alias("runs"),
            F.coalesce(F.sum(F.when(ok, F.col("n_items"))), F.lit(0)).cast("long").alias("items_logged"),
            F.coalesce(F.sum("stored"), F.lit(0)).cast("long").alias("items_stored"),
            F.count_if(ok & (F.coalesce("n_items", F.lit(0)) != F.coalesce("stored", F.lit(0)))).alias(
                "mismatched_requests"
            ),
        )
    )
    done = last_requests(fetch_log).select("source", "chain_id", "complete")
    return per.join(done, ["source", "chain_id"]).withColumn(
        "empty", F.col("complete") & (F.col("items_logged") == 0)
    )


def resume_plan(fetch_log: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Unfinished streams with the cursor to resume from (null: start again from page 1)."""
    pending = last_requests(fetch_log).where(~F.col("complete"))
    first_time = (
        raw_items.join(pending.select(F.col("last_request").alias("request_id")), "request_id", "left_semi")
        .groupBy("request_id")
        .agg(F.min("time_at").alias("t"))
    )
    return pending.join(first_time, pending["last_request"] == first_time["request_id"], "left").select(
        "source",
        "chain_id",
        "last_status",
        F.when(F.col("last_status") != 200, F.col("last_start"))
        .otherwise(F.floor("t").cast("long"))
        .alias("resume_from"),
    )


def history_quality(raw_items: DataFrame) -> DataFrame:
    """Per (source, chain): rows, items, exact repeats, refetches, missing or unreadable tx, senders."""
    # distinct whole rows with their multiplicity; decoding runs once per distinct row
    rows = raw_items.groupBy(*RAW_HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    d = decode_items(rows)
    c = F.col("c")
    per_item = (
        d.withColumns(
            {
                "null_tx": F.col("tx").isNull(),
                "unreadable": F.col("tx").isNotNull() & ~F.col("tx_ok"),
                "no_wallet": F.col("tx").isNotNull() & F.col("tx_ok") & F.col("wallet").isNull(),
                "self": F.coalesce(F.col("wallet") == F.col("source"), F.lit(False)),
            }
        )
        .groupBy("source", "chain_id", "tx_hash")
        .agg(
            F.sum(c).alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("request_id").alias("requests"),
            *[F.sum(F.when(F.col(f), c).otherwise(0)).alias(f) for f in ("null_tx", "unreadable", "no_wallet", "self")],
        )
    )
    return per_item.groupBy("source", "chain_id").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("requests") > 1).alias("refetched"),
        F.sum("null_tx").cast("long").alias("null_tx"),
        F.sum("unreadable").cast("long").alias("unreadable_tx"),
        F.sum("no_wallet").cast("long").alias("no_wallet"),
        F.sum("self").cast("long").alias("self_rows"),
    )


def blacklist_table(blacklist: DataFrame) -> DataFrame:
    """One row per distinct valid address: sorted lists naming it and its row count."""
    return (
        blacklist.withColumn("wallet", addresses.clean("wallet"))
        .where(F.col("wallet").isNotNull())
        .groupBy("wallet")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"), F.count(F.lit(1)).alias("listings"))
    )


def blacklist_rejects(blacklist: DataFrame) -> DataFrame:
    """Blacklist rows whose value is null or not an address, raw value kept."""
    return blacklist.where(addresses.clean("wallet").isNull()).select(
        F.col("wallet").alias("raw_wallet"), "list_name"
    )


SNAPSHOT_COLUMNS = ["snap_tx", "sender_wallet", "source_chain", "destination_chain", "project", "sent_at", "amount_usd"]


def snapshot_table(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with a valid sender, sender normalised; repeated rows stay."""
    return (
        snapshot.withColumn("sender_wallet", addresses.clean("sender_wallet"))
        .where(F.col("sender_wallet").isNotNull())
        .select(*SNAPSHOT_COLUMNS)
    )


def snapshot_rejects(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows without a valid sender, as read."""
    return snapshot.where(addresses.clean("sender_wallet").isNull())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results, used by the tests.

LAST_REQUEST_CTE = """
last_req AS (
  SELECT source, chain_id, request_id AS last_request, status AS last_status, start_time AS last_start,
    coalesce(status = 200 AND n_items < 20, false) AS complete
  FROM (SELECT *, row_number() OVER (PARTITION BY source, chain_id ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM fetch_log) WHERE rn = 1
)"""

FETCH_AUDIT_SQL = "WITH " + LAST_REQUEST_CTE + """,
stored AS (SELECT request_id, count(*) AS stored FROM history_items GROUP BY request_id),
per AS (
  SELECT f.source, f.chain_id, count(*) AS requests, count_if(status <> 200) AS errors,
    count(DISTINCT run_no) AS runs,
    coalesce(sum(n_items) FILTER (WHERE status = 200), 0)::BIGINT AS items_logged,
    coalesce(sum(stored), 0)::BIGINT AS items_stored,
    count_if(status = 200 AND coalesce(n_items, 0) <> coalesce(stored, 0)) AS mismatched_requests
  FROM fetch_log f LEFT JOIN stored USING (request_id) GROUP BY f.source, f.chain_id
)
SELECT p.*, l.complete, l.complete AND p.items_logged = 0 AS empty
FROM per p JOIN last_req l USING (source, chain_id)"""

HISTORY_RESUME_PLAN_SQL = "WITH " + LAST_REQUEST_CTE + """
SELECT source, chain_id, last_status,
  CASE WHEN last_status <> 200 THEN last_start
       ELSE (SELECT CAST(floor(min(time_at)) AS BIGINT) FROM history_items h WHERE h.request_id = l.last_request)
  END AS resume_from
FROM last_req l WHERE NOT complete"""

HISTORY_QUALITY_SQL = "WITH " + CLEAN_HISTORY_CTES + """,
distinct_rows AS (
  SELECT lower(trim(source)) AS source, chain_id, tx_hash, count(*) AS n FROM (SELECT DISTINCT * FROM history_items)
  GROUP BY ALL
),
per_item AS (
  SELECT source, chain_id, tx_hash, count(*) AS rows, count(DISTINCT request_id) AS requests,
    count_if(tx_null) AS null_tx, count_if(NOT tx_null AND NOT tx_ok) AS unreadable,
    count_if(NOT tx_null AND tx_ok AND wallet IS NULL) AS no_wallet, count_if(wallet = source) AS self_rows
  FROM decoded_items GROUP BY ALL
)
SELECT p.source, p.chain_id, sum(rows)::BIGINT AS raw_rows, count(*) AS items,
  sum(rows - d.n)::BIGINT AS exact_repeats, count_if(requests > 1) AS refetched,
  sum(null_tx)::BIGINT AS null_tx, sum(unreadable)::BIGINT AS unreadable_tx,
  sum(no_wallet)::BIGINT AS no_wallet, sum(self_rows)::BIGINT AS self_rows
FROM per_item p JOIN distinct_rows d USING (source, chain_id, tx_hash)
GROUP BY p.source, p.chain_id"""
