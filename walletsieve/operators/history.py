"""Clean history: one row per item with its decoded sender wallet and action.

The download repeats items: a page boundary can return an item twice, a failed
chain is fetched again days later, and some rows are exact copies.  An item is a
distinct ``(source, chain_id, tx_hash)`` with the source trimmed and
lower-cased; the copy fetched first (ties: smaller request id) represents it.

Decoding is most of the work.  The rows are dealt by item key before it, so that all
tasks share it however few row groups the files have; de-duplication needs no other shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses, txrecord

ITEM_KEY = ["source", "chain_id", "tx_hash"]
HISTORY_COLUMNS = ["source", "chain_id", "tx_hash", "time_at", "wallet", "action", "project_id", "usd_value", "tx_ok"]

# Actions of swap-type calls; items without a name ('blank') are swaps of one tool.
SWAP_ACTIONS = ["swap", "swapCompact", "onChainSwaps", "blank"]
# Actions that move funds to another wallet named first in the call parameters.
TRANSFER_ACTIONS = ["relay", "bridge"]


def decode_items(raw: DataFrame, with_recipient: bool = False, normalize_source: bool = True) -> DataFrame:
    """Raw items plus ``source`` normalised, ``wallet``, ``action``, ``tx_ok`` (and ``recipient``)."""
    out = raw.withColumn("_d", txrecord.decode(F.col("tx")))
    if normalize_source:
        out = out.withColumn("source", addresses.normalize("source"))
    out = out.withColumns(
        {
            "wallet": txrecord.wallet_of(F.col("_d")),
            "action": txrecord.action_of(F.col("tx"), F.col("_d")),
            "tx_ok": F.col("_d.ok"),
        }
    )
    if with_recipient:
        out = out.withColumn(
            "recipient",
            F.when(F.col("action").isin(TRANSFER_ACTIONS), txrecord.recipient_of(F.col("_d"))),
        )
    return out.drop("_d")


def clean_items(raw: DataFrame, with_recipient: bool = False, with_fetch_order: bool = False) -> DataFrame:
    """One row per item (see module doc) with the ``history_load`` columns.

    ``with_fetch_order`` keeps the chosen copy's ``fetched_at`` and
    ``request_id``, which incremental loads compare against later copies.
    """
    dealt = raw.withColumn("source", addresses.normalize("source")).repartition(*ITEM_KEY)
    return _first_of_dealt(decode_items(dealt, with_recipient, normalize_source=False), with_recipient, with_fetch_order)


def first_copies(decoded: DataFrame, with_recipient: bool = False, with_fetch_order: bool = False) -> DataFrame:
    """As :func:`clean_items`, from rows that are decoded already."""
    needed = [c for c in decoded.columns if c not in ("tx", "cate_id")]
    return _first_of_dealt(decoded.select(*needed).repartition(*ITEM_KEY), with_recipient, with_fetch_order)


def _first_of_dealt(decoded: DataFrame, with_recipient: bool, with_fetch_order: bool) -> DataFrame:
    """The first copy of each item, from decoded rows that are partitioned by item key."""
    carried = ["time_at", "wallet", "action", "project_id", "usd_value", "tx_ok"]
    if with_recipient:
        carried.append("recipient")
    if with_fetch_order:
        carried += ["fetched_at", "request_id"]
    first = F.min_by(F.struct(*carried), F.struct("fetched_at", "request_id")).alias("first")
    # sorted by the hash first, which differs in nearly all rows, so that few comparisons look further
    out = decoded.groupBy("tx_hash", "source", "chain_id").agg(first).select(*ITEM_KEY, "first.*")
    extra = (["recipient"] if with_recipient else []) + (["fetched_at", "request_id"] if with_fetch_order else [])
    return out.select(*HISTORY_COLUMNS, *extra)


def unreadable_items(raw: DataFrame) -> DataFrame:
    """Raw rows whose transaction text is present but not one readable record."""
    # only the few texts that the quick check leaves open are decoded
    return raw.where(~txrecord.is_flat_record(F.col("tx")) & ~txrecord.decode(F.col("tx"))["ok"])


def wallet_items(items: DataFrame) -> DataFrame:
    """Items that have a sender wallet."""
    return items.where(F.col("wallet").isNotNull())


def utc_day(seconds) -> F.Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))


def utc_timestamp(seconds) -> F.Column:
    """Epoch seconds as a timestamp rounded to the microsecond."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_micros(F.round(c * F.lit(1000000)).cast("long"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the input tables, used by the tests.
# The transaction text is split into literals and bare runs with the same token
# rule, literals are re-quoted as JSON strings and the JSON reader decides.

CLEAN_HISTORY_CTES = r"""
hist_tokens AS (
  SELECT h.*, regexp_extract_all(tx, '''[^''\\]*(?:\\.[^''\\]*)*''|"[^"\\]*(?:\\.[^"\\]*)*"|[^''"]+') AS toks
  FROM history_items h
),
hist_json AS (
  SELECT *,
    array_to_string(list_transform(toks, lambda t:
      CASE WHEN t[1] = '''' THEN '"' || replace(replace(replace(t[2:-2], '\"', '"'), '"', '\"'), '\''', '''') || '"'
           WHEN t[1] = '"' THEN t
           ELSE regexp_replace(regexp_replace(regexp_replace(t, '\bNone\b', 'null', 'g'),
                '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g')
      END), '') AS j,
    length(array_to_string(toks, '')) = length(tx) AS balanced
  FROM hist_tokens
),
hist_ok AS (
  SELECT *, tx IS NULL OR coalesce(balanced AND starts_with(trim(tx), '{') AND ends_with(trim(tx), '}')
            AND CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END, false) AS ok
  FROM hist_json
),
hist_fields AS (
  SELECT *,
    CASE WHEN ok AND tx IS NOT NULL THEN json_extract_string(j, '$.from_addr') END AS fa,
    CASE WHEN ok AND tx IS NOT NULL THEN json_extract_string(j, '$.name') END AS nm,
    CASE WHEN ok AND tx IS NOT NULL THEN json_extract_string(j, '$.params[0]') END AS p0
  FROM hist_ok
),
decoded_items AS (
  SELECT lower(trim(source)) AS source, chain_id, tx_hash, time_at, project_id, usd_value, fetched_at, request_id,
    CASE WHEN regexp_full_match(lower(trim(fa)), '0x[0-9a-f]{40}') THEN lower(trim(fa)) END AS wallet,
    CASE WHEN tx IS NOT NULL AND ok THEN CASE WHEN nm IS NULL OR nm = '' THEN 'blank' ELSE nm END END AS action,
    ok AS tx_ok, tx IS NULL AS tx_null,
    CASE WHEN regexp_full_match(lower(trim(p0)), '0x[0-9a-f]{40}') THEN lower(trim(p0)) END AS param0
  FROM hist_fields
),
items_all AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, chain_id, tx_hash ORDER BY fetched_at, request_id) AS rn
    FROM decoded_items) WHERE rn = 1
),
items AS (
  SELECT source, chain_id, tx_hash, time_at, wallet, action, project_id, usd_value, tx_ok FROM items_all
)"""

HISTORY_LOAD_SQL = "WITH " + CLEAN_HISTORY_CTES + "\nSELECT * FROM items"

# The raw table itself, for jobs that write it out and read it back unchanged.
RAW_HISTORY_SQL = """
SELECT tx_hash, source, chain_id, time_at, cate_id, project_id, tx, usd_value, request_id, fetched_at
FROM history_items"""

# Raw rows without the fetch time, as history pages carry them.
FLAT_HISTORY_SQL = """
SELECT tx_hash, source, chain_id, time_at, cate_id, project_id, tx, usd_value, request_id FROM history_items"""
