"""Download of histories page by page, from any service that a function can ask.

A stream is the history of one referral address on one chain, newest items first.
Every request names the time to continue from; a page with fewer items than asked for ends
the stream.  Streams are dealt over a few tasks, since the service, not the
cluster, sets the pace, and pages are handed on in groups of bounded size, so a long stream
needs no more memory than a short one.

The pages carry both results: the request log and the items.  What the log shows as
unfinished can be continued later from the time where it stopped.
"""

import datetime
import itertools
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pages import ITEM_SCHEMA, PAGE_SCHEMA

#: Chains that referral addresses are looked up on, by the service's short codes.
CHAINS = [
    "eth", "linea", "manta", "blast", "era", "base", "matic", "op", "arb", "scrl", "mobm", "zora",
    "mode", "zklink", "bsc", "celo", "zeta", "dym", "nova", "avax", "mnt", "ftm", "btt",
]
#: Items on a full page.
PAGE_ITEMS = 20
#: Streams that are read at the same time.
AT_ONCE = 5
#: Attempts at a request that fails without an answer, and the seconds between them.
ATTEMPTS = 5
PAUSE = 60.0
#: Pages handed on together; a message to Spark for each would take longer than the page itself.
PAGES_TOGETHER = 500

_ITEMS = PAGE_SCHEMA["history_list"].dataType.simpleString()
_PAGES = f"source string, chain_id string, page_no int, start_time long, status int, requested_at timestamp, history_list {_ITEMS}"
_ITEM = pa.struct([(f.name, pa.float64() if f.dataType == T.DoubleType() else pa.string()) for f in ITEM_SCHEMA])
_COLUMNS = pa.schema(
    [
        ("source", pa.string()), ("chain_id", pa.string()), ("page_no", pa.int32()), ("start_time", pa.int64()),
        ("status", pa.int32()), ("requested_at", pa.timestamp("us", "UTC")), ("history_list", pa.list_(_ITEM)),
    ]
)

#: ``(source, chain_id, start_time, count) -> (status, items)``; ``start_time`` is None for the newest page.
GetPage = Callable[[str, str, int | None, int], tuple[int, list[dict]]]


def streams(registry: DataFrame, chains: list[str] = CHAINS) -> DataFrame:
    """``source, chain_id, start_time`` of every stream that the registry's addresses have, from the start."""
    chain = F.explode(F.array(*map(F.lit, chains)))
    return registry.select("source").distinct().select("source", chain.alias("chain_id"), F.lit(None).cast("long").alias("start_time"))


def _ask(get_page: GetPage, request: tuple, attempts: int, pause: float) -> tuple[int | None, list[dict]]:
    """The answer, or no status after the last attempt; a failed request must not cost the pages before it."""
    for left in reversed(range(attempts)):
        try:
            return get_page(*request)
        except Exception:  # whatever the caller's client raises
            if left:
                time.sleep(pause)
    return None, []


def fetch_pages(todo: DataFrame, get_page: GetPage, page_items: int = PAGE_ITEMS, at_once: int = AT_ONCE, attempts: int = ATTEMPTS, pause: float = PAUSE) -> DataFrame:
    """One row per request for every stream of ``source, chain_id, start_time``.

    Any status but 200, or none after all ``attempts``, leaves a stream unfinished.
    Where a whole page lies within one second, the next request goes on a second earlier, as
    the service can't tell such items apart.
    """

    def pages_of(source: str, chain: str, start: int | None) -> Iterator[tuple]:
        number, more = 0, True
        while more:
            number += 1
            asked = datetime.datetime.now(datetime.timezone.utc)
            status, items = _ask(get_page, (source, chain, start, page_items), attempts, pause)
            yield source, chain, number, start, status, asked, items if status == 200 else None
            more = status == 200 and len(items) >= page_items
            if more:
                oldest = int(items[-1]["time_at"])
                start = oldest - 1 if oldest == start else oldest

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for stream in batch.to_pylist() for page in pages_of(*stream.values()))
        while group := list(itertools.islice(pages, PAGES_TOGETHER)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*group), _COLUMNS)], schema=_COLUMNS)

    return todo.select("source", "chain_id", "start_time").repartition(at_once).mapInArrow(fetched, _PAGES)


def request_log(pages: DataFrame) -> DataFrame:
    """The pages without their items: what was asked when, and what came."""
    items = F.when(F.col("status") == 200, F.size("history_list"))
    return pages.select("source", "chain_id", "page_no", "start_time", "status", items.alias("n_items"), "requested_at")


def fetched_items(pages: DataFrame) -> DataFrame:
    """One row per item of every page, with the stream it came from and the time of the request."""
    return pages.select("source", "chain_id", F.col("requested_at").alias("fetched_at"), F.inline("history_list"))


def unfinished(pages: DataFrame, page_items: int = PAGE_ITEMS) -> DataFrame:
    """``source, chain_id, start_time`` of the streams whose latest request did not end them; to be fetched again from there."""
    last = pages.groupBy("source", "chain_id").agg(
        F.max_by(F.struct("status", "start_time"), F.struct("requested_at", "page_no")).alias("last")
    )
    return last.where("last.status is null or last.status != 200").select("source", "chain_id", "last.start_time")
