"""The paged download against a made-up service that holds its histories in memory."""

import random

import pytest

from walletsieve.plans.download import history_fetch
from walletsieve.sources import paging


def _service(fails=lambda source, chain, start: None):
    rnd = random.Random(3)
    held = {}
    for source, n in (("0xA", 205), ("0xb", 40), ("0xc", 7), ("0xd", 0)):
        times = sorted((rnd.randint(1000, 5000) + 0.5 for _ in range(n)), reverse=True)
        held[source, "eth"] = [{"tx_hash": f"{source}{i}", "time_at": t, "tx": "{}"} for i, t in enumerate(times)]

    def get_page(source, chain, start, count):
        failure = fails(source, chain, start)
        if isinstance(failure, int):
            return failure, []
        if failure:
            raise failure
        items = held.get((source, chain), [])
        return 200, [x for x in items if start is None or x["time_at"] < start + 1][:count]

    return held, get_page


@pytest.fixture()
def registry(spark):
    return spark.createDataFrame([("0xA", 1), ("0xA", 2), ("0xb", 3), ("0xc", 4), ("0xd", 5)], "source string, software_id long")


def test_all_items_arrive(spark, scratch, registry):
    held, get_page = _service()
    pages = history_fetch(spark, registry, get_page, scratch, pause=0)
    assert {r.tx_hash for r in paging.fetched_items(pages).collect()} == {x["tx_hash"] for items in held.values() for x in items}
    log = paging.request_log(pages)
    assert log.select("source", "chain_id").distinct().count() == 4 * len(paging.CHAINS)
    assert paging.unfinished(pages).count() == 0
    before = log.count()
    assert history_fetch(spark, registry, get_page, scratch, pause=0).count() == before


@pytest.mark.parametrize("failure", [500, ConnectionError("gone")])
def test_a_stopped_stream_goes_on_where_it_stopped(spark, scratch, registry, failure):
    held, get_page = _service(lambda source, chain, start: failure if source == "0xA" and chain == "eth" and start and start < 3000 else None)
    pages = history_fetch(spark, registry, get_page, scratch, attempts=2, pause=0)
    (left,) = paging.unfinished(pages).collect()
    assert (left.source, left.chain_id) == ("0xA", "eth") and left.start_time < 3000
    got = paging.fetched_items(pages).count()
    pages = history_fetch(spark, registry, _service()[1], scratch, pause=0)
    assert {r.tx_hash for r in paging.fetched_items(pages).collect()} == {x["tx_hash"] for items in held.values() for x in items}
    # nothing but the items at the edge came twice
    assert got < 252 <= paging.fetched_items(pages).count() < 252 + 25
    assert paging.unfinished(pages).count() == 0


def test_a_page_within_one_second_ends(spark, registry, scratch):
    items = [{"tx_hash": str(i), "time_at": 5.0 if i < 30 else 3.0} for i in range(35)]
    get_page = lambda source, chain, start, count: (200, [x for x in items if start is None or x["time_at"] <= start][:count])
    pages = history_fetch(spark, registry.limit(1), get_page, scratch, pause=0)
    assert {str(i) for i in range(30, 35)} <= {r.tx_hash for r in paging.fetched_items(pages).collect()}


def test_pages_are_handed_on_in_groups(spark, scratch, registry):
    # a made-up service with one stream of 1,205 items
    items = [{"tx_hash": str(i), "time_at": 9000.0 - i, "tx": "{}"} for i in range(1205)]
    get_page = lambda source, chain, start, count: (200, [x for x in items if start is None or x["time_at"] < start][:count])
    todo = paging.streams(registry.limit(1), ["eth"])
    sizes = paging.fetch_pages(todo, get_page, page_items=1, pause=0).select("source").mapInArrow(
        lambda batches: (b.slice(0, 1) for b in batches if b.num_rows), "source string"
    )
    pages = paging.fetch_pages(todo, get_page, page_items=1, pause=0)
    assert [r.tx_hash for r in paging.fetched_items(pages).collect()] == [x["tx_hash"] for x in items]
    assert sizes.count() < 10
