"""Searches for shared control and the weight of the figures, against DuckDB and plain Python."""

from collections import Counter
from itertools import combinations

import pytest

from walletsieve.operators import distribution, history, matching, patterns, screening
from walletsieve.operators.followup import placed_steps
from walletsieve.plans import findings, jobs
from walletsieve.sources.tables import Inputs

from .compare import assert_same, rows_of
from .conftest import data_dir

CASES = {
    "funding_bursts": (findings.funding_bursts, patterns.FUNDING_BURSTS_SQL),
    "lockstep_wallets": (findings.lockstep_wallets, patterns.LOCKSTEP_WALLETS_SQL),
    "blacklist_completion": (findings.blacklist_completion, matching.BLACKLIST_COMPLETION_SQL),
    "similar_labels": (findings.similar_labels, matching.SIMILAR_LABELS_SQL),
    "balance_concentration": (findings.balance_concentration, distribution.BALANCE_CONCENTRATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_action_rules_equal_plain_counting(spark, folder):
    items = history.clean_items(Inputs(spark, data_dir(folder)).history_items)
    sets = [frozenset(r.actions) for r in screening.wallet_actions(items).collect()]
    n, counts = len(sets), Counter()
    for actions in sets:
        for size in range(1, len(actions) + 1):
            # longer combinations than any that is frequent aren't counted in vain
            if size <= 5:
                counts.update(map(frozenset, combinations(sorted(actions), size)))
    want = []
    for members, wallets in counts.items():
        for also in members:
            given = members - {also}
            if given and wallets * 100 >= n and wallets * 2 >= counts[given]:
                want.append((sorted(given), also, wallets, wallets / n, wallets / counts[given], wallets * n / counts[given] / counts[frozenset([also])]))
    got = [tuple(r) for r in patterns.action_combinations(items).collect() if len(r.given) < 5]
    assert want and rows_of(got) == rows_of(want)


def test_scripts_equal_plain_search(spark):
    items = history.clean_items(Inputs(spark, data_dir("sf0.01")).history_items)
    trails = {}
    for r in sorted(placed_steps(items).collect(), key=lambda r: r.place):
        trails.setdefault(r.wallet, []).append(f"{r.chain_id}:{r.action}")

    def follows(trail, script):
        rest = iter(trail)
        return all(step in rest for step in script)

    for one_in, followers in ((100, 10), (40, 3)):
        least = max(followers, -(-len(trails) // one_in))
        single = [s for s in {s for t in trails.values() for s in t} if sum(s in t for t in trails.values()) >= least]
        scripts, want = [(s,) for s in single], []
        while scripts:
            grown = [(*script, s) for script in scripts for s in single]
            counted = [(script, sum(follows(t, script) for t in trails.values())) for script in grown]
            scripts = [script for script, n in counted if n >= least]
            want += [(list(script), len(script), n) for script, n in counted if n >= least and len(script) >= 3]
        got = patterns.partial_scripts(items, one_in, followers)
        assert rows_of(map(tuple, got.collect())) == rows_of(want)


def test_intervals_repeat_and_cover_a_known_share(spark):
    shares = spark.createDataFrame([("over_500", 1, 1, 75), ("over_500", 0, 1, 925), ("with_value", 0, 0, 3)], "measure string, a long, b long, wallets long")
    found = {r.measure: r for r in distribution.share_certainty(shares).collect()}
    row = found["over_500"]
    assert row.share == 0.075 and abs(row.low - 0.0592) < 0.003 and abs(row.high - 0.0918) < 0.003
    assert found["with_value"][1:] == found["over_1000"][1:] == (None, None, None)
    assert found == {r.measure: r for r in distribution.share_certainty(shares.repartition(3)).collect()}


def test_shares_equal_the_reports(spark):
    from walletsieve.plans import jobs

    folder = data_dir("sf0.01")
    found = {r.measure: r for r in findings.share_certainty(spark, folder).collect()}
    assert len(found) == 4 and found["via_dedicated"].share == pytest.approx(jobs.dedicated_share(spark, folder).first().share)
    assert all(r.low <= r.share <= r.high for r in found.values())


def test_every_similar_pair_is_listed_once(spark):
    # made-up labels: long ones with single changes, short ones, odd spacing and case
    base = ["smart whale treasury of the north", "abc", "ab", "a very ordinary exchange wallet", "aaaaaaaaaaaa"]
    labels = [b[:i] + x + b[i:] for b in base for i in range(0, len(b), 3) for x in ("", "z", "é")] + ["ABC ", "a b", "a b", None, "", " "]
    rows = [(f"0x{i:040x}", label) for i, label in enumerate(labels)]
    table = spark.createDataFrame(rows, "wallet string, label string").selectExpr("*", "timestamp'2024-01-01' as scraped_at")
    texts = Counter(" ".join(x.lower().split()) for x in labels if x and x.strip())
    grams = {t: {t[i : i + 3] for i in range(max(1, len(t) - 2))} for t in texts}
    want = []
    for a, b in combinations(sorted(texts), 2):
        shared = len(grams[a] & grams[b])
        either = len(grams[a] | grams[b])
        if 5 * shared >= 4 * either:
            want.append((a, b, shared / either, texts[a] + texts[b]))
    assert len(want) > 50 and rows_of(map(tuple, matching.similar_labels(table).collect())) == rows_of(want)


def test_bursts_cross_midnight_and_end_after_the_gap(spark):
    funder, wallets = "0x" + "f" * 40, [f"0x{i:040x}" for i in range(8)]
    times = ["2024-01-01 22:30:00", "2024-01-01 23:30:00", "2024-01-02 00:30:00", "2024-01-04 01:00:00", "2024-01-04 02:00:01", "2024-01-04 02:00:01", "2024-01-05 00:00:00", "2024-01-05 00:00:00"]
    rows = list(zip(wallets, times))
    funding = spark.createDataFrame(rows, "wallet string, at string").selectExpr("wallet", f"upper('{funder[2:]}') as f", "cast(at as timestamp) as funded_at", "1D as amount_usd")
    funding = funding.selectExpr("wallet", "concat(' 0x', f) as funder", "funded_at", "amount_usd")
    listed = spark.createDataFrame([(wallets[1],)], "wallet string")
    got = sorted((str(r.started_at), str(r.ended_at)[11:], r.wallets, r.blacklisted) for r in patterns.funding_bursts(funding, listed).collect())
    assert [(g[1], g[2], g[3]) for g in got] == [("00:30:00", 3, 1), ("02:00:01", 2, 0), ("00:00:00", 2, 0)]


def test_only_unambiguous_entries_are_completed(spark):
    whole = ["0x" + start + "0" * (40 - len(start)) for start in ("abcdef0123456", "abcdef0123457", "12", "9")]
    listed = [" 0xABCDEF0123456", "0xabcdef012345", "0x1", "0x1", "0x77", "0x", None, whole[3], "0xabcdef0123456" + "0" * 26, "0x9g"]
    blacklist = spark.createDataFrame([(w,) for w in listed], "wallet string")
    known = spark.createDataFrame([(w,) for w in whole], "wallet string")
    got = matching.blacklist_completion(blacklist, known, known.where(f"wallet = '{whole[2]}'"))
    long = "0xabcdef0123456"
    assert sorted(map(tuple, got.collect())) == [
        ("0x1", 1, whole[2], True), ("0x77", 0, None, None), ("0xabcdef012345", 2, None, None), (long, 1, whole[0], False), (long + "0" * 26, 1, whole[0], False),
    ]


@pytest.mark.parametrize("job", [jobs.drop_reasons, jobs.dedicated_share, jobs.source_overlap, jobs.value_summary, jobs.cluster_summary, jobs.cluster_blacklist_spread])
def test_reports_read_the_decoded_items(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan and "JsonToStructs" not in plan


def test_pairs_of_labels_are_not_gathered_before_they_are_compared(spark):
    # made-up labels, some with characters beyond the first plane and some shorter than a gram
    labels = ["a", "ab", "a\x00", "\U0001F600\U0001F601 and more", "\U0001F600\U0001F602 and more", "Farm of wallets 1", " farm  of wallets 12", "FARM of wallets 1"]
    table = spark.createDataFrame([(f"w{i}", s) for i, s in enumerate(labels)], "wallet string, label string")
    got = matching.similar_labels(table.selectExpr("*", "timestamp'2024-01-01' as scraped_at"))
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in got.collect()] == [("farm of wallets 1", "farm of wallets 12", 15 / 16, 3)]
