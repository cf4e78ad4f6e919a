"""Graph, sketch and model operators against brute-force answers on small made-up inputs."""

import random

import numpy as np
from pyspark.sql import functions as F

from walletsieve.operators import graph, learning, sketches
from walletsieve.plans import jobs
from walletsieve.sources.tables import Inputs

from .conftest import data_dir


def _addr(i):
    return "0x" + f"{i:040x}"


# Made-up transfer links: a chain, a 2-cycle, a star, a repeated link and a self-link.
LINKS = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 10), (20, 21), (20, 22), (20, 23), (1, 2), (30, 30)]


def _links(spark):
    rows = [(_addr(a), _addr(b), 1) for a, b in LINKS]
    return spark.createDataFrame(rows, "src string, dst string, weight long").groupBy("src", "dst").sum("weight").withColumnRenamed("sum(weight)", "weight")


def test_components_match_union_find(spark):
    got = {r.wallet: (r.cluster, r.size) for r in graph.connected_components(_links(spark)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in LINKS:
        if a != b:
            ra, rb = find(_addr(a)), find(_addr(b))
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(m), len(m)) for m in groups.values() for v in m}
    assert got == want


def test_pagerank_matches_dense_solution(spark):
    links = [(a, b) for a, b in LINKS if a != b]
    verts = sorted({_addr(x) for ab in links for x in ab})
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for a, b in links:
        w[idx[_addr(a)], idx[_addr(b)]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i]:
                flow += r[i] * w[i] / out[i]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.wallet: row.rank for row in graph.pagerank(_links(spark), tolerance=1e-10).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in verts:
        assert abs(got[v] - r[idx[v]]) <= 1e-9 * r[idx[v]] + 1e-12


def test_sketches_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {(r.source, r.chain_id): r.wallets for r in jobs.chain_activity(spark, folder).collect() if r.wallets}
    approx = {(r.source, r.chain_id): r.wallets_approx for r in jobs.approx_distinct_wallets(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v

    items = {r.wallet: r.interactions for r in jobs.top_wallets(spark, folder).collect()}
    heavy = {r.wallet: r.items_approx for r in jobs.approx_heavy_senders(spark, folder).collect()}
    dist = jobs.interaction_distribution(spark, folder).collect()
    t = sum(r.interactions * r.wallets for r in dist)
    for wallet, n in items.items():
        if n >= 0.005 * t:
            assert wallet in heavy and abs(heavy[wallet] - n) <= 0.001 * t
    assert all(n >= 0.004 * t for n in heavy.values())


def test_overlap_estimates(spark):
    # made-up attribution: tool 1 and 2 share 60 of 100 wallets, tool 3 is disjoint
    rows = [(_addr(i), 1) for i in range(100)] + [(_addr(i), 2) for i in range(40, 140)] + [
        (_addr(i), 3) for i in range(500, 520)
    ]
    pairs = spark.createDataFrame(rows, "wallet string, software_id long")
    got = {(r.software_a, r.software_b): r.jaccard_approx for r in sketches.approx_overlap(pairs).collect()}
    assert set(got) == {(1, 2)}
    assert abs(got[(1, 2)] - 60 / 140) <= 0.05


def test_risk_scores_are_probabilities(spark):
    folder = data_dir("sf0.01")
    scores = jobs.wallet_risk_score(spark, folder).collect()
    assert scores and all(0.0 <= r.risk <= 1.0 for r in scores)
    assert len({r.wallet for r in scores}) == len(scores)


def test_risk_ranks_unseen_listed_wallets_first(spark):
    # made-up profiles: listed wallets are mostly busier and rarely hold a balance
    rnd = random.Random(8)
    rows = []
    for i in range(400):
        listed = i % 8 == 0
        balance = rnd.random() * 100 if rnd.random() < (0.2 if listed else 0.8) else None
        rows.append((_addr(i), "listed" if listed else "unlisted", rnd.randint(20, 90) if listed else rnd.randint(1, 40), 3, ["mint"], ["p"], balance, None))
    profile = spark.createDataFrame(
        rows, "wallet string, blacklist string, interactions long, transactions long, actions array<string>, projects array<string>, balance double, label string"
    )
    scored = learning.held_out_risk(profile).collect()
    bad, good = ([r.risk for r in scored if r.label == label] for label in (1.0, 0.0))
    assert len(bad) == 50 and len(good) == 350
    wins = sum((b > g) + 0.5 * (b == g) for b in bad for g in good)
    assert wins / (len(bad) * len(good)) > 0.8
    assert learning.risk_scores(profile.limit(1)).count() <= 1


def test_action_classifier_labels_reviewed_kinds(spark):
    # made-up review sheet and history actions for the test
    review = spark.createDataFrame(
        [("mint", "allowed", "mint-type"), ("safeMint", "allowed", "mint-type"), ("swap", "allowed", "swap-type"),
         ("swapCompact", "allowed", "swap-type"), ("relay", "rejected", None), ("approve", "rejected", "approvals")],
        "action string, verdict string, note string",
    )
    items = spark.createDataFrame(
        [("0x" + "1" * 40, "mintBatch"), ("0x" + "2" * 40, "swapExact"), ("0x" + "3" * 40, "mint")],
        "wallet string, action string",
    )
    got = {r.action: r.action_type for r in learning.classify_actions(items, review).collect()}
    assert set(got) == {"mintBatch", "swapExact"}
    assert got["mintBatch"] == "mint" and got["swapExact"] == "swap"


def test_risk_separates_listed_wallets_of_the_tables(spark):
    t = Inputs(spark, data_dir("sf0.1"))
    scored = learning.held_out_risk(jobs._profile(t), t.wallet_funding).where("risk is not null").select("label", "risk")
    ranks = scored.toPandas()
    ranks["rank"] = ranks["risk"].rank()
    listed = ranks["label"] == 1
    n, m = listed.sum(), (~listed).sum()
    assert (ranks["rank"][listed].sum() - n * (n + 1) / 2) / (n * m) > 0.8


def test_later_reviews_confirm_the_proposed_types(spark):
    types = Inputs(spark, data_dir("sf0.01")).action_types
    later = types.where("review_round = 2")
    proposed = learning.propose_types(later, types.where("review_round = 1")).withColumnRenamed("action_type", "proposed")
    right = proposed.join(later, "action").where("proposed = action_type").count()
    assert right > 0.95 * later.count()


def test_links_of_components_are_computed_once(spark):
    links = spark.range(1, 5).select(F.col("id").cast("string").alias("a"), F.greatest("id", F.lit(3)).cast("string").alias("b"))
    labels = graph.component_labels(links)
    assert "Range (" not in labels._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in labels.collect()} == {("1", "1"), ("2", "1"), ("3", "1"), ("4", "4")}


def test_ranking_reads_stored_links(spark, monkeypatch):
    monkeypatch.setattr(graph, "pagerank", lambda links: links)
    plan = jobs.recipient_rank(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json(" not in plan
