"""Near-duplicates, token totals, fingerprints, sharding, mixing and packing against brute force and exact totals."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from walletsieve.llm import line_frequency, packing, pivotal_mix, shard_table, simhash, syncmers, token_rollups
from walletsieve.llm.queries import word_tokenizer
from walletsieve.llm.tokens import Ids
from walletsieve.operators.graph import component_labels

SCHEMA = "doc_id long, text string, source string, lang string, size string"
ODD = [(900, None, None, None, "x"), (901, "", "b", "en", None), (902, "word " * 30_000, "a", "en", "x"), (903, "same row", "a", "en", "x"), (903, "same row", "a", "en", "x")]


def _docs(spark, texts=()):
    return spark.createDataFrame([(i, t, "abc"[i % 3], "en", "x") for i, t in enumerate(texts)] + ODD, SCHEMA)


def _brute_groups(prints, bits):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("bits,limit", [(4, 4096), (4, 5), (3, 5)])
def test_no_near_pair_is_missed(spark, bits, limit):
    rnd = random.Random(5)
    prints = set()
    for centre in [rnd.getrandbits(64) for _ in range(4)]:
        for _ in range(40):
            prints.add(centre ^ sum(1 << i for i in rnd.sample(range(64), rnd.randint(0, 6))))
    prints = sorted(prints)
    table = spark.createDataFrame([(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)], "id long, print long")
    got = {r.v: r.label for r in component_labels(simhash.links(table, bits, limit)).collect()}
    assert [got.get(i, i) for i in range(len(prints))] == _brute_groups(prints, bits)


def test_near_duplicate_groups(spark):
    rnd = random.Random(1)
    long = " ".join(str(rnd.random()) for _ in range(400))
    texts = [long, long.replace("0.1", "0.2", 1), "quite another text of a few words", long.upper(), "  "]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert got[0] == got[1] == got[3] == 0 and got[2] == 2
    assert got[4] == got[900] == got[901] == 4 and got[903] == 903
    kept = [r.doc_id for r in simhash.one_of_each(_docs(spark, texts)).collect()]
    assert sorted(set(kept)) == [0, 2, 4, 902, 903]


def test_missing_and_repeated_ids_neither_break_nor_join_groups(spark):
    one, other = (" ".join(f"{w}{i}" for i in range(80)) for w in ("left", "right"))
    # made up: an id missing in one group, an id used by two different texts, and a row given three times
    rows = [(None, one, "a"), (7, one, "b"), (7, other, "c"), (3, other, "d")] + [(9, "a text that stands alone here", "e")] * 3 + [(None, "no id at all", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    groups = {(r.doc_id, r.print): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert len(groups) == 6 and sorted(map(str, groups.values())) == ["3", "3", "7", "7", "9", "None"]
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.print for r in kept.collect()) == ["b", "d", "e", "f"]


def test_token_ids_equal_the_library():
    ids = Ids(word_tokenizer())
    for text in ["", "It's HERE, isn't it?", "ΑΣ ΟΔΟΣ İstanbul ①② é \x1c\x85 中文 😀!!", "<|endoftext|> a", "a b\n\nc"]:
        assert ids(text).tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_totals_follow_signed_batches(spark, scratch):
    path = word_tokenizer()
    first = token_rollups.count_tokens(_docs(spark, ["one two", "three"]), path)
    later = token_rollups.count_tokens(_docs(spark, ["one two two two"]), path)
    table = os.path.join(scratch, "totals")
    assert token_rollups.commit(table, "1", token_rollups.changes(None, first))
    assert token_rollups.commit(table, "2", token_rollups.changes(first, later))
    assert not token_rollups.commit(table, "2", token_rollups.changes(first, later))
    want = defaultdict(lambda: [0, 0])
    for r in later.collect():
        want[r.source, r.lang][0] += 1
        want[r.source, r.lang][1] += r.n_tokens
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in token_rollups.totals(spark, table).collect()} == dict(want)


def test_fingerprints_see_edits():
    rnd = random.Random(3)
    a, b = ("".join(rnd.choice("abcdefgh ") for _ in range(4000)) for _ in range(2))
    own, edited, other = map(syncmers.fingerprint, (a, a[:3000] + b[:1000], b))
    assert 0.6 < syncmers.likeness(own, edited) < 0.9
    assert syncmers.likeness(own, syncmers.fingerprint("new start " + a)) > 0.9
    assert syncmers.likeness(own, other) < 0.05 and syncmers.likeness(own, own) == 1
    assert syncmers.fingerprint(None) == syncmers.fingerprint("") == "" and syncmers.likeness("", own) == 0


def test_anchors_are_closed_syncmers():
    rnd = random.Random(4)
    text = "".join(rnd.choice("abcd") for _ in range(300))
    inner = syncmers._stretch_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32), syncmers.S).tolist()
    width = syncmers.K - syncmers.S
    want = [i for i in range(len(text) - syncmers.K + 1) if min(inner[i : i + width + 1]) in (inner[i], inner[i + width])]
    assert syncmers.anchors(text)[1].tolist() == want


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = shard_table.lookup_table(names, 1009)
    assert set(Counter(table.tolist()).values()) <= {100, 101}
    fewer = shard_table.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table.tolist(), fewer.tolist()) if a != 9)
    assert moved < 0.25 * 1009
    rows = shard_table.place(_docs(spark, ["a", "b"]), names).collect()
    assert len(rows) == 2 + len(ODD) and all(r.shard in names for r in rows)


def test_slots_go_to_shards_in_turns():
    names, slots = ["a", "b", "c"], 101
    held = {}
    orders = []
    for n in names:
        start, step = xxhash.xxh64_intdigest(n, 0) % slots, xxhash.xxh64_intdigest(n, 1) % (slots - 1) + 1
        orders.append([(start + i * step) % slots for i in range(slots)])
    while len(held) < slots:
        for i, order in enumerate(orders):
            free = next((s for s in order if s not in held), None)
            if free is not None:
                held[free] = i
    assert shard_table.lookup_table(names, slots).tolist() == [held[s] for s in range(slots)]


def test_shards_hold_whole_documents(spark, scratch):
    docs = _docs(spark, ["one", "two", "three"]).withColumn("slot", F.lit("replaced"))
    names = ["s0", "s1", "s2"]
    shards = shard_table.write_shards(docs, f"{scratch}/shards", names)
    whole = ["doc_id", "text", "source", "lang", "size"]
    assert Counter(map(str, shards.select(*whole).collect())) == Counter(map(str, docs.select(*whole).collect()))
    for name in names:
        held = spark.read.parquet(f"{scratch}/shards/shard={name}") if os.path.exists(f"{scratch}/shards/shard={name}") else None
        assert (held.count() if held else 0) == shards.where(F.col("shard") == name).count()


def _targets(sizes):
    """Targets by sharing again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in capped]
        level = (total - sum(capped.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if level * weight[s] > 2 * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in rest}
        capped |= {s: 2.0 * sizes[s] for s in over}


@pytest.mark.parametrize("group", [4_000, 7])
def test_mix_meets_targets(spark, group):
    rnd = random.Random(2)
    docs = _docs(spark, ["w " * rnd.randint(0, 60) for _ in range(400)])
    rows = pivotal_mix.copies(docs, group=group).collect()
    again = pivotal_mix.copies(docs, group=group).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and sum(r.times for r in rows) == docs.count()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.size * r.times
        taken[r.source] += r.copies * r.size * r.times
        largest[r.source] = max(largest[r.source], r.size * r.times)
    want = _targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source])
        assert abs(taken[r.source] - r.target) <= largest[r.source] + 1e-6


def test_mix_takes_long_and_short_documents_alike(spark):
    size = F.when(F.col("id") % 10 == 0, 20).when(F.col("id") % 10 == 1, 5000).otherwise(300)
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), size).alias("text"))
    taken = pivotal_mix.copies(docs, weights=(1,), total=0.1, group=1_000).groupBy("size").agg(F.avg("copies").alias("share")).collect()
    assert len(taken) == 3 and all(r.share == pytest.approx(0.1, abs=0.03) for r in taken)


def test_mix_repeats_documents_as_decided(spark):
    docs = _docs(spark, ["some words here", "and others", "third"])
    want = {r.doc_id: r.copies * r.times for r in pivotal_mix.copies(docs).collect() if r.copies}
    mixed = pivotal_mix.mix(docs)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == want


def test_helper_columns_never_clash(spark):
    names = ["key", "host", "digest", "times", "copy", "lost", "_key", "_id", "_hash", "_times", "_copies", "_source", "_lost"]
    docs = _docs(spark, [f"{i} " + " ".join(f"word{i * j}" for j in range(80)) for i in range(1, 5)]).select("*", *[F.lit(n).alias(n) for n in names])
    for operator in (simhash.one_of_each, pivotal_mix.mix, line_frequency.remove_common_lines):
        rest = operator(docs)
        rows = rest.collect()
        assert rest.columns == docs.columns and rows and all(r[n] == n for r in rows for n in names)


def test_every_piece_goes_to_the_shortest_pack():
    rnd = random.Random(8)
    for _ in range(200):
        size = rnd.randint(4, 60)
        histogram = {rnd.randint(1, size): rnd.randint(1, 12) for _ in range(rnd.randint(1, 8))}
        packs = []
        for length in sorted(histogram, reverse=True):
            for _ in range(histogram[length]):
                packs.sort()
                if packs and packs[0] + length <= size:
                    packs[0] += length
                else:
                    packs.append(length)
        heights, ranks = Counter(), defaultdict(list)
        for length, rank, many, first, offset in packing.placements(histogram, size):
            ranks[length] += range(rank, rank + many)
            heights.update({first + i: length for i in range(many)})
        assert sorted(heights.values()) == sorted(packs)
        assert {length: sorted(r) for length, r in ranks.items()} == {length: list(range(n)) for length, n in histogram.items()}


def test_packing_is_an_exact_round_trip(spark):
    rnd = random.Random(6)
    docs = _docs(spark, ["hello world " * rnd.randint(0, 400) for _ in range(120)])
    cut = packing.pieces(docs, word_tokenizer(), keep_ids=True)
    rows = packing.pack(cut, group=20).collect()
    encode = Ids(word_tokenizer())
    ids, spans = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        ids[r.doc_id].append((r.start, r.ids))
        spans[r.sequence_id].append((r.offset, r.length))
    for r in docs.distinct().collect():
        whole = encode(r.text or "").tolist() + [1]
        parts = sorted(ids[r.doc_id])[:: 2 if r.doc_id == 903 else 1]
        assert [i for _, part in parts for i in part] == whole
    for parts in spans.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert sum(r.length for r in rows) > 0.97 * 2048 * (len(spans) - 1)


def test_pipeline_returns_the_token_ids(spark):
    rows = corpus_pipeline.pack_sequences(spark, _docs(spark, ["hello world " * 2_000]), "").collect()
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_empty_tables(spark):
    none = _docs(spark).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert pivotal_mix.taken_words(none).count() == 0
    assert packing.pack_documents(none, word_tokenizer()).count() == 0
    assert shard_table.place(none, ["a"]).count() == 0
