"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from walletsieve.llm import spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts, times):
    forms, rows = {}, []
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if _near(word, other))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        forms[word] = form
        rows.append([word, form, None, n, len(near), counts.get(form)])
    for row in rows:
        row[2] = row[0]
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return sorted(map(tuple, rows))


def _words(letters, n, longest):
    rnd = random.Random(longest)
    words = {"".join(rnd.choice(letters) for _ in range(rnd.randint(1, longest))) for _ in range(n)}
    return {word: rnd.choice([1, 2, 2, 25, 300, 4000]) for word in words}


def test_machine_lists_every_pair_once():
    words = _words("abé", 150, 6)
    for short in range(1, 7):
        members = sorted(w for w in words if len(w) in (short, short + 1))
        got = [tuple(sorted(p)) for p in spelling_variants.near_pairs(members, short, True)]
        want = {(a, b) for a in members for b in members if a < b and _near(a, b) and min(len(a), len(b)) == short}
        assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("machine", [3, 40, 20_000])
def test_variants_equal_all_pairs(spark, machine):
    # repeated letters, accents, a letter outside the basic plane, and a very long pair
    counts = _words("aab", 250, 9) | _words("xyÿ😀", 120, 4) | {"q" * 3000: 5, "q" * 2999: 50}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling_variants.variants(words, 10, machine)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == _expected(counts, 10)


def test_words_of_texts(spark):
    rows = [(1, "Harvested harvested HARVESTED, ÀÉÎõü÷× straßen straßen"), (2, "harvest_harvested1harveste"), (3, None), (4, ""), (4, "harveste short"), (None, "straßen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = spelling_variants.vocabulary(spelling_variants.runs(docs))
    assert {r.word: r.n for r in found.collect()} == {"harvested": 4, "harveste": 2, "straßen": 3}
    assert spelling_variants.variants(found.where("false")).count() == 0
