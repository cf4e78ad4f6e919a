"""Quality rules, quality classifier, passage removal and personal data, on small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from walletsieve.llm import line_chunks, line_frequency, private_spans, weak_labels

from ..conftest import data_dir

SCHEMA = "doc_id long, text string, source string, kept string"
PROSE = "The {0} old house on hill {0} had a red door, which stood open. Nobody lived there, they said, and number {0} believed them."
ODD = [(900, None, None, "x"), (901, "", "a", None), (902, " \t\n\x0b ", "a", "x"), (903, "one", None, "x"), (903, "one", None, "x"), (None, "no id", "b", "x"), (904, "é😀 " * 30_000, "a", "x")]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "host", "x") for i, t in enumerate(texts)] + ODD, SCHEMA)


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = list(zip(words, words[1:], words[2:]))
    seen = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_line_measures_match_plain_counting(spark):
    docs = _docs(spark, ["a b c a b c", "x\nx\n\n \nx", "a a a a", "#1 <b>", "a b c d a b", "a b"]).unionByName(
        spark.read.parquet(data_dir("odd") + "/documents.parquet").select((F.col("doc_id") + 1000).alias("doc_id"), "text", "source").withColumn("kept", F.lit("x"))
    )
    want = Counter((r.doc_id, *_measures(r.text)) for r in docs.collect())
    got = line_frequency.judge(docs)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got.collect()) == want


def test_boilerplate_depletes_documents(spark):
    menu = "Home News Sport Weather Travel Contact Imprint and all the other pages of this site that we have made"
    rnd = random.Random(0)
    own = [" ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(30)]
    texts = [f"{menu}\n{own[i]}" for i in range(15)] + ["\n".join([menu] * 4) + "\n" + " ".join(own[i].split()[:5]) for i in range(15, 30)]
    got = {r.doc_id: r for r in line_frequency.judge(_docs(spark, texts)).collect()}
    assert all(got[i].kept for i in range(15))
    assert got[0].lost_chars == 0 and got[1].lost_chars == len(menu)  # the first document keeps the line
    assert not any(got[i].kept for i in range(15, 30))
    cleaned = {r.doc_id: r.text for r in line_frequency.remove_common_lines(_docs(spark, texts)).collect()}
    assert cleaned[0] == texts[0] and cleaned[1] == own[1] and 20 not in cleaned


def test_boilerplate_of_a_large_host_is_found(spark):
    menu = "Home News Sport Weather Travel Contact Imprint"
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.lit("host").alias("source"),
                                     F.when(F.col("id") < 150, F.concat(F.lit(menu + "\n"), F.col("id").cast("string"))).otherwise("other").alias("text"))
    lost = {r.doc_id: r.lost_chars for r in line_frequency.judge(docs).where("doc_id < 150").collect()}
    assert lost[0] == 0 and all(lost[i] >= len(menu) for i in range(1, 150))


def test_estimated_rates_recover_the_labellers():
    # 900 clean texts without flags, 100 bad ones on which labellers 0 to 2 fire in overlapping pairs
    good, rates = weak_labels.estimate({0: 900, 0b011: 40, 0b101: 30, 0b110: 30})
    assert good[0] > 0.95 and good[0b011] < 0.05
    assert rates[0][0] == pytest.approx(0.7, abs=0.05) and rates[1][0] < 0.02


def test_classifier_is_accurate_on_labels_it_never_saw(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(folder + "/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = weak_labels.classify(spark.read.parquet(folder + "/documents.parquet")).join(labels, "doc_id").collect()
    for label in (0, 1):
        part = [r.kept == bool(label) for r in scored if r.label == label]
        assert sum(part) >= 0.95 * len(part)


def test_classifier_takes_odd_rows(spark):
    rows = weak_labels.classify(_docs(spark, [PROSE.format(i) for i in range(20)])).collect()
    assert len(rows) == 20 + len(ODD)
    assert all(r.kept for r in rows if not r.text)
    assert weak_labels.classify(_docs(spark, []).limit(0)).count() == 0


def test_shared_passage_stays_once(spark):
    passage = (
        "It was said in the village, long before our time, that the mill would never turn again. The river had moved, "
        "and with it went the trade. Some families stayed, others left for the coast. In spring the road was dry, so "
        "carts came through, and for a week there was music. Then it was quiet, and it stayed so until the next year."
    )
    texts = [f"{PROSE.format(100 + i)} {passage} Remark {i} stands alone.\nlast line {i}" for i in range(8)] + ["Nothing here is repeated anywhere."]
    got = {r.doc_id: r for r in line_chunks.remove_repeats(_docs(spark, texts)).collect() if r.doc_id is not None}
    assert got[0].text == texts[0] and got[8].text == texts[8]
    for i in range(1, 8):
        assert "village" not in got[i].text and "music" not in got[i].text
        assert str(100 + i) in got[i].text and got[i].text.endswith(f"last line {i}")
    assert got[900].text is None and got[901].text == "" and got[903].kept == "x"


def test_passages_without_pauses_are_found(spark):
    rnd = random.Random(8)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(n))
    texts, passages = [], []
    for _ in range(150):
        passages.append(prose(51))
        texts += [f"{prose(40)} {passages[-1]} {prose(40)}" for _ in range(2)]
    got = {r.doc_id: r for r in line_chunks.remove_repeats(_docs(spark, texts)).where("doc_id < 300").collect()}
    assert all(got[2 * i].removed_chars == 0 for i in range(150))
    shares = [got[2 * i + 1].removed_chars / len(p) for i, p in enumerate(passages)]
    assert sum(s < 0.5 for s in shares) <= 1 and sum(shares) > 0.8 * 150 and max(shares) < 1.05


def test_exactly_the_shared_words_go(spark):
    rnd = random.Random(11)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(4, 9))) for _ in range(n))
    passages = [prose(n) for n in (60, 90, 200, 1500)]
    texts, want = [], []
    for i in range(60):
        # the first documents, later ones with one or two of the passages, and whole copies with an own end
        before, between, after = prose(rnd.randint(1, 50)), prose(20), prose(30)
        one, other = (i, None) if i < 4 else rnd.sample(range(4), 2)
        parts = [before, passages[one], between] + ([passages[other]] if i % 2 and i > 3 else []) + [after]
        texts.append(" ".join(parts))
        want.append(texts[-1] if i < 4 else " ".join(p for p in parts if p not in passages))
    texts += [texts[0] + " one more end", "x " + texts[1]]
    want += ["one more end", "x "]
    got = {r.doc_id: r.text for r in line_chunks.remove_repeats(_docs(spark, texts)).where("doc_id < 100").collect()}
    assert [i for i, text in enumerate(want) if got[i].strip() != text.strip()] == []


def test_periodic_texts_keep_their_first_occurrence(spark):
    verse = "The road goes on and on, down from the door where it began, and far ahead the road has gone. "
    got = {r.doc_id: r for r in line_chunks.remove_repeats(_docs(spark, [verse * 40, verse * 3])).where("doc_id < 10").collect()}
    assert got[0].text.startswith(verse) and got[0].removed_chars > 30 * len(verse)


def test_cleaned_texts_are_computed_once(spark):
    rest = line_chunks.remove_repeats(_docs(spark, ["a b"])).where("removed_chars = 0 or text like 'a%'")
    plan = rest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position") <= 2  # once for either side of a stretch


def test_helper_columns_never_clash(spark):
    names = ["key", "stretches", "_key", "first_id", "start", "hash", "chunks", "removed_chars"]
    docs = _docs(spark, [PROSE.format(1) * 3, PROSE.format(1) * 3]).select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    rest = line_chunks.remove_repeats(docs)
    assert rest.columns == docs.columns and {r.hash for r in rest.collect()} == {"hash"}


def test_phrases_inside_sentences_stay(spark):
    rnd = random.Random(9)
    prose = lambda: " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(30))
    texts = [f"{prose()} for the first time in more than a hundred and twenty years {prose()}" for _ in range(20)]
    assert line_chunks.remove_repeats(_docs(spark, texts)).where("doc_id < 20 and removed_chars > 0").count() == 0


def test_repeats_of_empty_table(spark):
    assert line_chunks.remove_repeats(_docs(spark, []).limit(0)).count() == 0


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_fixed_forms_match_plain_expressions(spark):
    # numbers and addresses below are made up
    texts = ["a@b.com%x@d.e.f", "😀 me@x.org 1.2.3.4.5.6.7.8 999.1.1.1 1.1.1.1.", "+1 (499) 555-6503 +12 34", "4845168114407329 4845-1681-1440-7329",
             "x" * 50_000 + "@", "1." * 20_000, "a@" + "b." * 20_000 + "c", "5 " * 3000]
    docs = _docs(spark, texts)
    for row in private_spans.find(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        want = [f"{k}:{m.start()}:{m.end()}" for k, form in FORMS.items() for m in re.finditer(form, row.text or "") if _valid(k, m[0])]
        assert row.base_spans == ",".join(want)


def test_contexts_find_unseen_identifiers(spark):
    # phone numbers made up for the test; the last has none of the fixed forms
    texts = [f"Hello, please call me at +1 (017) 555-77{10 + i} soon" for i in range(9)] + ["Do call me at 0175551234 now", "We sold 0175551234567 of them"]
    got = {r.doc_id: r for r in private_spans.find(_docs(spark, texts)).collect()}
    assert got[9].spans == "phone:14:24" and got[9].base_spans == ""
    assert got[10].spans == ""


def test_contexts_find_grouped_numbers_and_plain_addresses(spark):
    # phone numbers, card numbers and addresses made up for the test
    texts = [f"Hello, please call me at +1 (017) 555-77{10 + i} soon\nPhone: +1 (018) 555-66{10 + i}\nplease write to anna{i}@example.org" for i in range(9)]
    unseen = {"call me at {} now": ["(017) 555-7713", "0175 551 234", "0175551234"], "Phone: {}": ["0175551234"], "You can write to {} today": ["anna.smith@localhost"]}
    cases = [(form, value) for form, values in unseen.items() for value in values]
    got = {r.doc_id: r for r in private_spans.find(_docs(spark, texts + [form.format(value) for form, value in cases])).collect()}
    for i, (form, value) in enumerate(cases, len(texts)):
        start, kind = form.index("{"), "email" if "@" in value else "phone"
        assert got[i].spans == f"{kind}:{start}:{start + len(value)}" and got[i].base_spans == ""
