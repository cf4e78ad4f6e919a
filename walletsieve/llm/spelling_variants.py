"""Grouping of spelling variants: pairs of words one edit apart, found by composing finite-state machines.

The vocabulary is an acceptor, an edit is a small transducer, and the acceptor,
the transducer and the acceptor again make one machine whose paths are exactly the
pairs of words that differ by one inserted, deleted or replaced letter.

One machine over the whole vocabulary would fit no task.  Two words that differ in
one half share the other, so the machine is cut by where it starts: one
start for each length, half and shared rest, and only the other half is left
to compose.  A start with more than ``MACHINE`` words is cut again, into the halves
of its half, until all are small: words that share all but one letter are few.

An edit is read at the first letter in which two words differ, so each pair has a
single path, in a single machine.

A word's form is its most frequent neighbour, if that is ``TIMES`` as frequent; its root is
where the forms end.

Defined results: null texts have no words.  Neighbours of equal count are ordered by
code point.  An empty table gives an empty result.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored

#: Letters in the shortest word that takes part.
LETTERS = 7
#: Occurrences of the rarest.
OCCURRENCES = 2
#: A form is so many times as frequent as its variant.
TIMES = 10
#: Most words that share a start.
MACHINE = 20_000

_START = ["short", "low", "high", "head", "tail"]


def runs(docs: DataFrame, letters: int = LETTERS) -> DataFrame:
    """``doc_id, word``: every run of at least ``letters`` letters, with A-Z lower-cased."""
    found = F.explode(F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0)))
    upper, lower = (bytes(range(a, a + 26)).decode() for a in b"Aa")
    return docs.select("doc_id", found.alias("word")).withColumn("word", F.translate("word", upper, lower))


def vocabulary(words: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= occurrences)


class Acceptor:
    """Minimised acceptors that share their states; states that accept the same endings are one."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}

    def _state(self, arcs: dict[str, int]) -> int:
        state = self._known.setdefault(tuple(arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
        return state

    def start(self, words: Iterable[str]) -> int:
        """The state that accepts exactly ``words``: sorted, different and equally long."""
        path, last = [{}], ""
        for word in words:
            same = 0
            while same < len(last) and last[same] == word[same]:
                same += 1
            self._close(path, last, same)
            path.extend({} for _ in word[same:])
            last = word
        self._close(path, last, 0)
        return self._state(path[0])

    def _close(self, path: list[dict[str, int]], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            path[-1][word[len(path) - 1]] = self._state(arcs)

    def both(self, a: int, b: int) -> Iterator[str]:
        """What both states accept: the part of the composed machine after the edit."""
        ahead = [(a, b, "")]
        while ahead:
            a, b, read = ahead.pop()
            if not self.arcs[a]:
                yield read
            other = self.arcs[b]
            ahead.extend((x, other[c], read + c) for c, x in self.arcs[a].items() if c in other)

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of words from ``start`` that differ in one letter."""
        ahead = [(start, "")]
        while ahead:
            state, read = ahead.pop()
            arcs = list(self.arcs[state].items())
            for i, (c, x) in enumerate(arcs):
                ahead.append((x, read + c))
                for d, y in arcs[:i]:
                    for rest in self.both(x, y):
                        yield read + c + rest, read + d + rest

    def inserted(self, start: int, longer: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``start`` and one from ``longer`` that has a further letter, also ``at_end``."""
        ahead = [(start, longer, "")]
        while ahead:
            state, other, read = ahead.pop()
            arcs = self.arcs[state]
            for d, y in self.arcs[other].items():
                if d in arcs:
                    ahead.append((arcs[d], y, read + d))
                if arcs or at_end:
                    for rest in self.both(state, y):
                        if not rest.startswith(d):
                            yield read + rest, read + d + rest


def near_pairs(words: list[str], short: int, at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart among sorted ``words`` of ``short`` letters, and between those and words of one more."""
    acceptor = Acceptor()
    few, more = [w for w in words if len(w) == short], [w for w in words if len(w) > short]
    if few:
        start = acceptor.start(few)
        yield from acceptor.replaced(start)
        if more:
            yield from acceptor.inserted(start, acceptor.start(more), at_end)


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``word, n_near, form_n, form`` as far as each machine knows them."""
    rows = (row for batch in batches for row in zip(*(batch[c] for c in [*_START, "last", "middle", "n"])))
    found = []
    for (_, low, high, head, tail, last), members in groupby(rows, itemgetter(0, 1, 2, 3, 4, 5)):
        counts = {row[6]: row[7] for row in members}
        near = {}
        for a, b in near_pairs(list(counts), high - low, last) if len(counts) > 1 else ():
            for word, other in ((a, b), (b, a)):
                n, best = near.get(word, (0, None))
                offered = (-counts[other], other)
                near[word] = n + 1, offered if best is None or offered < best else best
        found.extend((head + word + tail, n, -best[0], head + best[1] + tail) for word, (n, best) in near.items())
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["word", "n_near", "form_n", "form"])
            found = []
    yield pd.DataFrame(found, columns=["word", "n_near", "form_n", "form"])


def starts(words: DataFrame, machine: int = MACHINE) -> DataFrame:
    """``word, n`` under every start that can have pairs of it, with the letters in the ``middle`` that are left to compose.

    A start is the ``short`` word's length, the half from ``low`` to ``high`` where the edit
    lies, and the letters around it.
    """
    size = F.length("word")
    open_ = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("short")).where("short > 0")
    open_ = open_.select("*", F.lit(0).alias("low"), F.col("short").alias("high"))
    ready = None
    while True:
        middle = F.floor((F.col("low") + F.col("high") + 1) / 2).cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        cut = open_.select("word", "n", "short", F.inline(halves)).where("low < high")
        after = F.col("short") - F.col("high")
        cut = cut.withColumns({"head": F.substring("word", F.lit(1), F.col("low")), "tail": F.substring("word", F.length("word") - after + 1, after)})
        cut = cut.withColumn("start", F.xxhash64(*_START))
        large = cut.where("high - low > 1").groupBy("start").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > machine)
        large = stored(large.select("start"), "spelling_variants")
        if large.isEmpty():
            return cut if ready is None else ready.unionByName(cut)
        small = cut.join(large, "start", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        open_ = stored(cut.join(large, "start", "left_semi").select("word", "n", "short", "low", "high"), "spelling_variants")


def neighbours(words: DataFrame, machine: int = MACHINE) -> DataFrame:
    """``word, n_near, form_n, form``: how many words are one edit away, and the most frequent of them."""
    middle = F.substring("word", F.col("low") + 1, F.length("word") - F.col("low") - F.length("tail"))
    rows = starts(words, machine).withColumns({"middle": middle, "last": F.col("high") == F.col("short")})
    rows = rows.select("start", *_START, "last", "middle", "n").repartition("start").sortWithinPartitions("start", *_START, "middle")
    found = rows.mapInPandas(_neighbours, "word string, n_near long, form_n long, form string")
    best = F.min_by(F.struct("form_n", "form"), F.struct(-F.col("form_n"), F.col("form"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.*")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``word, form``: where its forms end.

    Each round doubles the steps taken, and counts grow with every step, so a few rounds do.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(found.join(onward, "root", "left"), "spelling_variants")
        if joined.where("next is not null").isEmpty():
            return found
        found = joined.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, times: int = TIMES, machine: int = MACHINE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the vocabulary ``word, n``."""
    words = stored(words.select("word", "n"), "spelling_variants")
    near = words.join(neighbours(words, machine), "word", "left")
    taken = F.col("form_n") >= times * F.col("n")
    formed = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(taken, F.col(c)).alias(c) for c in ("form", "form_n")])
    formed = stored(formed, "spelling_variants")
    ends = roots(formed.where("form is not null"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
