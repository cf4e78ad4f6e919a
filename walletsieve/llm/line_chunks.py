"""Removal of passages that repeat across documents, found by content-defined chunks of lines.

A text is broken into short lines: at line ends, and inside them wherever the last
letter of a word and the first of the next are of the same half of the alphabet, since web
text often keeps a paragraph on one line.  A rolling hash over neighbouring
line hashes is cut after each local minimum.  The cuts depend only on the lines
around them, so a passage is cut alike wherever it stands.

Only the hashes of chunks are counted over the whole corpus, and positions are
carried on for those that occur twice or more.  The first occurrence stays, by document id and
position.  Every later one meets the text of the first and is compared with
it byte by byte; where they are equal, the words on either side are compared
too, up to the first that differ, since a passage rarely starts or ends at a cut.  What
is equal goes if it is a long stretch, or a shorter one between two pauses: phrases
that recur inside sentences are no passages.

Everything is built-in functions.  Counts are combined before each shuffle, so a
passage that a third of all documents share weighs no more than another.

Defined results: null and empty texts, and documents without an id, stay as they are;
rows that repeat both id and text are one document and get the same result; other
columns are kept.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored
from .text import free_names, let

#: Texts shorter than this repeat by chance and stay ...
MIN_CHARS = 30
#: ... and so do those shorter than this that start or end inside a sentence.
MIN_INNER_CHARS = 100
#: Lines on either side among which a cut's hash is the lowest.
REACH = 2

#: Characters that a text is cut into while it is compared.
BLOCK = 1000

_HALF = string.ascii_letters[::2] + string.digits[::2]
_SAME_HALF = rf"(?<=[{_HALF}][ \n])(?=[{_HALF}])|(?<=[^{_HALF}][ \n])(?=[^{_HALF}])"
_WORD_END = r"(?<=[ \n])"
_LINE_END = rf"{_WORD_END}(?:(?<=\n)|{_SAME_HALF})"
_PAUSE = r"(\n|[.,;:?] )$"


def chunks(text):
    """``start, size, before, after, hash`` of each chunk of at least two lines, in characters.

    ``before`` and ``after`` reach over the two chunks next to it: of the cuts at
    the edge of a passage up to two may depend on what stands outside.
    """

    def lowest(rolling):
        """Ends of chunks: the positions after each local minimum."""

        def end(x, i):
            least = F.lit(True)
            for k in range(1, REACH + 1):
                least = least & (x < F.get(rolling, i - k)) & (x <= F.coalesce(F.get(rolling, i + k), x))
            return F.when(least, i + 1)

        return F.array_compact(F.transform(rolling, end))

    def rolled(hashes):
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i - 1)))

    def cut(lines, hashes):
        def measured(ends):
            first = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
            sizes = F.transform(ends, lambda end, i: F.length(F.array_join(F.slice(lines, first(i) + 1, end - first(i)), "")))
            places = F.aggregate(sizes, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.get(done, F.size(done) - 1) + n))

            def placed(at):
                def span(end, i):
                    start, stop = F.get(at, i), F.get(at, i + 1)
                    return F.when(end - first(i) > 1, F.struct(
                        start.alias("start"), (stop - start).alias("size"),
                        (start - F.get(at, F.greatest(i - 2, F.lit(0)))).alias("before"),
                        (F.get(at, F.least(i + 3, F.size(ends))) - stop).alias("after"),
                        F.xxhash64(F.slice(hashes, first(i) + 1, end - first(i))).alias("hash"),
                    ))

                return F.array_compact(F.transform(ends, span))

            return let(places, placed)

        return let(F.array_append(let(rolled(hashes), lowest), F.size(hashes)), measured)

    return let(F.split(text, _LINE_END), lambda lines: let(F.transform(lines, lambda x: F.xxhash64(x)), lambda hashes: cut(lines, hashes)))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, start, size, before, after, first_id, first_start``: runs of chunks that an earlier place has alike."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    found = stored(texts.select("doc_id", chunks(F.col("text")).alias("chunks")), "line_chunks")
    twice = found.select(F.explode("chunks.hash").alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    marks = stored(found.select("doc_id", F.inline("chunks")).join(twice, "hash"), "line_chunks")
    firsts = marks.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = marks.join(firsts, "hash").where(F.struct("doc_id", "start") != F.col("first"))

    # neighbouring chunks whose first places are neighbours too are one stretch
    chunk = F.struct("start", "size", "before", "after", F.col("first.doc_id").alias("first_id"), F.col("first.start").alias("first_start"))
    per_document = later.groupBy("doc_id").agg(F.sort_array(F.collect_set(chunk)).alias("chunks"))

    def follows(b, a):
        next_to = (b["start"] == a["start"] + a["size"]) & (b["first_start"] == a["first_start"] + a["size"])
        return F.coalesce(next_to & (b["first_id"] == a["first_id"]), F.lit(False))

    heads = F.filter("chunks", lambda c, i: ~follows(c, F.get("chunks", i - 1)))
    tails = F.filter("chunks", lambda c, i: ~follows(F.get("chunks", i + 1), c))
    whole = lambda a, b: F.struct(
        a["start"].alias("start"), (b["start"] + b["size"] - a["start"]).alias("size"), a["before"].alias("before"), b["after"].alias("after"),
        a["first_id"].alias("first_id"), a["first_start"].alias("first_start"),
    )
    return per_document.select("doc_id", F.inline(F.zip_with(heads, tails, whole)))


def first_texts(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """``doc_id, stretches``: for each stretch its place and, from its first place, the text and what stands around it."""
    place, end = F.col("first_start"), F.col("first_start") + F.col("size")
    reach = F.least("before", place)
    firsts = docs.select("doc_id", "text")
    part = lambda start, size: F.substring("text", start + 1, size)
    # within one document the stretch must not grow back into its first occurrence
    before = F.when(F.col("first_id") != stretches["doc_id"], part(place - reach, reach)).otherwise("")
    stretch = F.struct("start", "size", before.alias("before"), part(place, F.col("size")).alias("text"), part(end, F.col("after")).alias("after"))
    joined = stretches.join(firsts, stretches["first_id"] == firsts["doc_id"])
    return joined.select(stretches["doc_id"], stretch.alias("stretch")).groupBy("doc_id").agg(F.collect_set("stretch").alias("stretches"))


def _alike(words, others):
    """How many characters of ``words`` come before the first word that differs from ``others``."""

    # the last word of a document has no blank behind it
    bare = lambda word: F.rtrim(word, F.lit(" \n"))

    def length(words):
        differs = F.array_position(F.zip_with(words, others, lambda a, b: F.coalesce((a == b) | (bare(a) == bare(b)), F.lit(False))), False).cast("int")
        return let(differs, lambda at: F.length(F.array_join(F.slice(words, 1, F.when(at > 0, at - 1).otherwise(F.size(words))), "")))

    return let(words, length)


def _part(blocks, start, size):
    """``size`` characters from position ``start`` of a text in ``blocks``, without a walk through all that stands before."""
    first = (start / BLOCK).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, (size / BLOCK).cast("int") + 2), "")
    return F.substring(near, start - first * BLOCK + 1, size)


def _verified(blocks, stretch):
    """``start, end`` of what a text shares with the first place of ``stretch``, or null."""
    start, end = stretch["start"], stretch["start"] + stretch["size"]
    reach = F.least(start, F.length(stretch["before"]) + 1)
    before, after = _part(blocks, start - reach, reach), _part(blocks, end, F.length(stretch["after"]) + 1)
    words = lambda part: F.filter(F.split(part, _WORD_END), lambda word: word != "")
    left = _alike(F.reverse(words(before)), F.reverse(words(stretch["before"])))
    right = _alike(words(after), words(stretch["after"]))
    equal = _part(blocks, start, stretch["size"]) == stretch["text"]
    return F.when(equal, F.struct((start - left).alias("start"), (end + right).alias("end")))


def _passages(text, spans):
    """``start, end`` of the united ``spans`` that are long enough to go."""

    def unite(done, s):
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        apart = (F.size(done) == 0) | (last["end"] < s["start"])
        return F.when(apart, F.array_append(done, s)).otherwise(F.array_append(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), joined))

    def long_enough(s):
        starts = (s["start"] == 0) | F.substring(text, F.greatest(s["start"] - 1, F.lit(1)), F.lit(2)).rlike(_PAUSE)
        ends = (s["end"] >= F.length(text)) | F.substring(text, s["end"] - 1, F.lit(2)).rlike(_PAUSE)
        return s["end"] - s["start"] >= F.when(starts & ends, MIN_CHARS).otherwise(MIN_INNER_CHARS)

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.filter(F.aggregate(F.sort_array(F.array_compact(spans)), none, unite), long_enough)


def _without(text, passages):
    """``text`` without ``passages``."""
    start = lambda i: F.coalesce(F.get(passages, i - 1)["end"], F.lit(0))
    kept = F.transform(passages, lambda p, i: F.substring(text, start(i) + 1, p["start"] - start(i)))
    return F.concat(F.array_join(kept, ""), F.substring(text, start(F.size(passages)) + 1, F.length(text)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document, or the same one earlier, has; adds ``removed_chars``."""
    docs = docs.drop("removed_chars")
    key, stretches = free_names(docs, "key", "stretches")
    shared = first_texts(docs, stored(repeated_stretches(docs), "line_chunks")).withColumnsRenamed({"doc_id": key, "stretches": stretches})
    text = F.col("text")
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    spans = let(blocks, lambda b: F.transform(stretches, lambda s: _verified(b, s)))
    cleaned = F.when(F.col(stretches).isNull(), text).otherwise(let(let(spans, lambda s: _passages(text, s)), lambda p: _without(text, p)))
    lost = lambda rest: F.coalesce(F.length(text) - F.length(rest), F.lit(0)).cast("long")
    result = F.transform(F.array(cleaned), lambda rest: F.struct(rest.alias("text"), lost(rest).alias("removed_chars")))
    # generated, not projected: conditions on the new columns can't make Spark compute a text again
    others = [c for c in docs.columns if c != "text"]
    named = docs.where("doc_id is not null")
    cleaned = named.join(shared, named["doc_id"] == shared[key], "left").select(*[named[c] for c in others], F.inline(result))
    nameless = docs.where("doc_id is null").withColumn("removed_chars", F.lit(0).cast("long"))
    return cleaned.select(*docs.columns, "removed_chars").union(nameless)
