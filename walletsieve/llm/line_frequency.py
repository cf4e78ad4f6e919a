"""Quality rules that need the whole corpus: boilerplate lines, by how many documents of a host carry them.

A line that many documents of one host share (menus, banners, licence notes)
says nothing about any of them.  Lines are normalised and hashed, the distinct
documents with each line are counted for every host, and lines above the limit
are removed everywhere but in the first document that has them.  A document
that loses most of its text this way is depleted and rejected.

Text is read once, by built-in functions only.  What is shuffled are line
hashes, counted before the shuffle, so a line or host that holds a large part
of the corpus does not burden one task.

Defined results: a null text has no words; a null source is a host of its own
together with the empty one; repeated rows are judged one by one and count as
separate documents; columns beyond ``doc_id, text, source`` are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored
from .text import free_names, let, words

#: A line is boilerplate when over this share of its host's documents have it, and over this many ...
HOST_SHARE = 0.05
HOST_DOCUMENTS = 10
#: ... or, however large the host is, when over this many documents have it.
MANY_DOCUMENTS = 100
#: Share of its characters that a document may lose before it is depleted.
MAX_LOSS = 0.5
MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a text is rejected.
MAX_REPEAT_PERCENT = 50


def line_hash(line):
    """Hash of a line without case, outer blanks and digits, so that counters and dates don't tell lines apart."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def _lines_with_words(text):
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")


def repeated_window_words(tokens, bits):
    """Words that lie in a three-word window found at least twice among ``tokens``.

    Each window becomes one number, its hash above and its position in the low
    ``bits``, as many as the text's length needs.  Sorted, equal windows stand
    side by side; this keeps long texts at n log n.  Two different windows of a
    thousand-word text share their 54 bits of hash once in 10^10 texts.
    """
    last = F.size(tokens) - 3
    three = F.lit(3).cast("long")
    shift = lambda way, value: F.call_function(way, value, bits)

    def spread(positions):
        steps = F.transform(positions, lambda x, i: F.least(three, F.coalesce(F.get(positions, i + 1) - x, three)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(keys):
        high = F.transform(keys, lambda x: shift("shiftright", x))
        mask = shift("shiftleft", F.lit(1).cast("long")) - 1
        both = lambda h: F.filter(keys, lambda x, i: (F.get(h, i + 1) == h[i]) | (F.get(h, i - 1) == h[i]))
        return let(F.sort_array(F.transform(let(high, both), lambda x: x.bitwiseAND(mask))), spread)

    def key(i):
        hashed = F.xxhash64(tokens[i], tokens[i + 1], tokens[i + 2])
        return shift("shiftleft", shift("shiftright", hashed)).bitwiseOR(i.cast("long"))

    return F.when(last < 1, F.lit(0).cast("long")).otherwise(let(F.sort_array(F.transform(F.sequence(F.lit(0), last), key)), repeated))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: counts of its own text, and its lines' hashes and lengths; one pass over the text."""
    split = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "tokens", words(F.col("text"))
    ).withColumn("lines", _lines_with_words(F.col("text"))).withColumn("bits", F.length(F.bin(F.size("tokens").cast("long"))))
    return split.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("tokens"), F.col("bits")).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_hash(x).alias("line"), F.length(x).alias("chars"))).alias("lines"),
    )


def common_lines(measured: DataFrame) -> DataFrame:
    """``host, line, n_docs, first``: lines above the limits, with the first document that has them."""
    carried = measured.select("host", "doc_id", F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
    counted = carried.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first"))
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"))
    return (
        counted.where(F.col("n_docs") > HOST_DOCUMENTS)
        .join(hosts, "host")
        .where(F.col("n_docs") > F.least(HOST_SHARE * F.col("host_docs"), F.lit(MANY_DOCUMENTS)))
        .drop("host_docs")
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row for each document: its measures, the characters and line hashes it loses, and whether it is kept."""
    measured = stored(text_measures(docs), "line_frequency")
    lost = (
        measured.select("row", "host", "doc_id", F.inline("lines"))
        .join(common_lines(measured), ["host", "line"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("row")
        .agg(F.sum("chars").alias("lost_chars"), F.collect_set("line").alias("lost_lines"))
    )
    all_chars = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda total, x: total + x)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.join(lost, "row", "left")
        .withColumn("lost_chars", F.coalesce("lost_chars", F.lit(0)).cast("long"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= MAX_LOSS * all_chars))
        .drop("row", "host", "lines")
    )


def remove_common_lines(docs: DataFrame) -> DataFrame:
    """The kept documents, without the boilerplate lines; expects one row for each ``doc_id``."""
    key, lost = free_names(docs, "key", "lost")
    verdict = judge(docs).where("kept").select(F.col("doc_id").alias(key), F.col("lost_lines").alias(lost))
    rest = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains(lost, line_hash(x)), F.lit(False)))
    return (
        docs.join(verdict, docs["doc_id"].eqNullSafe(verdict[key]))
        .withColumn("text", F.array_join(rest, "\n"))
        .select(*docs.columns)
    )
