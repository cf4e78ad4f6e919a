"""Personal data in texts: fixed forms first, then identifiers that stand in the same contexts.

Addresses of mail and machines, payment cards and phone numbers have forms that
patterns find.  These finds are the seeds: the words before them are lexical
patterns ("card number", "call me at").  Patterns and identifiers form a
graph that is scored in turns.  A pattern is trusted by the share of known
personal data among the identifiers it precedes, an identifier by the best
pattern that precedes it.  Identifiers above the threshold join the known ones
and lend their trust to further patterns, until nothing new is found.

Texts are read once, by built-in functions; the turns run on the mentions alone.

Defined results: a null or empty text has no spans; rows that repeat id and text
get the same spans; other columns are ignored.  Positions count code points.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the look-behinds only keep long runs of text linear;
# they match what the plain forms match.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HAS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Short groups of digits that spaces, brackets, dots or dashes join, or one unbroken string with a digit or an @.
IDENTIFIER = (
    r"(?<![A-Za-z0-9._@-])(?:\(?[0-9]{1,6}(?:(?:\.|\x20?[()-]\x20?|\x20)[0-9]{2,6}(?![0-9]))++(?![A-Za-z0-9_@])"
    r"|[A-Za-z._-]*+[0-9@][A-Za-z0-9._@-]*+)"
)
MIN_IDENTIFIER = 6
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Different known values that a pattern must precede.
MIN_SUPPORT = 5
#: Trust from which patterns and identifiers count.
MIN_TRUST = 0.8


def _digits(value):
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits):
    """Whether a string of digits has a valid check digit."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(F.coalesce(c.cast("int"), F.lit(0))))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(kind: str, value):
    """What a match must satisfy beyond its form."""
    if kind == "ip":
        return value.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _valid_as(kind: str):
    return lambda m: valid(kind, m["value"])


def matches(text, form: str):
    """``start, end, value, before`` of all matches; ``before`` is the end of the text since the last match, with a line end for the start of the text."""
    gaps, hits = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(found, pair):
        start = found["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.substring(F.concat(F.when(found["at"] == 0, "\n").otherwise(""), pair["gap"]), -48, 48)
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.array_append(found["spans"], span).alias("spans"))

    whole = F.filter(pairs, lambda p: p["hit"].isNotNull())
    return F.aggregate(whole, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda found: found["spans"])


def mentions(docs: DataFrame) -> DataFrame:
    """Per document: the valid spans of each kind, and other identifiers as ``unknown``; one pass over the text."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    has_digit = text.rlike("[0-9]")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"), has_digit.alias("digit"))
    for kind in KINDS:
        likely = F.contains("text", F.lit(_HAS[kind])) & (F.lit(kind == "email") | F.col("digit"))
        found = found.withColumn(kind, F.when(likely, F.filter(matches(F.col("text"), FORMS[kind]), _valid_as(kind))).otherwise(none))
    known = F.concat(*KINDS)
    apart = lambda m: (F.length(m["value"]) >= MIN_IDENTIFIER) & ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    found = found.withColumn("known", known)
    unknown = F.when(F.col("digit") | F.contains("text", F.lit("@")), F.filter(matches(F.col("text"), IDENTIFIER), apart)).otherwise(none)
    return found.select("doc_id", "text_hash", *KINDS, unknown.alias("unknown"))


def context(before):
    """The two words before a mention, or the only one on its line, without case and marks; null where there is none."""
    pair = F.regexp_extract(F.lower(before), r"(?:\p{L}+[^\p{L}\n]{1,3}|\n[^\p{L}\n]{0,4})\p{L}+[^\p{L}\n]{0,4}$", 0)
    return F.nullif(F.trim(F.regexp_replace(pair, r"[^\p{L}]+", " ")), F.lit(""))


def discover(found: DataFrame) -> DataFrame:
    """``doc_id, text_hash, kind, start, end`` of identifiers that trusted patterns precede; ``found`` as from :func:`mentions`."""
    def labelled(name):
        kind = F.lit(name if name in KINDS else None).cast("string").alias("kind")
        return F.transform(name, lambda m: F.struct(kind, m.alias("m")))

    listed = F.concat(*map(labelled, (*KINDS, "unknown")))
    each = found.select("doc_id", "text_hash", F.inline(listed)).select(
        "doc_id", "text_hash", "kind", "m.start", "m.end", "m.value", context(F.col("m.before")).alias("pattern")
    )
    each = stored(each.where("pattern is not null"), "private_spans")
    graph = stored(each.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "private_spans")
    trusted = graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind"), F.lit(1.0).alias("trust"))
    size = -1
    while True:
        edges = graph.select("pattern", "value").join(trusted, "value", "left")
        patterns = (
            edges.groupBy("pattern").agg(F.count("trust").alias("support"), (F.sum("trust") / F.count(F.lit(1))).alias("trust"), F.mode("kind", True).alias("kind"))
            .where((F.col("support") >= MIN_SUPPORT) & (F.col("trust") >= MIN_TRUST))
        )
        new = graph.where("kind is null").select("pattern", "value").join(patterns, "pattern").groupBy("value").agg(F.max_by("kind", "trust").alias("kind"), F.max("trust").alias("trust"))
        seeds = graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind"), F.lit(1.0).alias("trust"))
        new = stored(new.join(seeds, "value", "left_anti"), "private_spans")
        before, size = size, new.count()
        if size <= max(before, 0):
            break
        trusted = seeds.union(new)
    patterns = patterns.select("pattern", F.col("kind").alias("found_kind"))
    return each.where("kind is null").join(patterns, "pattern").select("doc_id", "text_hash", F.col("found_kind").alias("kind"), "start", "end").distinct()


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["k"] + 1), s["start"], s["end"])), ",")


def find(docs: DataFrame) -> DataFrame:
    """For each row of ``doc_id, text``: counts and spans of the fixed forms, and ``spans`` with the discovered ones added."""
    found = stored(mentions(docs), "private_spans")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = discover(found).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(rank.alias("k"), "start", "end")).alias("added"))
    added = added.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})

    def ranked(i, kind):
        return F.transform(kind, lambda m: F.struct(F.lit(i).alias("k"), m["start"].alias("start"), m["end"].alias("end")))

    base = F.concat(*[ranked(i, kind) for i, kind in enumerate(KINDS)])
    both = found.withColumn("base", base).join(added, found["doc_id"].eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return both.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        _joined(F.col("base")).alias("base_spans"),
        _joined(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "added")))).alias("spans"),
    )
