"""Quality classifier without hand labels: overlapping heuristics, their estimated accuracies, and a linear scorer.

1. Simple labellers each flag a text for one symptom (symbols, capitals,
   repetition, ...).  Every document gives one pattern of flags; patterns are
   counted over the whole corpus.  There are at most 2^8 of them, so the counts
   are bounded however many documents there are.
2. Expectation-maximisation on the pattern counts estimates how often each
   labeller flags good and bad texts, and from that the probability that a
   document with a given pattern is good.
3. These probabilities label a bounded sample of documents, on which a hashed
   linear scorer over byte trigrams learns; it then scores every document by its
   whole text.  Each pattern has an equal part in the sample, so that symptoms of
   one text in thousands are learnt too; its documents weigh as much as all that
   have the pattern.  Texts too short to have trigram frequencies get the
   probability of their pattern.

Defined results: null and empty texts have no symptom and pass; repeated rows
get equal scores; other columns are passed through, and a column that already
has the name of a result is replaced.
"""

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored

#: Documents that the scorer learns from, at most about this many.
TRAINING_DOCUMENTS = 3000
#: Size of the hashed feature space.
BUCKETS = 2048
KEEP_ABOVE = 0.5
#: Texts with fewer words are judged by their flags alone.
SCORED_WORDS = 5

_SYMBOL = re.compile(r"[#*$%&|<>!{}\\^~=_]")
_PLAIN_WORD = re.compile(r"[^\W\d_]+[.,;:?]?")


def flags(text: str) -> int:
    """Bits of the labellers that object to ``text``."""
    words = text.split()
    n = len(words)
    if not n:
        return 0
    letters = sum(map(str.isalpha, text)) or 1
    lines = [x for x in text.split("\n") if x.strip()]
    found = (
        len(_SYMBOL.findall(text)) > 0.2 * n,
        sum(_PLAIN_WORD.fullmatch(w) is None for w in words) > 0.3 * n,
        n >= 5 and sum(map(str.isupper, text)) > 0.5 * letters,
        n >= 30 and len(set(words)) < 0.4 * n,
        n >= 5 and sum(map(str.__eq__, words, words[1:])) > 0.1 * n,
        n >= 30 and len(set(zip(words, words[1:], words[2:]))) < 0.6 * n,
        n >= 30 and len(zlib.compress(text.encode(errors="replace"), 1)) < 0.25 * len(text),
        len(lines) >= 4 and len(set(lines)) < 0.6 * len(lines),
    )
    return sum(bit << i for i, bit in enumerate(found))


LABELLERS = 8


def estimate(counts: dict[int, int], rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of being good for each flag pattern, and each labeller's rates of flagging (bad, good) texts.

    ``counts`` maps a pattern to its number of documents.  Starts from the guess
    that a text with any flag is bad.
    """
    patterns = np.arange(1 << LABELLERS)
    votes = (patterns[:, None] >> np.arange(LABELLERS)) & 1
    weight = np.array([counts.get(int(p), 0) for p in patterns], float)
    good = np.where(patterns == 0, 0.99, 0.05)
    for _ in range(rounds):
        classes = np.stack([1 - good, good]) * weight
        rates = (classes @ votes + 0.5) / (classes.sum(1, keepdims=True) + 1)
        share = (classes.sum(1) + 1) / (weight.sum() + 2)
        odds = np.log(share) + votes @ np.log(rates).T + (1 - votes) @ np.log(1 - rates).T
        good = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -50, 50)))
    return good, rates


def features(text: str) -> np.ndarray:
    """Root frequencies of hashed byte trigrams, then two numbers on how varied the words are."""
    raw = np.frombuffer(text.encode(errors="replace"), np.uint8).astype(np.uint32)
    out = np.zeros(BUCKETS + 2, np.float32)
    if len(raw) >= 3:
        mixed = (raw[:-2] * np.uint32(0x9E3779B1)) ^ (raw[1:-1] * np.uint32(0x85EBCA77)) ^ (raw[2:] * np.uint32(0xC2B2AE3D))
        out[:BUCKETS] = np.sqrt(np.bincount((mixed >> np.uint32(7)) % BUCKETS, minlength=BUCKETS) / len(mixed))
    words = text.split()
    if len(words) >= 30:
        out[BUCKETS] = 1 - len(set(words)) / len(words)
        out[BUCKETS + 1] = max(0.0, 0.6 - len(set(words)) / len(words))
    return out


def fit(rows: np.ndarray, good: np.ndarray, stands_for: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic scorer (the last one is its constant), by accelerated gradient steps.

    Both classes weigh alike, and within a class each row as many documents as it ``stands_for``.
    """
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    both = np.stack([good > 0.5, good <= 0.5]) * stands_for
    weight = (0.5 * both / np.maximum(both.sum(1, keepdims=True), 1e-9)).sum(0).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - 4 * (x.T @ (weight * (p - good)) + 1e-5 * ahead)
        ahead, w = new + t / (t + 3) * (new - w), new
    return w.astype(np.float32)


def _per_text(function, returns):
    """A column function that applies ``function`` to every text, a null one counting as empty."""

    @F.pandas_udf(returns)
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([function(x or "") for x in texts], dtype=object if "binary" in returns else None)

    return apply


def sample_shares(counts: dict[int, int], total: int = TRAINING_DOCUMENTS) -> dict[int, float]:
    """Share of each pattern's documents to learn from: equal numbers, and what rare patterns leave goes to the others."""
    shares, left = {}, total
    for i, (pattern, n) in enumerate(sorted(counts.items(), key=lambda x: (x[1], x[0]))):
        take = min(n, left / (len(counts) - i))
        shares[pattern], left = take / n, left - take
    return shares


def train(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scorer weights, each pattern's probability of being good, and the labellers' rates, from the texts of ``docs``."""
    key = F.xxhash64("doc_id", "text")
    marked = stored(docs.select(key.alias("key"), _per_text(flags, "int")("text").alias("pattern")), "quality")
    counts = {r["pattern"]: r["count"] for r in marked.groupBy("pattern").count().collect()}
    good, rates = estimate(counts)
    wanted = sample_shares(counts)
    share = F.element_at(F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair]), F.col("pattern")) if wanted else F.lit(0.0)
    chance = F.shiftrightunsigned(F.xxhash64("key"), 11) / F.lit(float(1 << 53))
    chosen = marked.where(chance < share).limit(2 * TRAINING_DOCUMENTS).distinct()
    texts = docs.select("text", key.alias("key")).join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    vectors = texts.select("pattern", _per_text(lambda x: features(x).tobytes(), "binary")("text").alias("x"))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        rows, pattern = np.stack([np.frombuffer(x, np.float32) for x in group["x"]]), group["pattern"].to_numpy()
        stands_for = np.array([1 / wanted[p] for p in pattern.tolist()])
        return pd.DataFrame({"w": [fit(rows, good[pattern].astype(np.float32), stands_for).tobytes()]})

    learned = vectors.groupBy(F.lit(0).alias("all")).applyInPandas(learn, "w binary").collect()
    return (np.frombuffer(learned[0]["w"], np.float32) if learned else np.zeros(BUCKETS + 3, np.float32)), good, rates


def classify(docs: DataFrame) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``kept``."""
    weights, good, _ = train(docs)

    def score(text: str) -> float:
        words = len(text.split())
        if words < SCORED_WORDS:
            return float(good[flags(text)]) if words else 1.0
        return float(1 / (1 + np.exp(-np.clip(features(text) @ weights[:-1] + weights[-1], -30, 30))))

    scored = docs.withColumn("quality", _per_text(score, "double")("text"))
    return scored.withColumn("kept", F.col("quality") >= KEEP_ABOVE)
