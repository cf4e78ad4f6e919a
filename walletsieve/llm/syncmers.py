"""Document fingerprints from closed syncmers: anchors that depend on nothing but the text under them.

A stretch of K characters is an anchor when the smallest hash among its inner
stretches of S characters lies at its start or end.  Whether it is chosen does
not depend on the text around it, so an edit changes only the anchors that it
touches, and shared passages keep theirs in the same order and distance.

The fingerprint keeps the anchors with the smallest hashes, each as its hash and
position.  Two fingerprints are compared over the range of hashes that both
cover, which estimates the overlap of all anchors; of the common anchors only
those count that lie at one consistent shift, since a passage moves as a whole.

Defined results: a null text is empty; the fingerprint of an empty text is empty
and equals only its like; in a text shorter than 2 K characters every inner stretch is an anchor.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of an anchor and of the inner stretches; one stretch in about four is an anchor.
K = 16
S = 9
#: Anchors kept.
ANCHORS = 64
#: Characters that common anchors may lie apart in their shift.
SLACK = 64

_MULTIPLIER = np.uint32(0x01000193)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def _stretch_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each stretch of ``width`` characters."""
    h = np.zeros(len(codes) - width + 1, np.uint32)
    for i in range(width):
        h = h * _MULTIPLIER + codes[i : len(codes) - width + 1 + i]
    return _mix(h)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the closed syncmers of ``text``; of a short text, those of all its inner stretches."""
    codes = np.frombuffer(text.encode("utf-32-le", errors="replace"), np.uint32)
    if len(codes) < 2 * K:
        short = _stretch_hashes(codes, min(S, len(codes))) if len(codes) else codes
        return short, np.arange(len(short))
    inner = _stretch_hashes(codes, S)
    n, window = len(codes) - K + 1, K - S + 1
    least, width = inner, 1
    while width * 2 <= window:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:n], least[window - width : window - width + n])
    at = np.flatnonzero((inner[:n] == least) | (inner[window - 1 : window - 1 + n] == least))
    h = np.zeros(len(at), np.uint32)
    for i in range(K):
        h = h * _MULTIPLIER + codes[at + i]
    return _mix(h), at


def fingerprint(text: str | None) -> str:
    """The smallest anchors of ``text`` in order of hash: 8 hex digits of hash and 8 of position for each."""
    hashes, at = anchors(text or "")
    if len(hashes) > 8 * ANCHORS:
        low = np.uint32(np.partition(hashes, 4 * ANCHORS)[4 * ANCHORS])
        if len(np.unique(hashes[hashes <= low])) >= ANCHORS:
            hashes, at = hashes[hashes <= low], at[hashes <= low]
    kept, first = np.unique(hashes, return_index=True)
    return np.stack([kept[:ANCHORS], at[first[:ANCHORS]].astype(np.uint32)], 1).astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated share, 0 to 1, of one text's anchors that the other has too, for the text with fewer."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4").reshape(-1, 2).astype(np.int64) for s in (a, b))
    # beyond the last kept hash of a full fingerprint nothing is known of that text
    known = min([s[-1, 0] for s in (x, y) if len(s) == ANCHORS], default=1 << 32)
    fewer = min((s[:, 0] <= known).sum() for s in (x, y))
    common, i, j = np.intersect1d(x[:, 0], y[:, 0], assume_unique=True, return_indices=True)
    shift = np.sort((x[i, 1] - y[j, 1])[common <= known])
    if not len(shift):
        return 0.0
    aligned = np.searchsorted(shift, shift + SLACK, side="right") - np.arange(len(shift))
    return float(aligned.max() / fewer)


def compare(versions: DataFrame) -> DataFrame:
    """``versions`` has ``text``, ``edited`` and ``next``; adds both fingerprints, and how like the text's are those of the other two."""

    @F.pandas_udf("fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def run(texts: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = []
        for own, other, third in zip(texts, edited, following):
            a, b = fingerprint(own), fingerprint(other)
            rows.append((a, b, likeness(a, b), likeness(a, fingerprint(third))))
        return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return versions.withColumn("compared", run("text", "edited", "next")).select("*", "compared.*").drop("compared")
