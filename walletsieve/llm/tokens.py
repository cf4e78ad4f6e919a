"""Fast token ids for tokenizers whose words don't depend on their neighbours.

A tokenizer file that normalises with NFC, white-space folding and lower case,
and splits by a pattern before byte-level BPE, gives each piece of text the same
ids wherever it stands.  The pieces repeat a lot, so their ids are kept and the
model runs only for new ones.  Any other file is used as the library does it.
"""

import json
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

#: Pieces, and words made of them, kept by one worker.
KEPT_PIECES = 300_000
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level BPE writes printable bytes as themselves and the others, in order, as the characters from 256.
BYTE_CHARACTERS = {b: chr(b) for b in _PLAIN} | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in set(_PLAIN))}


class Ids:
    """``Ids(path)(text)``: the token ids of a text without special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.encode_special_tokens = False
        parts = json.loads(text)
        self.special = regex.compile("|".join(regex.escape(x["content"]) for x in parts["added_tokens"]) or r"(?!)")
        kinds = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
        split = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [x["type"] for x in split]
        self.pattern = None
        if kinds == ["NFC", "Replace", "Lowercase"] and steps == ["Split", "ByteLevel"] and split[0]["invert"] and split[0]["behavior"] == "Removed":
            self.pattern = regex.compile(split[0]["pattern"]["Regex"])
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        if len(self.pieces) >= KEPT_PIECES:
            self.pieces.clear()
        found = self.model.tokenize("".join(map(BYTE_CHARACTERS.__getitem__, piece.encode())))
        ids = np.array([x.id for x in found], np.uint32).tobytes()
        self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of what stands between two blanks; no piece reaches over one."""
        if len(self.words) >= KEPT_PIECES:
            self.words.clear()
        ids = self.words[word] = b"".join([self.pieces.get(piece) or self._piece(piece) for piece in self.pattern.findall(word)])
        return ids

    def __call__(self, text: str) -> np.ndarray:
        if self.pattern is None or self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if not text.isascii():
            # a capital sigma becomes the same small letter wherever it stands
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known = self.words.get
        return np.frombuffer(b"".join([known(word) or self._word(word) for word in text.lower().replace("\n", " ").split(" ")]), np.uint32)


_open: dict[str, Ids] = {}


def ids_of(path: str) -> Ids:
    """The tokenizer at ``path``, opened once by each worker."""
    if path not in _open:
        _open[path] = Ids(path)
    return _open[path]
