"""Token counts and token ids of whole texts, each distinct word encoded once per worker.

Both tokenizers never merge across white space, so a text's tokens are those of
its words in turn. Natural text repeats its words, and a table lookup is far
cheaper than an encoder call.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from types import ModuleType

import numpy as np

# A pre-token: a run of spaces and the word after it. U+2581 is the model's own sign for a space.
PRE_TOKEN = re.compile("[ ▁]*[^ ▁\n]+|[ ▁]+")

# Printable ASCII without the apostrophe, which starts contractions, and without the signs of special tokens.
PLAIN_WORD = re.compile(r"[!-&(-;=?-{}~]+")
PLAIN_PART = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")


class PieceCounter:
    """Counts the pieces of texts under a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes, max_words: int = 600_000):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces = [piece.piece for piece in spec.pieces]
        if any(re.search("[^▁]▁|\n", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach across spaces or lines")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model rewrites texts before it splits them")
        self._prefix = " " if spec.normalizer_spec.add_dummy_prefix else ""
        spec.normalizer_spec.add_dummy_prefix = False
        self._encode = SentencePieceProcessor(model_proto=spec.SerializeToString()).encode
        self._line_break = len(self._encode("\n"))
        self._pieces: dict[str, int] = {}
        self._max_words = max_words

    def count(self, text: str) -> int:
        """Pieces of one text: each pre-token's pieces times how often the text has it."""
        if not text:
            return 0
        if len(self._pieces) > self._max_words:
            self._pieces.clear()
        known, total = self._pieces, text.count("\n") * self._line_break
        for word, times in Counter(PRE_TOKEN.findall(self._prefix + text)).items():
            pieces = known.get(word)
            if pieces is None:
                pieces = known[word] = len(self._encode(word))
            total += pieces * times
        return total


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, under a lower-casing word BPE."""

    def __init__(self, definition: str, max_words: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._words: dict[str, bytes] = {"": b""}
        self._parts: dict[str, bytes] = {}
        self._max_words = max_words

    def encode(self, text: str) -> bytes:
        """The ids of one text, without added special tokens."""
        if len(self._words) > self._max_words:
            self._words = {"": b""}
        if len(self._parts) > self._max_words:
            self._parts = {}
        words, known = text.replace("\n", " ").split(" "), self._words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))

    def _word(self, word: str) -> bytes:
        if not PLAIN_WORD.fullmatch(word):
            return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        found, parts = [], self._parts
        for part in PLAIN_PART.findall(word.lower()):
            ids = parts.get(part)
            if ids is None:
                ids = parts[part] = np.array([t.id for t in self._model.tokenize(part)], dtype="<u4").tobytes()
            found.append(ids)
        return b"".join(found)


def loaded(kind: type, definition: bytes | str):
    """The worker's own tokenizer of this kind and definition.

    It is kept in a module of the worker's, as this one is sent anew with each task.
    """
    kept = sys.modules.setdefault("priceflow_worker", ModuleType("priceflow_worker")).__dict__
    key = f"{kind.__name__}-{hash(definition)}"
    if key not in kept:
        kept[key] = kind(definition)
    return kept[key]
