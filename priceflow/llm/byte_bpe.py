"""Byte-level BPE: texts to token ids by a finite-state transducer, and token ids back to text.

The transducer rests on a property of byte-pair merging: the tokens of a byte string are those of one of its prefixes and
one more token, and a sequence of tokens is what merging gives when it is so for each two neighbours. While bytes come in,
a state therefore holds the places where the token being read may have begun, each with the token before it, and each step tells which
token ends there. Tokens on which all places agree can't change any more; they are emitted after a bounded lookahead.

States are made when a text first reaches them, from the sets of places, so that only those that the language needs exist.
"""

from __future__ import annotations

import base64
import codecs
import gc
import itertools
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from priceflow.llm.rows import texts
from priceflow.llm.tokenizing import loaded

# How the vocabularies of this family split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A run of other characters with the space before it, or white space. No match of the split pattern reaches from one into the next.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

Place = tuple[bytes, int | None]
"""Where a token may begin: the bytes since then, and the token before."""


def parse_ranks(definition: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: one token in base64 and its rank a line. A token's rank is also its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, definition.splitlines()))}


class TokenBytes:
    """The bytes of each token id."""

    def __init__(self, definition: bytes):
        self._bytes = {rank: token for token, rank in parse_ranks(definition).items()}

    def blocks(self, ids: np.ndarray, size: int = 1 << 16) -> Iterator[bytes]:
        """The bytes of a sequence of ids, ``size`` ids at a time."""
        for start in range(0, len(ids), size):
            yield b"".join([self._bytes.get(i, b"") for i in ids[start : start + size].tolist()])


def merge_bytes(piece: bytes, ranks: dict[bytes, int], down_to: int = 1) -> list[bytes]:
    """The tokens of a short byte string by repeated merging: always the leftmost pair of lowest rank."""
    parts = [piece[k : k + 1] for k in range(len(piece))]
    while len(parts) > down_to:
        rank, at = min((ranks.get(parts[k] + parts[k + 1], len(ranks) + 256), k) for k in range(len(parts) - 1))
        if parts[at] + parts[at + 1] not in ranks:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class MergeTransducer:
    """Turns bytes into the ids that merging gives, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = 50_000, lookahead: int = 4096):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self._right_edges: dict[int, list[tuple[bytes, float]]] = {}
        self._left_edges: dict[int, list[tuple[bytes, float]]] = {}
        self._most_states, self._lookahead = most_states, lookahead
        self._steps: dict[int, tuple[int, int]] = {}  # by 256 times the state, and the byte
        self._keep_only(((b"", None),))

    def _keep_only(self, *states: tuple[Place, ...]) -> None:
        self._numbers = {state: number for number, state in enumerate(states)}
        self._states = list(states)
        self._steps.clear()

    def run(self, piece: bytes) -> list[int]:
        """The token ids of a byte string."""
        steps, state, emitted = self._steps, 0, []
        last: list[int] = []  # the token that ends the bytes up to here, for each byte that isn't settled
        for start in range(0, len(piece), self._lookahead):
            if start:
                settled = self._agreed(self._states[state], last)
                emitted += self._tokens_before(settled, last)
                del last[:settled]
            for byte in piece[start : start + self._lookahead]:
                step = steps.get(state << 8 | byte)
                if step is None:
                    if len(self._states) >= self._most_states:
                        self._keep_only(self._states[0], self._states[state])
                        state = len(self._numbers) - 1
                    step = steps[state << 8 | byte] = self._step(self._states[state], byte)
                state, token = step
                last.append(token)
        return emitted + self._tokens_before(len(last), last)

    def _tokens_before(self, end: int, last: list[int]) -> list[int]:
        """The tokens of the first ``end`` bytes that aren't settled, found from the last one back."""
        found, lengths = [], self._lengths
        while end > 0:
            token = last[end - 1]
            found.append(token)
            end -= lengths[token]
        found.reverse()
        return found

    def _agreed(self, places: tuple[Place, ...], last: list[int]) -> int:
        """How many bytes have the same tokens wherever the next token begins."""
        ends = {len(last) - len(since) for since, _ in places}
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(latest - self._lengths[last[latest - 1]])
        return ends.pop()

    def _step(self, places: tuple[Place, ...], byte: int) -> tuple[int, int]:
        """The state after one more byte, and the token that ends there."""
        after: list[Place] = []
        ending = None
        for since, last in places:
            grown = since + bytes((byte,))
            if ending is None:
                token = self._ranks.get(grown)
                if token is not None and (last is None or self._stay_apart(last, token)):
                    ending = token
            if grown in self._beginnings:
                after.append((grown, last))
        state = (*after, (b"", ending))
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
        return number, ending

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbouring tokens gives these tokens again.

        It doesn't if the parts at their common edge merge with each other before a token's own next merge takes one of them.
        """
        ends = self._right_edges.get(left) or self._edges(left)[1]
        starts = self._left_edges.get(right) or self._edges(right)[0]
        ranks, k, m = self._ranks, 0, 0
        while True:
            (end, end_taken), (start, start_taken) = ends[k], starts[m]
            rank = ranks.get(end + start)
            if rank is not None and rank < end_taken and rank <= start_taken:
                return False
            if end_taken == start_taken == float("inf"):
                return True
            if end_taken <= start_taken:
                k += 1
            else:
                m += 1

    def _edges(self, token: int) -> tuple[list[tuple[bytes, float]], list[tuple[bytes, float]]]:
        """The parts at a token's two ends while its bytes merge, each with the rank of the merge that takes it."""
        text = self._tokens[token]
        found = [(text, float("inf"))], [(text, float("inf"))]
        if len(text) > 1:
            parts = merge_bytes(text, self._ranks, down_to=2)
            halves = [self._edges(self._ranks[part]) for part in parts]
            found = [(p, min(t, token)) for p, t in halves[0][0]] + found[0], [(p, min(t, token)) for p, t in halves[1][1]] + found[1]
        self._left_edges[token], self._right_edges[token] = found
        return found


def newer_characters(kind: str) -> str:
    r"""Ranges of characters that ``regex`` counts to a class like ``\p{L}``, but the tokenizer library doesn't know yet."""
    from tiktoken import Encoding

    every = map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000)))
    recent = "".join(regex.findall(kind, "".join(c for c in every if unicodedata.category(c) == "Cn")))
    library = Encoding("one class", pat_str=kind, mergeable_ranks={bytes((b,)): b for b in range(256)}, special_tokens={})
    unknown = sorted(set(recent) - set(bytes(library.encode_ordinary(recent)).decode()))
    runs = itertools.groupby(enumerate(map(ord, unknown)), lambda place: place[1] - place[0])
    return "".join(rf"\U{run[0][1]:08x}-\U{run[-1][1]:08x}" for run in (list(run) for _, run in runs))


def split_pattern() -> str:
    """:data:`SPLIT_PATTERN` for ``regex``, which then finds what the tokenizer library finds, in recent scripts too."""
    pattern = SPLIT_PATTERN
    for kind in (r"\p{L}", r"\p{N}"):
        newer = newer_characters(kind)
        pattern = pattern.replace(kind, f"[{kind}--[{newer}]]") if newer else pattern
    return pattern


class ByteEncoder:
    """Token ids of texts. Short words are kept with their ids, so that the transducer meets each only once."""

    def __init__(self, definition: tuple[bytes, str], most_words: int = 400_000):
        ranks, pattern = definition
        self._ranks = parse_ranks(ranks)
        self._transducer = MergeTransducer(self._ranks)
        self._split = regex.compile(pattern, regex.V1).findall
        self._most_words = most_words
        self._words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of one text as 32-bit numbers."""
        if len(self._words) > self._most_words:
            self._words = {}
        known, found = self._words, []
        for word in WORD.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = array("i", [i for piece in self._split(word) for i in self._piece(piece.encode())]).tobytes()
                if len(word) <= 32:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)

    def _piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern. One that is a token stands for itself, whatever merging would give."""
        whole = self._ranks.get(piece)
        return self._transducer.run(piece) if whole is None else [whole]


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that less is held beside them."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of each whole text under the byte-level BPE vocabulary in ``ranks_path``, without special tokens.

    Returns one row per input row: ``doc_id`` and ``ids`` (an array of integers). A null or empty text has no ids; repeated
    rows stay repeated. There is no shuffle, and what a worker keeps is bounded.
    """
    with open(ranks_path, "rb") as file:
        definition = file.read(), split_pattern()
    rows = texts(docs, id_column, text_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(ByteEncoder, definition)
        gc.disable()  # The encoder makes many objects, none of them in a cycle.
        try:
            for batch in slices(batches):
                ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                numbers = pa.array(np.frombuffer(b"".join(ids), dtype="i4"))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers)], names=["doc_id", "ids"])
        finally:
            gc.enable()

    return rows.mapInArrow(encode, T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_blocks(blocks: Iterable[bytes]) -> Iterator[str]:
    """The text of a stream of bytes that may be cut anywhere.

    The decoder is a state machine: it keeps the bytes of a character that isn't complete yet until the next block. What isn't UTF-8
    becomes U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield decoder.decode(block)
    yield decoder.decode(b"", final=True)


def decode_tokens(encoded: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their token ids stand for, in place of any ``text`` that they have.

    Null ids give a null text, no ids an empty one. An id that the vocabulary lacks, or a null among the ids, stands for nothing.
    """
    with open(ranks_path, "rb") as file:
        definition = file.read()
    rows = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = loaded(TokenBytes, definition)
        for batch in slices(batches):
            found = [None if ids.values is None else "".join(decode_blocks(tokens.blocks(ids.values.to_numpy(zero_copy_only=False)))) for ids in batch.column(ids_column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, "text"])

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))
