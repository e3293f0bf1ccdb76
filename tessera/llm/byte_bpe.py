"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Of the tokens that a byte string may end with, exactly one ends its encoding: the one that stays apart from the last token
of what stands before it.  A table of that last token for every prefix holds the encodings of all prefixes at once.  So
bytes can be appended without looking at earlier ones, and after an edit only the entries near it change.
"""

from __future__ import annotations

import json
import os
from array import array
from base64 import b64decode, b64encode
from bisect import bisect_left
from collections.abc import Callable
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits text into the pieces that are encoded one by one; contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters beyond its own end that may decide where a piece ends.
LOOKAHEAD = 3
#: Stands for the last token of nothing.
START = -1
#: Encodings of short pieces, and of pairs of tokens, that a worker keeps.
KEPT_PIECES, KEPT_PAIRS, SHORT = 400_000, 1 << 18, 64


class BytePairs:
    """Encodes by the ranks of byte strings: of two neighbours whose union has a rank, those with the lowest are merged first.

    In a table of last tokens, entry n is for the first n bytes.  Entry 0 is START.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()} | {START: b""}
        self.longest = max(map(len, ranks))
        self._apart: dict[int, bool] = {}
        self._encode_short = lru_cache(KEPT_PIECES)(self._encode_piece)

    @cached_property
    def _found(self) -> ahocorasick.Automaton:
        """Finds all tokens that end at each place, in strings with one character for each byte."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            found.add_word(token.decode("latin-1"), (rank, len(token)))
        found.make_automaton()
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these tokens again."""
        want = [self.tokens[t] for t in (left, right) if t != START]
        parts = [bytes([b]) for b in b"".join(want)]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self._apart) >= KEPT_PAIRS:
            self._apart.clear()
        self._apart[left << 32 | right] = parts == want
        return parts == want

    def extend(self, last: list[int], data: bytes, settled: Callable[[int], bool] | None = None) -> list[int]:
        """Complete ``last``, the table of the beginning of ``data``, to that of all of it, or until ``settled`` says so."""
        known, size = self._apart.get, len(last)
        begin = max(size - self.longest, 0)
        for end, (token, length) in self._found.iter(data[begin:].decode("latin-1")):
            if end + begin + 1 == size:
                left = last[size - length]
                apart = known(left << 32 | token)
                if apart or apart is None and self._stay_apart(left, token):
                    last.append(token)
                    size += 1
                    if settled and settled(token):
                        break
        return last

    def revise(self, last: list[int], start: int, stop: int, data: bytes) -> list[int]:
        """The table of ``data``, given that of the string whose bytes start:stop were replaced to get it.

        Entries are computed from the edit on, until as many in a row as a token can be long are the old ones.
        """
        shift, new, same = len(data) + 1 - len(last), last[:start + 1], 0

        def settled(token: int) -> bool:
            nonlocal same
            old = len(new) - 1 - shift
            same = same + 1 if old > stop and last[old] == token else 0
            return same == self.longest

        self.extend(new, data, settled)
        return new + last[len(new) - shift:]

    def path(self, last: list[int]) -> list[int]:
        """The encoding that a table ends with."""
        out, end = [], len(last) - 1
        while end:
            out.append(last[end])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return array("i", [self.ranks[data]] if data in self.ranks else self.path(self.extend([START], data))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        pieces = self.pattern.findall(text)
        if max(map(len, pieces), default=0) < SHORT:
            return np.frombuffer(b"".join(map(self._encode_short, pieces)), np.int32)
        return np.frombuffer(b"".join([(self._encode_short if len(p) < SHORT else self._encode_piece)(p) for p in pieces]), np.int32)

    def decode(self, tokens: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, tokens.tolist()))


class EditedText:
    """A text with its encoding, kept up to date through appends and edits at the cost of what changes."""

    def __init__(self, pairs: BytePairs, text: str = ""):
        self.pairs, self.text = pairs, ""
        self._starts: list[int] = []
        self._last: list[list[int]] = []
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in place of the characters start:stop."""
        old, shift = self.text, len(text) - (stop - start)
        self.text = old[:start] + text + old[stop:]
        # Pieces that end well before the edit stay; from the next one on, the text is split again until the old cuts return.
        first = max(bisect_left(self._starts, start - LOOKAHEAD + 1) - 1, 0)
        starts, last, rest = [], [], len(self._starts)
        for piece in self.pairs.pattern.finditer(self.text, self._starts[first] if self._starts else 0):
            before = piece.start() - shift
            at = bisect_left(self._starts, before)
            if before >= stop and at < len(self._starts) and self._starts[at] == before:
                rest = at
                break
            starts.append(piece.start())
            last.append(self._table(piece.group(), old, first + len(last)))
        self._starts[first:] = starts + [s + shift for s in self._starts[rest:]]
        self._last[first:] = last + self._last[rest:]

    def _table(self, piece: str, old: str, at: int) -> list[int]:
        """The table of a piece, made from that of the piece that stood in its place."""
        data = piece.encode()
        if at >= len(self._starts):
            return self.pairs.extend([START], data)
        end = self._starts[at + 1] if at + 1 < len(self._starts) else len(old)
        before = old[self._starts[at]:end].encode()
        same = len(os.path.commonprefix([before, data]))
        tail = len(os.path.commonprefix([before[same:][::-1], data[same:][::-1]]))
        return self.pairs.revise(self._last[at], same, len(before) - tail, data)

    def tokens(self) -> list[int]:
        ranks, out = self.pairs.ranks, []
        for start, stop, last in zip(self._starts, [*self._starts[1:], len(self.text)], self._last):
            whole = ranks.get(self.text[start:stop].encode()) if len(last) <= self.pairs.longest + 1 else None
            out += self.pairs.path(last) if whole is None else [whole]
        return out


def read_file(path: str) -> bytes:
    """A vocabulary's file, to be sent to the tasks that encode by it."""
    with open(path, "rb") as file:
        return file.read()


def ranks_of_json(tokenizer: bytes) -> bytes:
    """The rank file of a byte-level BPE in the tokenizers library's format, without its special tokens.

    There, each byte is written as a letter: itself if it prints, else the next character from U+0100 on.
    """
    told = json.loads(tokenizer)
    prints = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    letters = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in prints)}
    special = {t["content"] for t in told["added_tokens"]}
    tokens = {token: rank for token, rank in told["model"]["vocab"].items() if token not in special}
    return b"\n".join(b64encode(bytes(letters[c] for c in token)) + b" %d" % rank for token, rank in tokens.items())


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: on each line a token in base64 and its rank."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(4)
def byte_pairs(ranks: bytes, pattern: str = SPLIT) -> BytePairs:
    """The encoder of a rank file; a worker builds it once."""
    return BytePairs(read_ranks(ranks), pattern)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))


def encode_text(text: Column, ranks: bytes, pattern: str = SPLIT) -> Column:
    """Tokens of each whole text as an array of ints; none for null and empty texts.  Special tokens' strings are plain text."""
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = byte_pairs(ranks, pattern).encode
        return _lists([encode(t.as_py() or "") for t in texts])
    return encoded(text)


def round_trip(text: Column, ranks: bytes, pattern: str = SPLIT) -> Column:
    """A struct of each text's ``tokens``, as ``encode_text`` gives them, and the bytes that these are ``decoded`` to."""
    @F.arrow_udf("struct<tokens:array<int>,decoded:binary>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        pairs = byte_pairs(ranks, pattern)
        rows = [pairs.encode(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays([_lists(rows), pa.array(map(pairs.decode, rows), pa.binary())], names=["tokens", "decoded"])
    return there_and_back(text)


def decode_tokens(tokens: Column, ranks: bytes) -> Column:
    """The bytes that arrays of tokens stand for; they need not be valid UTF-8.  Null gives no bytes."""
    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        decode = byte_pairs(ranks).decode
        return pa.array((decode(r.values.to_numpy()) for r in rows), pa.binary())
    return decoded(F.coalesce(tokens, F.array().cast("array<int>")))
