"""Aligning the tokens of two tokenizers over whole texts, very long ones in byte ranges read by different tasks.

Where a token of either tokenizer ends at the same byte, a group closes: the tokens on both sides since the last such place
stand for the same bytes.  A fragment describes any range of bytes by its closed groups and the tokens left open at either
side.  Fragments of neighbouring ranges join to that of both, however they are paired, so they can be joined as a tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm import arrays
from tessera.llm.byte_bpe import SPLIT, read_ranks
from tessera.session import stored

#: Texts above this many bytes are read in ranges of as many.  A word longer than WORD bytes is never cut.
RANGE, WORD = 1 << 16, 1 << 10
#: Fragments that one task joins at a time, and bytes of text that it aligns at a time.
FAN, PORTION = 16, 1 << 20
#: Where both tokenizers end a token: before a space that follows anything but white space.
WORD_START = re.compile(r"(?<=\S)(?= )")


class Fragment(NamedTuple):
    """Tokens as packed 32-bit codes: twice the id, plus one for the last token of either side of a closed group.

    Ids of the second tokenizer start after those of the first.  Up to the first common end, or up to the end if there is none
    (``closes`` is false), tokens are in the head.
    """

    closes: bool
    head_a: bytes = b""
    head_b: bytes = b""
    groups: bytes = b""
    tail_a: bytes = b""
    tail_b: bytes = b""
    same_bytes: bool = True


#: What stands before a text: nothing is open.
BEGIN = Fragment(True)


def close(a: bytes, b: bytes) -> bytes:
    """A closed group of open tokens."""
    last = lambda codes: codes[:-4] + bytes([codes[-4] | 1]) + codes[-3:]
    return last(a) + last(b) if a and b else b""


def join(fragments: Iterable[Fragment]) -> Fragment:
    """The fragment of all ranges together, which follow one another."""
    head, groups, a, b, same = None, [], b"", b"", True
    for part in fragments:
        a, b, same = a + part.head_a, b + part.head_b, same and part.same_bytes
        if part.closes:
            if head is None:
                head = a, b
            else:
                groups.append(close(a, b))
            groups.append(part.groups)
            a, b = part.tail_a, part.tail_b
    return Fragment(False, a, b, same_bytes=same) if head is None else Fragment(True, *head, b"".join(groups), a, b, same)


class Aligner:
    """Aligns texts, a space put before them, by a byte-level BPE and a SentencePiece model that adds that space itself."""

    def __init__(self, ranks: bytes, pieces: bytes):
        tokens = read_ranks(ranks)
        self.bpe = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        names = self.pieces.id_to_piece(list(range(self.pieces.vocab_size())))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the model has pieces that reach beyond a word")
        self.piece_bytes = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.first_b = max(tokens.values()) + 1
        self.size_a, self.size_b = np.zeros(self.first_b, np.int64), np.array([len(b) for b in self.piece_bytes])
        self.size_a[list(tokens.values())] = [len(token) for token in tokens]
        #: The text of each code in a list of groups.
        self.texts = [f"{i}{end}" for i in range(self.first_b) for end in ",|"] + [f"{i}{end}" for i in range(len(names)) for end in ",;"]

    def align(self, text: str, start: int = 0, stop: int | None = None) -> Fragment:
        """The fragment of the tokens of a text that end after byte ``start`` and not after ``stop``.

        The text begins with a space, and at a place where both tokenizers end a token.
        """
        if not text:
            return BEGIN
        data = text.encode()
        stop = len(data) if stop is None else stop
        a, b = self.bpe.encode_to_numpy(text, disallowed_special=()).astype(np.int32), self.pieces.encode(text[1:]) or [self.pieces.piece_to_id("▁")]
        same = b"".join(map(self.piece_bytes.__getitem__, b)) == data  # a byte-level BPE gives back every text
        b = np.array(b, np.int32)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        inside_a, inside_b = (slice(*np.searchsorted(ends, [start, stop], side="right")) for ends in (ends_a, ends_b))
        _, last_a, last_b = np.intersect1d(ends_a[inside_a], ends_b[inside_b], assume_unique=True, return_indices=True)
        a, b = 2 * a[inside_a], 2 * (self.first_b + b[inside_b])
        if not len(last_a):
            found = Fragment(False, a.tobytes(), b.tobytes(), same_bytes=same)
        else:
            (first_a, first_b), (n_a, n_b) = (last_a[0] + 1, last_b[0] + 1), (last_a[-1] + 1, last_b[-1] + 1)
            head, tail = (a[:first_a].tobytes(), b[:first_b].tobytes()), (a[n_a:].tobytes(), b[n_b:].tobytes())
            a[last_a] |= 1
            b[last_b] |= 1
            # A token's place is its own number and that of the other side's tokens in the groups before it, or up to it.
            codes, to_a, to_b = np.empty(n_a + n_b, np.int32), np.arange(n_a), np.arange(n_b)
            codes[to_a + np.r_[0, last_b + 1][np.searchsorted(last_a, to_a)]] = a[:n_a]
            codes[to_b + (last_a + 1)[np.searchsorted(last_b, to_b)]] = b[:n_b]
            found = Fragment(True, *head, codes[first_a + first_b:].tobytes(), *tail, same)
        return found if start else join([BEGIN, found])

    def read(self, whole: Fragment) -> tuple[int, int, str, np.ndarray]:
        """Of a whole text's fragment: both numbers of tokens, its groups as text, and the last two ids of each group, packed."""
        codes = np.frombuffer(whole.groups if whole.same_bytes else b"", np.int32)
        is_b, ids = codes >= 2 * self.first_b, codes.astype(np.int64) >> 1
        last = (codes & 1).astype(bool)
        links = ids[last & ~is_b] << 32 | ids[last & is_b] - self.first_b
        n_b = int(is_b.sum())
        return len(codes) - n_b, n_b, "".join(map(self.texts.__getitem__, codes.tolist())), links

    def read_words(self, words: list[str]) -> list[tuple[int, int, str, np.ndarray]]:
        """What ``read`` returns for each word; most words are aligned together, as one text."""
        # Between these words both tokenizers end a token, whatever comes next.
        apart = [i for i, w in enumerate(words) if w[-1].isspace() or "▁" in w]
        out = dict(zip(apart, (self.read(self.align(words[i])) for i in apart)))
        rest = [i for i in range(len(words)) if i not in out]
        whole = self.align("".join([words[i] for i in rest]))
        if not whole.same_bytes:
            return [self.read(self.align(w)) for w in words]
        codes = np.frombuffer(whole.groups, np.int32)
        is_b = codes >= 2 * self.first_b
        sizes = np.r_[self.size_a, self.size_b][codes >> 1]
        ends = np.cumsum([len(words[i].encode()) for i in rest])
        cuts = np.searchsorted(np.cumsum(np.where(is_b, sizes, 0)), ends) + 1
        n_b, last = np.r_[0, np.cumsum(is_b)], (codes & 1).astype(bool)
        links = (codes[last & ~is_b].astype(np.int64) >> 1) << 32 | (codes[last & is_b] >> 1) - self.first_b
        n_links = np.r_[0, np.cumsum(last & is_b)]
        texts = list(map(self.texts.__getitem__, codes.tolist()))
        for i, start, stop in zip(rest, np.r_[0, cuts[:-1]].tolist(), cuts.tolist()):
            of_b = int(n_b[stop] - n_b[start])
            out[i] = stop - start - of_b, of_b, "".join(texts[start:stop]), links[n_links[start]:n_links[stop]]
        return [out[i] for i in range(len(words))]

    def read_texts(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray]]:
        """What ``read`` returns for each text.  Every distinct word is aligned once."""
        number: dict[str, int] = {}
        rows = [[number.setdefault(w, len(number)) for w in WORD_START.split(t)] if t else [] for t in texts]
        words = list(number)
        found = [word for i in range(0, len(words), 1000) for word in self.read_words(words[i:i + 1000])]
        n_a, n_b, groups, links = zip(*found) if found else ((),) * 4
        n_a, n_b = np.array(n_a, np.int64), np.array(n_b, np.int64)
        none = 0, 0, "", np.empty(0, np.int64)
        return [(int(n_a[row].sum()), int(n_b[row].sum()), "".join(map(groups.__getitem__, row)), np.concatenate([links[w] for w in row]))
                if row and n_a[row].all() else none for row in rows]


@lru_cache(2)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def byte_ranges(text: str, size: int = RANGE, longest_word: int = WORD) -> list[dict]:
    """Ranges of about ``size`` bytes, each with the text of all words it touches, for ``Aligner.align``.

    A range ends at a multiple of ``size``, within a word if need be, but after a word that is longer than ``longest_word``.
    """
    words = WORD_START.split(text)
    ends = np.cumsum([len(w.encode()) for w in words])
    starts = np.r_[0, ends[:-1]]
    cuts = [0]
    for at in range(size, int(ends[-1]), size):
        word = np.searchsorted(ends, at)
        cut = at if ends[word] - starts[word] <= longest_word else int(ends[word])
        cuts += [cut] if cuts[-1] < cut < ends[-1] else []
    out = []
    for start, stop in zip(cuts, [*cuts[1:], int(ends[-1])]):
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
        out.append({"text": "".join(words[first:last + 1]), "start": start - int(starts[first]), "stop": stop - int(starts[first])})
    return out


FRAGMENT = pa.struct([("closes", pa.bool_()), *((name, pa.binary()) for name in ("head_a", "head_b", "groups", "tail_a", "tail_b")), ("same_bytes", pa.bool_())])
FRAGMENT_DDL = "struct<closes:boolean,head_a:binary,head_b:binary,groups:binary,tail_a:binary,tail_b:binary,same_bytes:boolean>"


def _column(fragments: Iterable[Fragment]) -> pa.Array:
    return pa.array([f._asdict() for f in fragments], FRAGMENT)


def _long_texts(rows: DataFrame, ranks: bytes, pieces: bytes, size: int) -> DataFrame:
    """(doc_id, fragment) of whole texts whose ranges are read by different tasks and joined FAN at a time."""
    @F.arrow_udf("array<struct<text:string,start:int,stop:int>>")
    def ranges(texts: pa.Array) -> pa.Array:
        return pa.array([byte_ranges(t.as_py(), size) for t in texts], pa.list_(pa.struct([("text", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))

    @F.arrow_udf(FRAGMENT_DDL)
    def aligned(*columns: pa.Array) -> pa.Array:
        align = aligner(ranks, pieces).align
        return _column(align(*row) for row in zip(*(c.to_pylist() for c in columns)))

    @F.arrow_udf(FRAGMENT_DDL)
    def joined(lists: pa.Array) -> pa.Array:
        return _column(join(Fragment(**f) for f in row.as_py()) for row in lists)

    parts = rows.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", F.posexplode(ranges("text")).alias("part", "range"))
    parts = stored(parts.repartition("row", "part"), "text-ranges")
    last = parts.agg(F.max("part")).first()[0] or 0
    parts = parts.select("doc_id", "row", "part", aligned("range.text", "range.start", "range.stop").alias("fragment"))
    while last:
        gathered = F.sort_array(F.collect_list(F.struct("part", "fragment")))
        parts = parts.groupBy("doc_id", "row", F.expr(f"part div {FAN}").cast("int").alias("part")).agg(gathered.alias("parts")).select(
            "doc_id", "row", "part", joined(F.col("parts.fragment")).alias("fragment"))
        last //= FAN
    return parts.select("doc_id", "fragment")


def align_texts(docs: DataFrame, ranks: bytes, pieces: bytes, size: int = RANGE) -> DataFrame:
    """Aligns the tokens of two tokenizers over every text of ``docs`` (doc_id, text), to which a space is put in front.

    ``ranks`` is the file of a byte-level BPE (a), ``pieces`` that of a SentencePiece model (b).  Returns one row per row:
    doc_id, n_a and n_b (tokens), groups (``a1,a2|b1;a3|b2,b3``: ids that stand for the same bytes) and links (for each group
    the two tokens that end it, a << 32 | b).  Null and empty texts, and texts that a tokenizer does not give back byte for
    byte, have no tokens.  Special tokens' strings are plain text.
    """
    text = F.concat(F.lit(" "), F.when(F.col("text") != "", F.col("text")))
    rows = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    is_long = F.octet_length("text") > size
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, groups string, links array<long>"

    def table(ids: pa.Array, found: list[tuple[int, int, str, np.ndarray]]) -> pa.RecordBatch:
        n_a, n_b, groups, links = zip(*found)
        offsets = pa.array(np.cumsum([0, *map(len, links)]).astype(np.int32))
        return pa.RecordBatch.from_arrays([ids, pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array([g[:-1] for g in groups], pa.string()),
                                           pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(links)))], names=["doc_id", "n_a", "n_b", "groups", "links"])

    def short_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.portions(batches, most_bytes=PORTION):
            yield table(batch.column("doc_id"), aligner(ranks, pieces).read_texts(batch.column("text").to_pylist()))

    def long_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in arrays.in_slices(batch, 1):
                yield table(row.column("doc_id"), [aligner(ranks, pieces).read(Fragment(**row.column("fragment")[0].as_py()))])

    return rows.filter(~is_long).mapInArrow(short_texts, schema).unionByName(
        _long_texts(rows.filter(is_long), ranks, pieces, size).mapInArrow(long_texts, schema))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts, and the highest count of any pair with the same second token.

    Of two linked tokens one ends with the other, so there are at most as many pairs as the vocabularies' tokens have ends: a
    few hundred thousand, however large the corpus is.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).withColumn("b", F.expr("link & 4294967295"))
    return counts.join(counts.groupBy("b").agg(F.max("n").alias("most")), "b").select("link", "n", "most")
