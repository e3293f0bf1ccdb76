"""Chat formatting: conversations rendered by a template that is only ever called, never looked into.

To learn where each turn stands in the output, the template renders the conversation's first turn, first two turns, and
so on.  What one more turn adds is that turn's span.  If an output does not begin with the one before, the template has
rewritten history, and positions inside it cannot be trusted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
START, END = "<|im_start|>", "<|im_end|>"
FORMATTED = ("conv_id long, formatted string, n_turns long, rewrites_history boolean, "
             "turns array<struct<start:int,end:int>>, loss array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    r"""Make ``<|`` impossible in ``text``: one backslash is put between, also where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def marked_turns(turns: list[Turn]) -> str:
    """The standard template: every turn between start and end marks, control strings inside texts escaped."""
    return "".join(f"{START}{_role(role)}\n{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.S)
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)) for role, text in found]


def turn_spans(turns: list[Turn], template: Template, learn_from: str = "assistant") -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], bool]:
    """The rendered conversation, each turn's span, the spans of texts by ``learn_from``, and whether history changed.

    A text's place in its turn is found by rendering the turn with two other texts and looking where they part.  A
    template that rewrites history yields no spans.
    """
    before, spans, loss = template([]), [], []
    for n, (role, text) in enumerate(turns, 1):
        now = template(turns[:n])
        if not now.startswith(before):
            return template(turns), [], [], True
        spans.append((len(before), len(now)))
        if role == learn_from and text:
            a, b = (template([*turns[:n - 1], (role, probe)]) for probe in "ab")
            at = next((i for i in range(len(before), len(a)) if a[i] != b[i]), len(a))
            loss.append((at, at + len(now) - len(a) + 1))
        before = now
    return before, spans, loss, False


def format_conversations(conversations: DataFrame, template: Template = marked_turns, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text), turns in order.

    Returns conv_id, formatted, n_turns, rewrites_history, turns and loss (spans in characters of ``formatted``).  Null
    roles and texts count as empty; repeated turns all stay, ordered by role and text; rows without a conv_id form one
    conversation.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("said"))

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        pairs = lambda found: [{"start": s, "end": e} for s, e in found]
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                said = [[(t["role"], t["text"]) for t in turns] for turns in part.column("said").to_pylist()]
                text, spans, loss, rewritten = zip(*(turn_spans(turns, template, learn_from) for turns in said))
                yield pa.RecordBatch.from_arrays([
                    part.column("conv_id"), pa.array(text, pa.string()), pa.array(map(len, said), pa.int64()), pa.array(rewritten, pa.bool_()),
                    pa.array(map(pairs, spans), span), pa.array(map(pairs, loss), span),
                ], names=["conv_id", "formatted", "n_turns", "rewrites_history", "turns", "loss"])
    return whole.mapInArrow(task, FORMATTED)


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the output alone.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn), loss_chars and loss_sha256 (the
    original text under the loss spans) and formatted_chars.
    """
    from hashlib import sha256

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append((conv, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(learnt),
                             sha256(learnt.encode()).hexdigest(), len(text)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        task, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
