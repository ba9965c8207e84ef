"""Chat formatting with any template: turns are located by rendering ever longer prefixes.

The template is a black box, a function from a list of turns to text.  It is
rendered for the first turn, the first two, and so on; what a longer prefix
adds is the span of its last turn.  A template that changes what it wrote
before (it drops old turns, say, or rewrites the system prompt) is detected,
because the shorter output is then no longer a prefix of the longer one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

HEAD, BODY, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: str) -> str:
    """Make control strings inside a text harmless; `unescape` restores it exactly."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Undo `escape`."""
    # Between doubled backslashes only escaped marks are left.
    return "\\".join(part.replace("<\\|", "<|") for part in text.split("\\\\"))


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn marked with its role, texts escaped."""
    return "".join(f"{HEAD}{escape(role)}{BODY}{escape(text)}{END}\n" for role, text in turns)


def turn_spans(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int]], int]:
    """The formatted conversation, the (start, end) of each turn, and how many turns rewrote what stood before."""
    shown, spans, rewrites = template([]), [], 0
    for k in range(1, len(turns) + 1):
        longer = template(turns[:k])
        start = len(shown)
        if not longer.startswith(shown):
            rewrites += 1
            start = next((i for i, (a, b) in enumerate(zip(shown, longer)) if a != b), min(len(shown), len(longer)))
            spans = [(min(a, start), min(b, start)) for a, b in spans]
        spans.append((start, len(longer)))
        shown = longer
    return shown, spans, rewrites


def text_span(formatted: str, span: tuple[int, int], text: str) -> tuple[int, int]:
    """Where a turn's escaped text stands inside the turn's span; an empty span if the template left it out."""
    shown = escape(text)
    marker = formatted.find(BODY, *span)
    at = formatted.find(shown, marker + len(BODY) if marker >= 0 else span[0], span[1])
    return (at, at + len(shown)) if at >= 0 else (span[1], span[1])


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained_role: str = "assistant") -> DataFrame:
    """Format conversations and mark what a model is trained on.

    turns: (conv_id, turn, role, text).  Turns go by number; equal numbers go
    by role, then text; null texts and roles are empty.  Returns one row per
    conv_id: (conv_id, formatted, turns, losses, rewrites): turns are the spans
    of all turns, losses those of the texts of `trained_role`, as arrays of
    (start, end) in code points.  A null conv_id is a conversation of its own.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        pairs = lambda rows: pa.array([[{"start": a, "end": b} for a, b in row] for row in rows], spans)
        for batch in batches:
            shown, places, losses, rewrites = [], [], [], []
            for conversation in batch.column("conversation").to_pylist():
                said = [(t["role"], t["text"]) for t in conversation]
                text, found, changed = turn_spans(template, said)
                shown.append(text)
                places.append(found)
                losses.append([text_span(text, s, t) for s, (role, t) in zip(found, said, strict=True) if role == trained_role])
                rewrites.append(changed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(shown, pa.string()), pairs(places), pairs(losses), pa.array(rewrites, pa.int32())],
                names=["conv_id", "formatted", "turns", "losses", "rewrites"])

    span = "array<struct<start: long, end: long>>"
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("conversation"))
            .mapInArrow(run, f"conv_id long, formatted string, turns {span}, losses {span}, rewrites int"))


def read_turn(marked: str) -> Turn:
    """Role and text of one turn that `marked_turns` wrote."""
    role, text = marked.removeprefix(HEAD).removesuffix("\n").removesuffix(END).split(BODY, 1)
    return unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations formatted by `marked_turns` back, and reduce them to counts and digests.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): digests of role, line feed, text, line feed per turn, and
    of all text under the loss mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text = r["formatted"]
                said = [read_turn(text[s["start"] : s["end"]]) for s in r["turns"]]
                trained = "".join(unescape(text[s["start"] : s["end"]]) for s in r["losses"])
                rows.append((r["conv_id"], len(said), sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest(),
                             len(trained), sha256(trained.encode()).hexdigest(), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "turns", "losses").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
