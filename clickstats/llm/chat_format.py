"""Conversations as training text: turn marks, loss mask and places for attachments.

A message's content is a list of typed parts.  A visitor turns each part into text:
its own text with control strings escaped, or one placeholder for an image, a
recording or a document.  Placeholders stand in the order of the parts; beside the
text, a list says which attachment each one stands for and how many tokens it takes
once the model's encoder has replaced it.

Control strings are those of the template and of other common chat templates, so
that no text can end its own turn.  Escaping puts a backslash behind a control
string's first character, or one more if backslashes are there already; taking one
away gives the text back.

A formatted conversation reads::

    <|turn|>user
    What is this? <|image|><|end|>
    <|turn|>assistant
    A bridge.<|end|>
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How control strings begin: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>)"
PLAIN = re.compile(r"([<\[])(\\*)" + CONTROL)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(r"<\|turn\|>(.*)\n")
END = "<|end|>\n"
PLACEHOLDER = re.compile(r"<\|(image|audio|document)\|>")

#: A part of a message in Spark's types.  Besides ``kind`` (text, image, audio, document), each kind has fields of its own.
PART = "struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"
#: What a formatted conversation has, in Spark's and in Arrow's types.
FORMATTED = ("text string, loss array<struct<start: bigint, end: bigint>>, "
             "attachments array<struct<position: bigint, kind: string, reference: string, tokens: bigint>>, "
             "n_turns bigint, attachment_tokens bigint")
TYPES = {
    "text": pa.string(),
    "loss": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "attachments": pa.list_(pa.struct(
        {"position": pa.int64(), "kind": pa.string(), "reference": pa.string(), "tokens": pa.int64()})),
    "n_turns": pa.int64(), "attachment_tokens": pa.int64(),
}


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Flattens the parts of a conversation's messages to text, noting what each placeholder stands for.

    An image takes a token for each square of ``patch`` pixels that it touches, a
    recording ``per_second`` tokens a second and a document ``per_page`` a page; each
    takes one at least, also where its size is unknown."""

    def __init__(self, patch: int = 28, per_second: float = 25.0, per_page: int = 1024):
        self.patch, self.per_second, self.per_page = patch, per_second, per_page
        self.attachments: list[dict] = []

    def visit(self, part: dict | None, position: int) -> str:
        """The text of a part that starts at ``position`` of the conversation's text."""
        if part is None:
            return ""
        method = getattr(self, f"visit_{part['kind'] or 'text'}", None)
        if method is None:
            raise ValueError(f"a part of a message is of unknown kind {part['kind']!r}")
        return method(part, position)

    def visit_text(self, part: dict, position: int) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict, position: int) -> str:
        side = lambda pixels: math.ceil((pixels or 0) / self.patch)
        return self._attach(part, position, side(part["width"]) * side(part["height"]))

    def visit_audio(self, part: dict, position: int) -> str:
        return self._attach(part, position, math.ceil((part["seconds"] or 0) * self.per_second))

    def visit_document(self, part: dict, position: int) -> str:
        return self._attach(part, position, (part["pages"] or 0) * self.per_page)

    def _attach(self, part: dict, position: int, tokens: int) -> str:
        self.attachments.append(
            {"position": position, "kind": part["kind"], "reference": part["reference"], "tokens": max(1, tokens)})
        return f"<|{part['kind']}|>"


def format_turns(turns: list[dict], visitor: PartVisitor) -> dict:
    """One conversation's text, the spans that training learns from, and its attachments.

    Each turn has ``role`` and ``parts``.  What assistants say counts for the loss, without
    placeholders and turn marks."""
    pieces, loss, at = [], [], 0

    def put(piece: str) -> None:
        nonlocal at
        pieces.append(piece)
        at += len(piece)

    for turn in turns:
        role = turn["role"] or ""
        put(f"<|turn|>{escape(role.replace('\\', r'\\').replace('\n', r'\n'))}\n")
        texts: list[dict] = []
        for part in [*(turn["parts"] or []), None]:
            if part is not None and (part["kind"] or "text") == "text":
                texts.append(part)
                continue
            # Texts in a row are escaped as one: a control string may begin in one and end in the next.
            start = at
            put(visitor.visit({"kind": "text", "text": "".join(x["text"] or "" for x in texts)}, at))
            if role == "assistant" and at > start:
                loss.append({"start": start, "end": at})
            texts = []
            put(visitor.visit(part, at))
        put(END)
    return {"text": "".join(pieces), "loss": loss, "attachments": visitor.attachments, "n_turns": len(turns),
            "attachment_tokens": sum(x["tokens"] for x in visitor.attachments)}


def parse_turns(text: str, attachments: list[dict] | None = None) -> list[dict]:
    """The turns of a formatted conversation: role and parts, as they went in.

    Neighbouring texts come back as one part, empty ones not at all."""
    left, turns, at = iter(attachments or []), [], 0
    while at < len(text):
        mark = TURN.match(text, at)
        end = text.index(END, mark.end())
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(mark[1]))
        parts = []
        for i, piece in enumerate(PLACEHOLDER.split(text[mark.end():end])):
            if i % 2:
                parts.append({"kind": piece, "reference": next(left, {}).get("reference")})
            elif piece:
                parts.append({"kind": "text", "text": unescape(piece)})
        turns.append({"role": role, "parts": parts})
        at = end + len(END)
    return turns


def loss_texts(text: str, loss: list[dict]) -> Iterator[str]:
    """What the loss mask covers, piece by piece, as it was before escaping."""
    return (unescape(text[x["start"]:x["end"]]) for x in loss)


def text_part(text: Column) -> Column:
    """A message's content that is one text, as a list of parts."""
    other = {"reference": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in other.items()]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *nothing))


def format_conversations(messages: DataFrame, visitor: Callable[[], PartVisitor] = PartVisitor) -> DataFrame:
    """One row per conversation: conv_id, text, loss, attachments, n_turns, attachment_tokens.

    ``messages`` has conv_id, turn, role and ``parts`` (an array of PART).  Turns stand by
    ``turn``, those with equal numbers by role and content, nulls first; rows that repeat
    are turns of their own.  Null roles and texts count as empty; a message without parts
    is an empty turn.  Messages with a null conv_id are one conversation.  Other columns
    are ignored.  ``loss`` and ``attachments`` give places in code points of ``text``.  A
    conversation is one training text, so a task holds one of them whole at a time.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):  # one by one, as each may be long
                found = format_turns(batch["turns"][row].as_py(), visitor())
                yield pa.RecordBatch.from_arrays(
                    [batch["conv_id"].slice(row, 1), *(pa.array([found[k]], t) for k, t in TYPES.items())], ["conv_id", *TYPES])

    kind = messages.schema["conv_id"].dataType.simpleString()
    grouped = messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    return grouped.mapInArrow(each, f"conv_id {kind}, {FORMATTED}")
