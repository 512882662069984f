"""Conversations as training text that reads back as exactly the same turns.

The template marks who speaks:

    <s>[SYSTEM_PROMPT] text [/SYSTEM_PROMPT]   a system turn
    [INST] text [/INST]                        a user turn
     text</s>                                  an assistant turn
    [ROLE] name [TEXT] text [/ROLE]            any other role

``<s>`` stands once, before the first turn. A text may itself hold such a
mark. Every turn is therefore read back by the same parser that readers use,
and if that does not recover it, the marks in its text are escaped with a
backslash after their first character (``[\\INST]``) until it does. The parser
removes one backslash, so texts that hold escaped marks come back unchanged
too. Plain texts stay as they are.

The loss mask covers the assistants' texts and nothing else.

Missing texts and roles are empty. Turns are ordered by number, those without
one first, and by role and text where numbers repeat; repeated rows are turns
of their own. Rows without a conversation id form one conversation. Other
columns are ignored. A conversation of any length is written in parts that end
between turns; its text is their concatenation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starling.llm.ordered import batches_of, gathered, rows_of

START = "<s>"
PART_CHARACTERS = 1 << 20
READ_BACK = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_FRAMES = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]")}
_CLOSING = {START: None, "[ROLE]": "[TEXT]", "[TEXT]": "[/ROLE]", **dict(_FRAMES.values())}
_NAMES = {opening: role for role, (opening, _) in _FRAMES.items()}
_MARK = re.compile(r"</?s>|\[/?(?:INST|SYSTEM_PROMPT|ROLE)\]|\[TEXT\]")
_REST = r"(\\*(?:/?s>|/?(?:INST|SYSTEM_PROMPT|ROLE)\]|TEXT\]))"
_ANY_MARK, _ESCAPED_MARK = re.compile(r"([<\[])" + _REST), re.compile(r"([<\[])\\" + _REST)


class NotATurn(ValueError):
    """Text that the template's grammar does not produce."""


def escape(text: str) -> str:
    return _ANY_MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"\1\2", text)


def parse(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; start and end frame its text as it stands."""
    at, marks = 0, _MARK.finditer(text)

    def upto(expected: str, trailing: int) -> tuple[int, int]:
        """Where the content before the next mark lies, without its outer spaces."""
        nonlocal at
        mark = next(marks, None)
        if mark is None or mark[0] != expected:
            raise NotATurn(f"{expected} expected after character {at}")
        start, end = at + 1, mark.start() - trailing
        if end < start or text[at] != " " or (trailing and text[end] != " "):
            raise NotATurn(f"no space around the text at character {at}")
        at = mark.end()
        return start, end

    while at < len(text):
        opening = next((m for m in _CLOSING if text.startswith(m, at)), None)
        if opening is None:
            role, (start, end) = "assistant", upto("</s>", 0)
        else:
            next(marks)
            at += len(opening)
            if opening == START:
                continue
            role = _NAMES.get(opening)
            if role is None:
                start, end = upto("[TEXT]", 1)
                role = unescape(text[start:end])
                opening = "[TEXT]"
            start, end = upto(_CLOSING[opening], 1)
        yield role, unescape(text[start:end]), start, end


def _written(role: str, text: str) -> str:
    if role == "assistant":
        return f" {text}</s>"
    if role in _FRAMES:
        opening, closing = _FRAMES[role]
        return f"{opening} {text} {closing}"
    return f"[ROLE] {escape(role)} [TEXT] {text} [/ROLE]"


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, and where its text stands in it."""
    content = text
    while True:
        written = _written(role, content)
        try:
            (read,) = parse(written)
            if read[:2] == (role, text):
                return written, *read[2:]
        except ValueError:
            pass
        if content != text:
            raise NotATurn(f"a turn of {role!r} does not read back")
        content = escape(text)


def _parts(turns: Iterable[tuple[str | None, str | None]]) -> Iterator[tuple[str, list[dict]]]:
    """A conversation's text in parts, each with the spans under the loss mask."""
    pieces, size, loss = [START], len(START), []
    for role, text in turns:
        written, start, end = render(role or "", text or "")
        if role == "assistant":
            loss.append({"start": size + start, "end": size + end})
        pieces.append(written)
        size += len(written)
        if size >= PART_CHARACTERS:
            yield "".join(pieces), loss
            pieces, size, loss = [], 0, []
    if pieces:
        yield "".join(pieces), loss


def format_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, part, text, loss) for each conversation of ``turns``, in order.

    ``turns`` has the columns turn, role and text. ``loss`` lists the spans of
    ``text`` to learn from, in characters.
    """
    rows = turns.select(F.col(id_col).alias("id"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL("part long, text string, loss array<struct<start:long,end:long>>")])
    out = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talks = groupby(rows_of(batches), itemgetter(0))
        yield from batches_of(
            ((key, n, *part) for key, talk in talks for n, part in enumerate(_parts((r, t) for _, _, r, t in talk))), out
        )

    return gathered(rows, "id", "turn", "role", "text").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What a reader recovers from each conversation, as lengths and digests.

    ``formatted`` holds each conversation's parts next to each other, in
    order, as ``format_conversations`` returns them. Files are first brought
    into that order with ``gathered(files, id, "part")``.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed of
    each turn; ``loss_sha256`` the unescaped text under the loss mask.
    """
    id_col = formatted.columns[0]
    schema = T.StructType([formatted.schema[id_col], *T.StructType.fromDDL(READ_BACK)])
    out = to_arrow_schema(schema)

    def recovered(parts: Iterable[tuple]) -> tuple:
        turns, loss, n_turns, loss_chars, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, _, text, spans in parts:
            size += len(text)
            for role, said, _, _ in parse(text):
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in spans:
                learned = unescape(text[span["start"] : span["end"]])
                loss.update(learned.encode())
                loss_chars += len(learned)
        return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(((key, *recovered(parts)) for key, parts in groupby(rows_of(batches), itemgetter(0))), out)

    return formatted.select(id_col, "part", "text", "loss").mapInArrow(run, schema)
