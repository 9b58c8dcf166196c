"""Formatting conversations with any template, and finding out where each turn went.

A template is a function from a list of ``(role, text)`` turns to one string.
It is called on ever longer beginnings of a conversation; comparing one output
with the next shows which part the last turn added, and whether the template
changed what it had written before.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

# Turns rendered together by a template that formats each turn on its own; longer conversations go on in a new block.
BLOCK_TURNS = 64

TURN = "struct<role:string,start:long,end:long,text_start:long,text_end:long>"
BLOCK_SCHEMA = f"conv_id long, block long, formatted string, turns array<{TURN}>, rewrites_history boolean"

# Strings with a meaning to chat models; inside a text they are broken up by a backslash.
CONTROL = ("</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|", "|>")


def escape(text: str) -> str:
    """The text without control strings; :func:`unescape` gives it back."""
    text = text.replace("\\", "\\\\")
    for control in CONTROL:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: role and text of each turn between control strings."""
    return "".join(f"<|{escape(role)}|>{escape(text)}</s>" for role, text in turns)


def locate_turns(template: Template, turns: list[tuple[str, str]]) -> tuple[str, list[tuple], bool]:
    """The formatted turns, ``(role, start, end, text_start, text_end)`` of each, and whether history was rewritten.

    The place of a text within its turn is where the outputs for two different
    texts part, from the front and from the back. If the template rewrote what
    came before, a turn starts where its output first differs from the last.
    """
    output, places, rewrites = "", [], False
    for i, (role, text) in enumerate(turns):
        before, output = output, template(turns[:i + 1])
        kept = len(before) if output.startswith(before) else len(commonprefix([before, output]))
        rewrites |= kept < len(before)
        one, other = (template([*turns[:i], (role, probe)]) for probe in "ab")
        head = len(commonprefix([one, other]))
        tail = len(commonprefix([one[:head:-1], other[:head:-1]]))
        places.append((role, kept, len(output), head, len(output) - tail))
    return output, places, rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         block_turns: int = BLOCK_TURNS, turns_alone: bool | None = None) -> DataFrame:
    """Formatted conversations: ``conv_id, block, formatted, turns, rewrites_history``.

    ``turns`` of the result gives each turn's role and, in code points of
    ``formatted``, where it and its text lie. Input rows are ordered by
    ``turn`` (NULL first), then role and text; NULL roles and texts count as
    empty, repeated rows as turns of their own, and rows without a conv_id form
    one conversation.

    ``turns_alone`` tells that the template formats every turn on its own,
    whatever came before; the default template does, others are taken not to.
    Blocks of up to ``block_turns`` turns then bound the memory for a
    conversation of any length; its blocks follow one another in one partition.
    Any other template gets each turn with the whole conversation before it, in
    one block, so that a conversation has to fit in a task's memory and takes
    time with the square of its length.
    """
    if turns_alone is None:
        turns_alone = template is marked_turns

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, block, waiting = None, 0, []
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if waiting and (conv_id != conv or turns_alone and len(waiting) == block_turns):
                    done.append((conv, block, *locate_turns(template, waiting)))
                    block, waiting = (block + 1 if conv_id == conv else 0), []
                conv = conv_id
                waiting.append((role or "", text or ""))
            yield _blocks(done)
        if waiting:
            yield _blocks([(conv, block, *locate_turns(template, waiting))])

    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(render, BLOCK_SCHEMA))


def _blocks(rows: list[tuple]) -> pd.DataFrame:
    names = ["role", "start", "end", "text_start", "text_end"]
    out = pd.DataFrame([(*r[:3], [dict(zip(names, t, strict=True)) for t in r[3]], r[4]) for r in rows],
                       columns=["conv_id", "block", "formatted", "turns", "rewrites_history"])
    return out.astype({"conv_id": "Int64"})


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, read from the formatted text alone and its turns' places.

    One row a conversation: ``conv_id, n_turns, turns_sha256`` (over role,
    newline, text, newline of each turn), ``loss_chars`` and ``loss_sha256``
    (over the assistants' texts, unescaped), ``formatted_chars``. Takes the
    result of :func:`format_conversations` with the default template, as it is.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        open_row: list | None = None

        def closed(row: list) -> tuple:
            return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in row)

        for batch in batches:
            done = []
            for conv_id, block, text, turns in zip(
                    batch["conv_id"], batch["block"], batch["formatted"], batch["turns"], strict=True):
                if not block:
                    if open_row:
                        done.append(closed(open_row))
                    open_row = [None if pd.isna(conv_id) else int(conv_id), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in turns:
                    head = text[turn["start"]:turn["text_start"]]
                    role, said = unescape(head[2:-2]), unescape(text[turn["text_start"]:turn["text_end"]])
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{said}\n".encode())
                    if role == "assistant":
                        open_row[3] += len(said)
                        open_row[4].update(said.encode())
                open_row[5] += len(text)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if open_row:
            yield pd.DataFrame([closed(open_row)], columns=names).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
