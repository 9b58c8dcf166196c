"""Token counts that follow edits without counting whole texts again.

A text is divided into segments at white space, where no token can reach
across. A tree over the segments holds sums of characters and tokens; an edit
descends it to the segments it touches, only these are encoded again, and the
sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrends.llm.tokens import WordEncoder, vocabulary_path, word_encoder

# Least characters of a segment; it ends at the next white space.
SEGMENT_CHARS = 512
SEGMENT = re.compile(r"[\s\S]{%d}[^ \t-\r]*[ \t-\r]*" % SEGMENT_CHARS)

EDIT = "struct<start:int,length:int,text:string>"


class TokenTree:
    """Segments of one text under a binary tree of (characters, tokens) sums."""

    def __init__(self, text: str, encoder: WordEncoder):
        self._encoder = encoder
        cut = [m.end() for m in SEGMENT.finditer(text)]
        self.segments = [text[a:b] for a, b in zip([0, *cut], [*cut, len(text)], strict=True)]
        self._leaves = 1 << (len(self.segments) - 1).bit_length()
        self.sums = np.zeros((2 * self._leaves, 2), np.int64)
        sizes = np.array([[len(s) for s in self.segments], encoder.counts(self.segments)]).T
        self.sums[self._leaves:self._leaves + len(sizes)] = sizes
        level = self._leaves
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2
        self.encoded_chars = 0

    @property
    def tokens(self) -> int:
        return int(self.sums[1][1])

    @property
    def text(self) -> str:
        return "".join(self.segments)

    def _find(self, position: int) -> tuple[int, int]:
        """The segment that holds a position, and the place inside it."""
        node = 1
        while node < self._leaves:
            node *= 2
            if position >= self.sums[node][0] and self.sums[node + 1][0]:
                position -= int(self.sums[node][0])
                node += 1
        return node - self._leaves, position

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start`` by ``new``; both are cut to the text's bounds."""
        start = min(max(start, 0), int(self.sums[1][0]))
        end = min(start + max(length, 0), int(self.sums[1][0]))
        first, at = self._find(start)
        last, to = self._find(end)
        changed = self.segments[first][:at] + new + self.segments[last][to:]
        touched = range(first, last + 1)
        # A word may now run on into the next segment, or out of the one before: those join the edited one.
        while touched.stop < len(self.segments) and changed[-1:] not in _SPACE:
            changed += self.segments[touched.stop]
            touched = range(touched.start, touched.stop + 1)
        while touched.start and changed[:1] not in _SPACE and self._last_char(touched.start - 1) not in _SPACE:
            changed = self.segments[touched.start - 1] + changed
            touched = range(touched.start - 1, touched.stop)
        for i in touched:
            self._set(i, changed if i == touched.start else "")

    def _last_char(self, segment: int) -> str:
        return self.segments[segment][-1:] or "x"

    def _set(self, segment: int, text: str) -> None:
        self.segments[segment] = text
        self.encoded_chars += len(text)
        node = segment + self._leaves
        change = np.array([len(text), self._encoder.counts([text])[0]]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


_SPACE = ("", *" \t\n\v\f\r")


def count_after_edits(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts before and after edits: ``doc_id, tokens_before, tokens_after, encoded_chars``.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``start``,
    ``length``, ``text`` (code points), applied in order, each to the result of
    those before. ``encoded_chars`` counts what the edits made it encode again.
    NULL texts count as empty, edits without a start change nothing,
    places outside the text are moved to its ends; repeated rows count each.
    """
    path = vocabulary or vocabulary_path()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(path)
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(batch["doc_id"], batch["text"], batch["edits"], strict=True):
                tree = TokenTree(text or "", encoder)
                before = tree.tokens
                for edit in edits:
                    tree.edit(edit["start"], edit["length"], edit["text"])
                rows.append((doc_id, before, tree.tokens, tree.encoded_chars))
            out = pd.DataFrame(rows, columns=["doc_id", "tokens_before", "tokens_after", "encoded_chars"])
            yield out.astype({"doc_id": "Int64"})

    real = F.filter(F.coalesce(F.col("edits").cast(f"array<{EDIT}>"), F.array()), lambda e: e["start"].isNotNull())
    edits = F.transform(real, lambda e: F.struct(
        e["start"].alias("start"), F.coalesce(e["length"], F.lit(0)).alias("length"), F.coalesce(e["text"], F.lit("")).alias("text")))
    return docs.select(F.col("doc_id").cast("long"), "text", edits.alias("edits")).mapInPandas(
        count, "doc_id long, tokens_before long, tokens_after long, encoded_chars long")
