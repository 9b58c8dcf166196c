"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. Every turn is kept, given another role or deleted, and
empty turns may be put in, at the least total cost; of equally cheap edits, the
letters that come first in ASCII order win (D, I, K, R).

The search keeps the best edits for each role that may come next. Edits that
begin alike share their beginning as linked nodes. Each node knows its
ancestors at distances 1, 2, 4 and so on and a hash of its letters, so that
two long lists of edits are compared in a few steps.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# White space: a text of nothing else is blank, and it does not end a sentence.
SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
# Rows of a conversation after which settled edits are written out.
SETTLE_ROWS = 1024

# What has come so far: nothing, the system's turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Audit:
    """The cheapest edits of the rows seen so far, for each state that may follow.

    A row is one letter: its role's initial (s, u, a, or x for others), in
    upper case if its text breaks off, or ``-`` if it has to be deleted.
    """

    def __init__(self):
        self._clear()
        self.best = {START: (0, 0)}
        self._insert()

    def _clear(self) -> None:
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[0]]

    def _node(self, parent: int, letter: str) -> int:
        ups, k = [parent], 0
        while ups[k]:
            above = self.up[ups[k]]
            ups.append(above[min(k, len(above) - 1)] if k < len(above) else 0)
            k += 1
        self.letter.append(letter)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * HASH_BASE + ord(letter)) % HASH_PRIME)
        self.up.append(ups)
        return len(self.letter) - 1

    def _above(self, node: int, k: int) -> int:
        return self.up[node][k] if k < len(self.up[node]) else 0

    def _lifted(self, node: int, depth: int) -> int:
        rest = self.depth[node] - depth
        while rest:
            k = rest.bit_length() - 1
            node = self._above(node, k)
            rest -= 1 << k
        return node

    def spelled(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def less(self, a: int, b: int) -> bool:
        """Whether the letters up to node ``a`` come before those up to ``b``."""
        shared = min(self.depth[a], self.depth[b])
        x, y = self._lifted(a, shared), self._lifted(b, shared)
        if x == y:
            return self.depth[a] < self.depth[b]
        for k in reversed(range(max(len(self.up[x]), len(self.up[y])))):
            above_x, above_y = self._above(x, k), self._above(y, k)
            if self.hash[above_x] != self.hash[above_y]:
                x, y = above_x, above_y
        # Equal letters are always the same node, so two nodes with one hash are a collision.
        if self.up[x][0] != self.up[y][0] or self.letter[x] == self.letter[y]:
            return self.spelled(a) < self.spelled(b)
        return self.letter[x] < self.letter[y]

    def _offer(self, best: dict, state: int, cost: int, parent: int, letter: str) -> bool:
        old = best.get(state)
        if old and old[0] < cost:
            return False
        node = self._node(parent, letter)
        if old and old[0] == cost and not self.less(node, old[1]):
            return False
        best[state] = (cost, node)
        return True

    def _insert(self) -> None:
        """Let empty turns follow, as many as pay, and drop states that can no longer win."""
        best, changed = self.best, True
        while changed:
            changed = False
            for state, (cost, node) in list(best.items()):
                changed |= self._offer(best, AFTER[state], cost + COST[INSERT], node, INSERT)
        # From an assistant's turn, all goes on as from the start, but that a system turn must be deleted.
        for state, lead in ((START, COST[DELETE]), (SYSTEM, 0)):
            if state in best and best[state][0] > best[ASSISTANT][0] + lead:
                del best[state]

    def add(self, row: str) -> None:
        initial, broken = row.lower(), int(row.isupper())
        new: dict = {}
        for state, (cost, node) in self.best.items():
            self._offer(new, state, cost + COST[DELETE], node, DELETE)
            if row != "-":
                if (state, initial) in KEPT:
                    self._offer(new, KEPT[state, initial], cost + broken, node, KEEP)
                self._offer(new, AFTER[state], cost + COST[REROLE] + broken, node, REROLE)
        self.best = new
        self._insert()

    def settled(self) -> str:
        """Letters that all edits still in question begin with; they are forgotten here."""
        nodes = [node for _, node in self.best.values()]
        common, *others = nodes
        for node in others:
            depth = min(self.depth[common], self.depth[node])
            common, node = self._lifted(common, depth), self._lifted(node, depth)
            while common != node:
                common, node = self.up[common][0], self.up[node][0]
        letters, open_nodes = self.spelled(common), set()
        for node in nodes:
            while node != common and node not in open_nodes:
                open_nodes.add(node)
                node = self.up[node][0]
        old, moved = [(n, self.up[n][0], self.letter[n]) for n in sorted(open_nodes)], {common: 0}
        self._clear()
        for node, parent, letter in old:
            moved[node] = self._node(moved[parent], letter)
        self.best = {state: (cost, moved[node]) for state, (cost, node) in self.best.items()}
        return letters

    def finish(self) -> str:
        """The letters left, if no more rows follow: no turn at all, or an assistant's turn last."""
        ends = [self.best[s] for s in (START, ASSISTANT) if s in self.best]
        cost = min(c for c, _ in ends)
        first, *others = [node for c, node in ends if c == cost]
        for node in others:
            first = node if self.less(node, first) else first
        return self.spelled(first)


@lru_cache(maxsize=100_000)
def cheapest_edits(rows: str) -> str:
    """The cheapest edits of a short conversation, a letter each; see :class:`Audit` for ``rows``."""
    audit = Audit()
    for row in rows:
        audit.add(row)
    return audit.finish()


class _Conversation:
    """Turns one conversation's rows into edited ones as soon as their edits are settled."""

    def __init__(self, conv_id):
        self.conv_id, self.rows, self.audit = conv_id, deque(), None
        self.codes, self.last, self.step = [], "", 0

    def add(self, turn, role: str, text: str, fault: str | None, illegal: bool) -> list[tuple]:
        self.rows.append((turn, role, text, fault, illegal))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        self.codes.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if len(self.codes) < SETTLE_ROWS:
            return []
        self._search()
        return self._edited(self.audit.settled())

    def _search(self) -> None:
        self.audit = self.audit or Audit()
        for code in self.codes:
            self.audit.add(code)
        self.codes = []

    def finish(self) -> list[tuple]:
        if self.audit is None:
            return self._edited(cheapest_edits("".join(self.codes)))
        self._search()
        return self._edited(self.audit.finish())

    def _edited(self, letters: str) -> list[tuple]:
        out = []
        for edit in letters:
            turn, role, text, fault, illegal = (None, None, "", None, False) if edit == INSERT else self.rows.popleft()
            if edit in (INSERT, REROLE):
                role = "assistant" if self.last == "u" else "user"
            if edit != DELETE:
                self.last = role[:1]
            cost = COST[edit] + (fault == "truncated" and edit != DELETE)
            out.append((self.conv_id, self.step, edit, turn, role, text, fault, illegal, cost))
            self.step += 1
        return out


EDITED = "conv_id long, step long, edit string, turn long, role string, text string, fault string, illegal boolean, cost long"
EDITED_COLUMNS = [field.split()[0] for field in EDITED.split(", ")]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns put in: ``conv_id, step, edit, turn, role, text, fault, illegal, cost``.

    The repaired conversation is the rows whose ``edit`` is not D, by ``step``.
    ``fault`` is a turn's first of blank, duplicate (role and text came before)
    and truncated (no full stop, question or exclamation mark at the end).
    ``illegal`` marks a turn whose role must not follow the one before it.

    Turns are ordered by ``turn`` (NULL first), then role and text. NULL roles
    and texts count as empty, repeated rows as turns of their own, and rows
    without a conv_id as one conversation. Roles are told apart by their first
    letter; an empty role cannot be kept. Other columns are ignored. A
    conversation passes through one task, which holds only the turns whose
    edits later turns may still change.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.rtrim("text", F.lit(SPACE))
    # Copies are told by their digest, spread over all tasks, not within the conversation.
    copies = Window.partitionBy("conv_id", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).orderBy("turn")
    marked = rows.withColumn("copy", F.row_number().over(copies)).withColumn(
        "fault", F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before = None, ""
        for batch in batches:
            done = []
            for conv_id, turn, role, text, fault in zip(
                    *(batch[c] for c in ("conv_id", "turn", "role", "text", "fault")), strict=True):
                conv_id, turn = (None if pd.isna(v) else int(v) for v in (conv_id, turn))
                if current is None or conv_id != current.conv_id:
                    done += current.finish() if current else []
                    current, before = _Conversation(conv_id), None
                illegal = before is not None and before + role[:1] not in ("su", "ua", "au")
                done += current.add(turn, role, text, fault if isinstance(fault, str) else None, illegal)
                before = role[:1]
            yield _frame(done, EDITED_COLUMNS)
        if current:
            yield _frame(current.finish(), EDITED_COLUMNS)

    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
            .select("conv_id", "turn", "role", "text", "fault").mapInPandas(repair, EDITED))


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=columns)
    return out.astype({c: "Int64" for c in ("conv_id", "turn") if c in columns})


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")
FAULTS = ("blank", "duplicate", "truncated")


def repair_report(edited: DataFrame) -> DataFrame:
    """One row a conversation: its missing turn numbers, faults, cost and edits, and a digest of the repaired turns.

    Takes the result of :func:`repair_conversations` as it is. ``gaps`` counts
    numbers between the least and the greatest turn that no turn has; the
    digest is over ``role:text`` of the repaired turns, a newline between.
    """

    class Summary:
        def __init__(self, conv_id):
            self.conv_id, self.first, self.last, self.numbers = conv_id, None, None, 0
            self.counts, self.illegal, self.cost = dict.fromkeys(FAULTS, 0), 0, 0
            self.audit, self.digest, self.between = [], hashlib.sha256(), ""

        def add(self, edit, turn, role, text, fault, illegal, cost):
            if edit != INSERT and not pd.isna(turn) and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
            if fault in self.counts:
                self.counts[fault] += 1
            self.illegal, self.cost = self.illegal + bool(illegal), self.cost + cost
            self.audit.append(edit)
            if edit != DELETE:
                self.digest.update(f"{self.between}{role}:{text}".encode())
                self.between = "\n"

        def row(self):
            gaps = 0 if self.first is None else int(self.last - self.first) + 1 - self.numbers
            return (self.conv_id, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())

    columns = [field.split()[0] for field in REPORT.split(", ")]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done = []
            for conv_id, step, *edit in zip(*(batch[c] for c in (
                    "conv_id", "step", "edit", "turn", "role", "text", "fault", "illegal", "cost")), strict=True):
                if step == 0:
                    done += [current.row()] if current else []
                    current = Summary(None if pd.isna(conv_id) else int(conv_id))
                current.add(*edit)
            yield _frame(done, columns)
        if current:
            yield _frame([current.row()], columns)

    return edited.mapInPandas(summarize, REPORT)
