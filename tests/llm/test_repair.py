"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from clicktrends.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def plain_search(rows: str) -> tuple[int, str]:
    """The cheapest edits by trying all, cheapest and ASCII-least first."""
    queue = [(0, "", 0, "")]  # cost, edits, rows used, initials
    while True:
        cost, edits, used, roles = heapq.heappop(queue)
        if used == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        after = [(2, "I", r, used) for r in "ua"]
        if used < len(rows):
            row, broken = rows[used].lower(), rows[used].isupper()
            after.append((3, "D", "", used + 1))
            if row != "-":
                after += [(broken, "K", row, used + 1), *((2 + broken, "R", r, used + 1) for r in "ua")]
        for extra, letter, role, n in after:
            heapq.heappush(queue, (cost + extra, edits + letter, n, roles + role))


def cost_of(rows: str, edits: str) -> int:
    left = iter(rows)
    return sum(repair.COST[e] + (e != "I" and next(left).isupper() and e != "D") for e in edits)


def test_edits_are_the_cheapest_and_ascii_least():
    draw = random.Random(11)
    cases = ["", "u", "-", "s", "ua", "sua", "aa", "xx", "----"] + ["".join(draw.choices("suaxSUA-", k=draw.randint(1, 6))) for _ in range(250)]
    for rows in cases:
        edits = repair.cheapest_edits(rows)
        assert (cost_of(rows, edits), edits) == plain_search(rows), rows


def test_settled_edits_are_those_of_the_whole_search():
    draw = random.Random(12)
    for length in (50, 400):
        rows = "".join(draw.choices("uauauasxUA-", k=length))
        whole, parts = repair.Audit(), repair.Audit()
        written = ""
        for i, row in enumerate(rows):
            whole.add(row)
            parts.add(row)
            written += parts.settled() if i % 7 == 0 else ""
        assert written + parts.finish() == whole.finish()
        assert len(parts.letter) < 200 and len(written) > length // 2


def test_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(repair, "HASH_PRIME", 3)
    draw = random.Random(13)
    for _ in range(60):
        rows = "".join(draw.choices("suaxUA-", k=6))
        assert repair.cheapest_edits.__wrapped__(rows) == plain_search(rows)[1]


def test_reports_of_whole_conversations(spark):
    talks = {
        1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So."), (2, "assistant", "So.")],
        2: [(3, "user", "a"), (7, "user", " \t"), (None, "assistant", "Hi!")],
        None: [(0, None, None)], 4: [(0, "user", "\u00a0"), (1, "assistant", "end. \n")],
        5: [(i, "ua"[i % 2] + "x", f"{i}.") for i in range(5000)]}
    rows = [(c, t, r, x, "k") for c, turns in talks.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(repair.repair_conversations(df)).collect()}

    def digest(*turns: str) -> str:
        return hashlib.sha256("\n".join(turns).encode()).hexdigest()

    assert got == {
        1: (0, 0, 1, 0, 1, 3, "KKKD", digest("system:Be brief.", "user:Why?", "assistant:So.")),
        # Hi! comes first, as its turn is NULL; an empty question is put before it.
        2: (3, 1, 0, 1, 1, 8, "IKDD", digest("user:", "assistant:Hi!")),
        None: (0, 1, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 0, 1, 0, 1, "KK", digest("user:\u00a0", "assistant:end. \n")),
        5: (0, 0, 0, 0, 0, 0, "K" * 5000, digest(*(f"{r}:{x}" for _, r, x in talks[5])))}
    assert repair.repair_report(repair.repair_conversations(df.limit(0))).count() == 0
