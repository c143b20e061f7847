"""Conversation repair against a plain search over all edits. All turns here are made up for the tests."""

import hashlib
import math
import random
import re
from functools import lru_cache
from itertools import groupby

import pytest

from tidemark.llm import conversation_repair
from tidemark.llm.conversation_repair import repair_report, repaired_turns

SPACE = " \t\n\v\f\r"


def by_search(rows):
    """The report and the repaired lines of one conversation's (turn, role, text) rows in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def best(at, last, spare=2):
        """The cheapest end (cost, initials, lines) after a turn of role ``last``; no end needs more than
        two insertions in a row."""
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        ways = [("I", 2, r, "") for r in ("user", "assistant") if r[0] in allowed and spare]
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else [(math.inf, "", ())]
        if at < len(rows):
            _, role, text = rows[at]
            cost, edits, lines = best(at + 1, last)
            found.append((cost + 3, "D" + edits, lines))
            if faults[at] not in ("blank", "duplicate"):
                ways += [("K", 0, role, text)] if role[:1] and role[:1] in allowed else []
                ways += [("R", 2, r, text) for r in ("user", "assistant") if r[0] in allowed]
        for edit, price, role, text in ways:
            used = edit != "I"
            cost, edits, lines = best(at + used, role[0], 2 if used else spare - 1)
            found.append((cost + price + (used and faults[at] == "truncated"), edit + edits, (f"{role}:{text}", *lines)))
        return min(found)

    cost, audit, lines = best(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def expected(rows):
    by = lambda r: (r[0] is not None, r[0] or 0)
    return {c: by_search([(t, r or "", x or "") for _, t, r, x in sorted(own, key=lambda r: in_key(r[1:]))])
            for c, own in ((c, list(g)) for c, g in groupby(sorted(rows, key=by), key=lambda r: r[0]))}


def in_key(row):
    return row[0] is not None, row[0] or 0, row[1] or "", row[2] or ""


def reported(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def made_up(seed, conversations, most):
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Yes", "Why? ", " ", "", None, "No!", "Fine", "Well...\n"]
    return [(c, pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts))
            for c in range(conversations) for _ in range(pick.randint(1, most))]


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_search_over_all_edits(spark, seed):
    rows = made_up(seed, 150, 12) + [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")]
    assert reported(repair_report(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_a_long_conversation_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PART_BYTES", 100)
    pick = random.Random(5)
    rows = [(7, t, pick.choice(["user", "assistant", "system"]), f"{t}{pick.choice(['.', '', '?'])}") for t in range(400)]
    rows += [(8, 0, "user", "Hi."), (6, 0, "user", "Hi.")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        assert reported(repair_report(turns)) == expected(rows)
        parts = {r.place >> 33 for r in repaired_turns(turns).filter("conv_id = 7").collect()}
        assert len(parts) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_repaired_conversations_alternate(spark):
    repaired = repaired_turns(spark.createDataFrame(made_up(3, 60, 10), SCHEMA)).filter("edit != 'D'").collect()
    for _, turns in groupby(sorted(repaired, key=lambda r: (r.conv_id, r.place)), key=lambda r: r.conv_id):
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in turns))


def test_empty_table_and_extra_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).collect() == []
    odd = spark.createDataFrame([(1, 0, "user", "Hi.", 5, "x")], SCHEMA + ", copies long, conversation string")
    assert reported(repair_report(odd))[1][6] == "KI"
