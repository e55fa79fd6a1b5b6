"""Conversation repair against a plain search that keeps the best edits for every state, turn by turn."""

import hashlib
import random

import pytest

from foldwise.llm import conversations

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"user": "u", "assistant": "a"}


def order(turn):
    number, role, text = turn
    return number is not None, number or 0, role or "", hashlib.md5((text or "").encode()).digest()


def repair(turns):
    """(report, repaired turns) of one conversation given as (turn, role, text)."""
    turns = [(number, role or "", text or "") for number, role, text in sorted(turns, key=order)]
    seen, faults = set(), []
    for _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def better(best, state, found):
        if state not in best or found[:2] < best[state][:2]:
            best[state] = found
            return True
        return False

    def with_new_turns(best):
        while any([better(best, NEXT[state][initial], (cost + 2, edits + "I", (*out, (role, ""))))
                   for state, (cost, edits, out) in list(best.items()) for role, initial in ROLES.items() if initial in NEXT[state]]):
            pass
        return best

    best = with_new_turns({"": (0, "", ())})
    for (_, role, text), fault in zip(turns, faults):
        after, extra = {}, int(fault == "truncated")
        for state, (cost, edits, out) in best.items():
            better(after, state, (cost + 3, edits + "D", out))
            if fault in ("", "truncated"):
                if role[:1] in NEXT[state]:
                    better(after, NEXT[state][role[0]], (cost + extra, edits + "K", (*out, (role, text))))
                for new, initial in ROLES.items():
                    if initial in NEXT[state]:
                        better(after, NEXT[state][initial], (cost + 2 + extra, edits + "R", (*out, (new, text))))
        best = with_new_turns(after)
    cost, edits, out = min((best[state] for state in ("", "a") if state in best), key=lambda found: found[:2])
    numbers = [number for number, _, _ in turns if number is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [one[1][:1] + two[1][:1] for one, two in zip(turns, turns[1:])]
    illegal = sum(pair not in ("su", "ua", "au") for pair in pairs)
    return (gaps, *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, cost, edits), out


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations with faults of every kind, one of them long."""
    random.seed(4)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", "", None], ["", " \n", None, "Yes.", "No!", "cut off", "Why? ", "é。"]
    talks = {name: [(random.choice([None, *range(size + 2)]), random.choice(roles), random.choice(texts) if size < 9 else f"{i % 70}.")
                    for i in range(size)] for name, size in enumerate([1] * 60 + [2, 3, 4, 5, 6, 7, 8] * 30 + [900])}
    return talks | {None: [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Hello.")]}


@pytest.mark.parametrize("batch", [7, 10000])
def test_repairs_equal_a_plain_search(spark, talks, batch):
    rows = [(name, *turn, "extra") for name, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch)
    try:
        repairs = conversations.find_repairs(turns)
        found = {row[0]: tuple(row[1:]) for row in repairs.collect()}
        repaired = conversations.apply_repairs(turns, repairs)
        digests = dict(map(tuple, conversations.conversation_digests(repaired).collect()))
        kept = {}
        for row in repaired.orderBy("conv_id", "position").collect():
            kept.setdefault(row.conv_id, []).append((row.role, row.text))
    finally:
        spark.conf.set(name, before)
    assert len(found) == len(talks)
    for name, turns in talks.items():
        report, out = repair(turns)
        assert found[name] == report
        assert tuple(kept.get(name, ())) == out
        if out:
            assert digests[name] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_an_empty_table_has_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    repairs = conversations.find_repairs(turns)
    assert repairs.count() == 0 and conversations.apply_repairs(turns, repairs).count() == 0
