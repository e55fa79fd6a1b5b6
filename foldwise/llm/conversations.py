"""Find the cheapest edits that give every conversation a sound structure, and apply them.

A sound conversation is empty, or it has an optional system turn followed by pairs of a user and an assistant turn.
An edit keeps a turn (0), gives it the role user or assistant (2), deletes it (3) or inserts an empty turn of either
role (2). Blank and duplicate turns must be deleted; a truncated turn that stays adds 1.

The least cost of the turns still to come is one number for each of four states (nothing yet, after a system, user or
assistant turn). Up to a common amount there are few such vectors, so a table holds for every block of four
turns and every vector behind it the vector before it. A conversation is solved from its end, one lookup a block; then
each block is expanded to find its letters, the smallest in ASCII order among the cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn. FORCED[s] is the state
#: that a new user or assistant turn leads to, KEPT[s] those that a kept s, u or a turn leads to.
FORCED = (2, 2, 3, 2)
KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})
FINAL = (0, 4, 2, 0)
#: A turn's code is its role's initial (s, u, a, other) plus 4 times its fault.
OTHER = 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Symbols of the tables: 0 to 3 sound, 4 to 7 truncated turns by initial, 8 to be deleted, 9 no turn.
DELETED, NOTHING, SYMBOLS, BLOCK = 8, 9, 10, 4
_SYMBOL_OF = np.array([0, 1, 2, 3, *[DELETED] * 8, 4, 5, 6, 7], np.int64)
_PLACES = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
_WHITE = " \t\n\v\f\r"


def _options(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of every edit that uses up a turn."""
    yield DELETE, COSTS[DELETE], state
    if symbol < DELETED:
        extra, initial = divmod(symbol, 4)
        if initial in KEPT[state]:
            yield KEEP, COSTS[KEEP] + extra, KEPT[state][initial]
        yield REROLE, COSTS[REROLE] + extra, FORCED[state]


def _before(costs: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Least costs from before a turn, given those from behind it."""
    if symbol == NOTHING:
        return costs
    own = [min(cost + costs[to] for _, cost, to in _options(state, symbol)) for state in range(4)]
    for _ in range(2):  # more than two insertions in a row never help
        own = [min(own[state], COSTS[INSERT] + own[FORCED[state]]) for state in range(4)]
    return tuple(own)


class BlockTables:
    """Every cost vector that can arise, less its least value, and the step over each block of turns."""

    def __init__(self) -> None:
        self.vectors = [FINAL]
        step, added = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            found = [_before(vector, symbol) for symbol in range(SYMBOLS)]
            plain = [tuple(cost - min(costs) for cost in costs) for costs in found]
            self.vectors.extend(sorted(set(plain) - set(self.vectors)))
            step.append([self.vectors.index(costs) for costs in plain])
            added.append([min(costs) for costs in found])
        one, cost = np.array(step), np.array(added)
        to, total = np.arange(len(one))[:, None], np.zeros((len(one), 1), np.int64)
        for _ in range(BLOCK):  # one more turn in front: symbols count from the left, as digits do
            total = (total[:, None, :] + cost[to].transpose(0, 2, 1)).reshape(len(one), -1)
            to = one[to].transpose(0, 2, 1).reshape(len(one), -1)
        self.step, self.cost = to.tolist(), total.tolist()

    @lru_cache(maxsize=1 << 17)
    def expand(self, state: int, block: int, behind: int) -> tuple[str, int]:
        """The edits of a block entered in ``state`` with vector ``behind`` after it, and the state that they lead to."""
        symbols = [block // int(place) % SYMBOLS for place in _PLACES]
        costs = [self.vectors[behind]]
        for symbol in reversed(symbols):
            costs.append(_before(costs[-1], symbol))
        costs.reverse()
        edits = []
        for i, symbol in enumerate(symbols):
            while symbol != NOTHING:
                choices = [*((edit, cost + costs[i + 1][to], to) for edit, cost, to in _options(state, symbol)),
                           (INSERT, COSTS[INSERT] + costs[i][FORCED[state]], FORCED[state])]
                edit, _, state = min(choice for choice in choices if choice[1] == costs[i][state])
                edits.append(edit)
                if edit != INSERT:
                    break
        return "".join(edits), state

    def solve(self, codes: np.ndarray) -> tuple[int, str]:
        """Least cost and edits of a conversation, given the codes of its turns."""
        symbols = np.full(-(-len(codes) // BLOCK) * BLOCK, NOTHING)
        symbols[: len(codes)] = _SYMBOL_OF[codes]
        blocks = (symbols.reshape(-1, BLOCK) @ _PLACES).tolist()
        vector, total, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(vector)
            total += self.cost[vector][block]
            vector = self.step[vector][block]
        total += self.vectors[vector][0]
        state, edits = 0, []
        for block, vector in zip(blocks, reversed(behind)):
            part, state = self.expand(state, block, vector)
            edits.append(part)
        return total, "".join(edits) + INSERT * (FINAL[state] // COSTS[INSERT])


@lru_cache(maxsize=1)
def _tables() -> BlockTables:
    return BlockTables()


def _starts(column: pa.Array) -> np.ndarray:
    """Whether each value differs from the one before it; nulls are equal, the first one counts as different."""
    new = np.ones(len(column), bool)
    if len(column) > 1:
        one, two = column.slice(1), column.slice(0, len(column) - 1)
        same = pc.or_(pc.fill_null(pc.equal(one, two), False), pc.and_(one.is_null(), two.is_null()))
        new[1:] = ~same.to_numpy(zero_copy_only=False)
    return new


class _Conversation:
    """What is known of a conversation while its turns stream by: a byte for each of them, and their numbers."""

    def __init__(self, name: object) -> None:
        self.name, self.codes, self.low, self.high, self.numbers = name, [], None, None, 0

    def report(self) -> tuple:
        codes = np.concatenate(self.codes)
        faults, roles = np.bincount(codes >> 2, minlength=4).tolist(), codes & 3
        before, after = roles[:-1], roles[1:]
        legal = np.count_nonzero((after == 1) & (before % 2 == 0) | (after == 2) & (before == 1))
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        return self.name, gaps, *faults[1:], len(codes) - 1 - legal, *_tables().solve(codes)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A report on each conversation of a stream of (conv_id, turn, code, copies) in order."""
    talk = None
    for batch in batches:
        done, (names, turn, code, copies) = [], batch.columns
        known, copies = turn.is_valid().to_numpy(zero_copy_only=False), copies.to_numpy()
        ends = np.cumsum(copies)
        codes = np.repeat(code.to_numpy().astype(np.uint8), copies)
        again = np.ones(len(codes), bool)
        again[ends - copies] = False
        again &= codes >> 2 != BLANK
        codes[again] = codes[again] % 4 + 4 * DUPLICATE
        first = _starts(names)
        numbers = np.cumsum((_starts(turn) | first) & known)
        valid, turn = np.cumsum(known), turn.fill_null(0).to_numpy()
        bounds = [*np.flatnonzero(first).tolist(), len(names)]
        for low, high in zip(bounds, bounds[1:]):
            name = names[low].as_py()
            if talk is None or talk.name != name:
                if talk is not None:
                    done.append(talk.report())
                talk = _Conversation(name)
            talk.codes.append(codes[ends[low] - copies[low] : ends[high - 1]])
            some = int(valid[high - 1] - valid[low] + known[low])
            if some:
                least = int(turn[high - some])
                talk.numbers += int(numbers[high - 1] - numbers[low] + known[low]) - (talk.high == least)
                talk.low, talk.high = least if talk.low is None else talk.low, int(turn[high - 1])
        if done:
            yield _table(done, names.type)
    if talk is not None:
        yield _table([talk.report()], names.type)


_REPORT = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
           "cost": pa.int64(), "audit": pa.string()}


def _table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = {"conv_id": kind, **_REPORT}
    return pa.RecordBatch.from_arrays([pa.array(column, own) for column, own in zip(zip(*rows), types.values())], list(types))


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, and with a digest of the text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text, F.unhex(F.md5(text)).alias("digest"))


def _code() -> Column:
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(OTHER)
    end = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    return number + 4 * F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest edits.

    Columns: ``gaps``, whole numbers missing between the least and the greatest turn; ``blank``, ``duplicate`` and
    ``truncated`` turns, each turn counted by its first fault only; ``illegal``, neighbours whose roles may not
    follow each other; ``cost``; and ``audit``, the edits in order as letters K, R, D and I, of the cheapest ones the
    least in ASCII order.

    Turns are ordered by number, nulls first, equal ones by role and a digest of the text. Null roles and texts count
    as empty, null ids as one conversation. A turn whose role starts with neither s, u nor a can't stay as it is. Other
    columns take no part. A task holds one byte of every turn of a conversation, no more than its audit.
    """
    coded = _keyed(turns).select("conv_id", "turn", "role", "digest", _code().alias("code"))
    # The first turn with a role and text is a partial minimum. It joins the group of its copies as one more row, so
    # no task has to gather the turns that share a text.
    first = coded.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"))
    marks = first.select("conv_id", "first.turn", "role", "digest", F.lit(None).cast("int").alias("code"))
    groups = coded.unionByName(marks).groupBy("conv_id", "turn", "role", "digest").agg(
        F.max("code").alias("code"), F.count("code").alias("copies"), F.count("*").alias("rows"))
    later = (F.col("rows") == F.col("copies")) & (F.floor(F.col("code") / 4) != BLANK)
    code = F.when(later, F.col("code") % 4 + 4 * DUPLICATE).otherwise(F.col("code")).cast("int").alias("code")
    ordered = groups.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "turn", code, "copies")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_reports, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of a stream that holds each conversation's audit and then its turns in order."""
    name, edits, state, position, rows = None, iter(()), 0, 0, []

    def add(edit: str, turn: int | None, role: str, text: str) -> None:
        nonlocal state, position
        if edit == KEEP:
            state = KEPT[state]["sua".index(role[0])]
        else:
            state = FORCED[state]
            role = "user" if state == 2 else "assistant"
        rows.append((name, position, edit, turn, role, text))
        position += 1

    def table(kind: pa.DataType) -> pa.RecordBatch:
        types = {"conv_id": kind, "position": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
        made = pa.RecordBatch.from_arrays([pa.array(column, own) for column, own in zip(zip(*rows), types.values())], list(types))
        rows.clear()
        return made

    for batch in batches:
        for own, is_turn, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not is_turn:
                for edit in edits:
                    add(edit, None, "", "")
                name, edits, state, position = own, iter(text), 0, 0
                continue
            for edit in edits:
                if edit != DELETE:
                    add(edit, *((None, "", "") if edit == INSERT else (turn, role, text)))
                if edit != INSERT:
                    break
        if rows:
            yield table(batch.column(0).type)
    for edit in edits:
        add(edit, None, "", "")
    if rows:
        yield table(batch.column(0).type)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, position, edit, turn, role, text) of every turn that stays or is new.

    ``repairs`` is what ``find_repairs`` returned for the same turns. New turns have no number and an empty text. All
    turns of a conversation lie in one partition, in order.
    """
    audits = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                            F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    both = audits.unionByName(_keyed(turns).withColumn("is_turn", F.lit(True)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest").drop("digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_edited, f"conv_id {kind}, position long, edit string, turn long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of every conversation, read in the order that ``apply_repairs`` leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.column(0).type
            for own, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if digest is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")
