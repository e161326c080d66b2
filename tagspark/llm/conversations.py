"""Repairing the turn structure of conversations by the cheapest edits.

A conversation is well formed if it is empty, or an optional system turn and then pairs of a user
and an assistant turn. Its turns form a lattice: a node is how many turns are read and which role
may come next, an edge keeps, re-roles, deletes or inserts a turn at a cost. Two Dijkstra searches,
one from each end, settle nodes until no path can be as cheap as the best crossing found; all
crossings of that cost are compared, and the least string of edits wins.

Turns that look alike to the lattice are one letter, so equal patterns are solved once per process.
A long conversation streams through its task in blocks: a block's best path between each two of the
four places that the grammar knows is added to the best ones so far, each with its running digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that are solved at a time.
BLOCK_TURNS = 256
FAULTS = ("blank", "duplicate", "truncated")
#: The grammar: from a place, a role's initial leads to the next place. It starts at 0.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_PLACES, _ENDS = (0, 1, 2, 3), (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\f\r"


def _edges(pattern: str, turn: int, place: int) -> Iterator[tuple[tuple[int, int], int, str]]:
    """Edits possible at a node, as (node that follows, cost, letter)."""
    for (before, role), after in _NEXT.items():
        if before != place:
            continue
        if role in _ROLES:
            yield (turn, after), 2, "I"
        if turn < len(pattern) and pattern[turn] != "d":
            cut_short = pattern[turn].isupper()
            if role in _ROLES:
                yield (turn + 1, after), 2 + cut_short, "R"
            if pattern[turn].lower() == role:
                yield (turn + 1, after), 0 + cut_short, "K"
    if turn < len(pattern):
        yield (turn + 1, place), 3, "D"


@lru_cache(1 << 14)
def cheapest_edits(pattern: str, start: int, ends: tuple[int, ...]) -> tuple[int, str, int] | None:
    """Cost, edits and last place of the cheapest way from place ``start`` to one of ``ends``.

    A pattern has a letter per turn: its role's initial (``x`` if no role has it), in upper case
    if the text is cut short, or ``d`` if the turn must go. Of equal costs, the edits that sort
    first in ASCII win. ``None`` if there is no way."""
    edges = {(k, p): list(_edges(pattern, k, p)) for k in range(len(pattern) + 1) for p in _PLACES}
    into: dict[tuple[int, int], list] = {node: [] for node in edges}
    for node, out in edges.items():
        for after, cost, letter in out:
            into[after].append((node, cost, letter))

    # Least strings of edits between a node and its search's origin. Only edits that read a turn can
    # cost nothing, so of equal costs the node fewer turns away is settled first, and a node's string
    # is final when it is settled.
    first, last = (0, start), [(len(pattern), end) for end in ends]
    sides = (({first: (0, "", first)}, edges, 1), ({node: (0, "", node) for node in last}, into, -1))
    heaps: tuple[list, list] = ([(0, 0, first)], [(0, 0, node) for node in last])
    settled: tuple[set, set] = (set(), set())
    best = (0, "", start) if first in last else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0] < heaps[0][0])
        labels, out, way = sides[side]
        others = sides[1 - side][0]
        cost, away, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        _, edits, origin = labels[node]
        for after, price, letter in out[node]:
            longer = (cost + price, edits + letter if way == 1 else letter + edits, origin)
            if after in settled[1 - side]:
                rest = others[after]
                whole = longer[1] + rest[1] if way == 1 else rest[1] + longer[1]
                crossing = (longer[0] + rest[0], whole, (rest if way == 1 else longer)[2][1])
                best = crossing if best is None else min(best, crossing)
            if after not in labels or longer < labels[after]:
                labels[after] = longer
                heappush(heaps[side], (longer[0], away + abs(after[0] - node[0]), after))
    return best


@dataclass
class _Way:
    """The cheapest edits so far that lead to a place, and the digest of the turns they leave."""

    cost: int = 0
    audit: str = ""
    empty: bool = True
    digest: "hashlib._Hash" = field(default_factory=hashlib.sha256)


def _extend(way: _Way, place: int, found: tuple[int, str, int], turns: list[tuple[str, str, str]]) -> _Way:
    digest, empty, at = way.digest.copy(), way.empty, 0
    for letter in found[1]:
        role, text = ("", "") if letter == "I" else turns[at][1:]
        at += letter != "I"
        if letter == "D":
            continue
        initial = role[:1] if letter == "K" else next(r for r in _ROLES if (place, r) in _NEXT)
        place = _NEXT[place, initial]
        line = f"{role if letter == 'K' else _ROLES[initial]}:{text}"
        digest.update(("" if empty else "\n").encode() + line.encode())
        empty = False
    return _Way(way.cost + found[0], way.audit + found[1], empty, digest)


class _Conversation:
    """Takes a conversation's turns in order and keeps no more than a block of them."""

    def __init__(self) -> None:
        self.ways, self.turns = {0: _Way()}, []

    def add(self, letter: str, role: str, text: str) -> None:
        if len(self.turns) == BLOCK_TURNS:
            self._close([(place,) for place in _PLACES])
        self.turns.append((letter, role, text))

    def _close(self, ends: list[tuple[int, ...]]) -> None:
        pattern = "".join(letter for letter, _, _ in self.turns)
        ways = {}
        for to in ends:
            found = [(way.cost + f[0], way.audit + f[1], place, f) for place, way in self.ways.items() if (f := cheapest_edits(pattern, place, to))]
            if found:
                _, _, place, edits = min(found)
                ways[edits[2]] = _extend(self.ways[place], place, edits, self.turns)
        self.ways, self.turns = ways, []

    def result(self) -> tuple[int, str, str]:
        self._close([_ENDS])
        (way,) = self.ways.values()
        return way.cost, way.audit, way.digest.hexdigest()


def _fault(text: Column, copies: Column) -> Column:
    bare = F.rtrim(text, F.lit(_SPACE))
    return F.when(bare == "", "blank").when(copies > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and what the cheapest repair of its turns is.

    Columns: the conversation's id; ``gaps``, turn numbers missing between the lowest and the
    highest; ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no ``.``, ``!``
    or ``?`` at the end) count each turn's first such fault; ``illegal`` counts neighbours whose roles
    can't follow each other; ``cost``, ``audit`` (a letter per edit: K, R, D or I) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines) describe the repair.

    Turns are read by number, null first, then role and text. A null role or text is a single space.
    An id that is null is a conversation of its own. Other columns are left out.

    A digest has to read a conversation's lines in order, so one task reads them all, sorted and
    block by block; it never holds more than a block."""
    known = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"), known(role).alias("role"), known(text).alias("text"))
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = [F.col("conversation").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    rows = rows.repartition("conversation").withColumn("copy", F.row_number().over(same)).withColumn("fault", _fault(F.col("text"), F.col("copy")))
    names = ["conversation", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
    id_type = turns.select(F.col(conversation).alias("conversation")).schema["conversation"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        now = None
        for batch in batches:
            kind = batch.schema.field("conversation").type
            for key, number, who, said, fault in zip(*(batch[name].to_pylist() for name in ("conversation", "turn", "role", "text", "fault"))):
                if now is None or now[0] != key:
                    if now is not None:
                        out.append(finish(*now))
                    now = [key, _Conversation(), {"seen": 0, "low": None, "high": None, "before": None, "illegal": 0, **dict.fromkeys(FAULTS, 0)}]
                count, initial = now[2], who[:1]
                if number is not None and number != count["high"]:
                    count["low"] = number if count["low"] is None else count["low"]
                    count["high"], count["seen"] = number, count["seen"] + 1
                if fault:
                    count[fault] += 1
                if count["before"] is not None and count["before"] + initial not in ("su", "ua", "au"):
                    count["illegal"] += 1
                count["before"] = initial
                letter = "d" if fault in ("blank", "duplicate") else initial if initial in ("s", "u", "a") else "x"
                now[1].add(letter.upper() if fault == "truncated" else letter, who, said)
            if len(out) >= 1000:
                yield to_batch(out, kind)
                out = []
        if now is not None:
            yield to_batch([*out, finish(*now)], kind)

    def finish(key, found: _Conversation, count: dict) -> tuple:
        gaps = 0 if count["low"] is None else count["high"] - count["low"] + 1 - count["seen"]
        return (key, gaps, *(count[name] for name in FAULTS), count["illegal"], *found.result())

    def to_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.record_batch([pa.array(column, k) for column, k in zip(zip(*rows), kinds)], names)

    schema = f"conversation {id_type.dataType.simpleString()}, gaps bigint, {', '.join(f'{name} bigint' for name in FAULTS)}, illegal bigint, cost bigint, audit string, repaired_sha256 string"
    return rows.sortWithinPartitions(*order).mapInArrow(repair, schema).withColumnRenamed("conversation", conversation)
