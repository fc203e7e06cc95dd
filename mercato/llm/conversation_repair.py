"""Finds and repairs broken turn order in conversations.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn is kept, given the other role or deleted, and
missing turns are inserted; the cheapest edits win. The edits of a conversation, one
letter each, are its audit: K(eep), R(ole changed), D(eleted), I(nserted).

The search goes through the turns once and keeps the best edits for each role that may
come last. These few candidates share their beginnings as linked nodes. Equally cheap
ones are compared as text: every node knows a rolling hash of the letters up to it and
one ancestor far above, so the first difference is found in logarithmic time.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# What came last, and what each role's initial may follow, with the state after it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT_TURN = {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
LEGAL_PAIRS = {"su", "ua", "au"}
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
BLANKS = r"[\x20\x09-\x0D]"


@dataclass
class Edits:
    """Audits that share their beginnings: node 0 is the empty one."""

    parent: list[int] = field(default_factory=lambda: [0])
    jump: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    hash: list[int] = field(default_factory=lambda: [0])
    letter: list[str] = field(default_factory=lambda: [""])
    equal: set[tuple[int, int]] = field(default_factory=set)  # pairs found equal letter by letter
    done: list[str] = field(default_factory=list)  # beginning that all candidates share
    limit: int = 50_000  # nodes before the next compaction

    def add(self, parent: int, letter: str) -> int:
        """Ancestors lie 1, 3, 7, ... nodes above, as in a skew binary number."""
        above = self.jump[parent]
        even = self.depth[parent] - self.depth[above] == self.depth[above] - self.depth[self.jump[above]]
        self.parent.append(parent)
        self.jump.append(self.jump[above] if even else parent)
        self.depth.append(self.depth[parent] + 1)
        self.hash.append((self.hash[parent] * HASH_BASE + ord(letter)) % HASH_PRIME)
        self.letter.append(letter)
        return len(self.parent) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.jump[node] if self.depth[self.jump[node]] >= depth else self.parent[node]
        return node

    def difference(self, a: int, b: int) -> tuple[int, int] | None:
        """Nodes of one depth where two audits first differ; None if neither does."""
        if self.hash[a] != self.hash[b]:
            while self.hash[self.parent[a]] != self.hash[self.parent[b]]:
                far = self.hash[self.jump[a]] != self.hash[self.jump[b]]
                a, b = (self.jump[a], self.jump[b]) if far else (self.parent[a], self.parent[b])
            found, x, y = (a, b), self.parent[a], self.parent[b]
        else:
            found, x, y = None, a, b
        start = (x, y)
        while x != y and (x, y) not in self.equal:  # equal hashes may be a collision
            if self.letter[x] != self.letter[y]:
                found = (x, y)
            x, y = self.parent[x], self.parent[y]
        if found is None or self.depth[found[0]] > self.depth[start[0]]:
            self.equal.add(start)
        return found

    def less(self, a: int, b: int) -> bool:
        depth = min(self.depth[a], self.depth[b])
        found = self.difference(self.ancestor(a, depth), self.ancestor(b, depth))
        return self.depth[a] < self.depth[b] if found is None else self.letter[found[0]] < self.letter[found[1]]

    def text(self, node: int, top: int = 0) -> str:
        letters = []
        while node != top:
            letters.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(letters))

    def compact(self, best: dict[int, tuple[int, int]]) -> tuple[Edits, dict[int, tuple[int, int]]]:
        """Write out what all candidates share and keep their own ends only."""
        nodes = {node for _, node in best.values()}
        shallow = min(self.depth[n] for n in nodes)
        tops = {self.ancestor(n, shallow) for n in nodes}
        while len(tops) > 1:
            tops = {self.parent[t] for t in tops}
        top = tops.pop()
        kept = Edits(done=[*self.done, self.text(top)], limit=self.limit)
        moved = {}
        for state, (cost, node) in best.items():
            end = 0
            for letter in self.text(node, top):
                end = kept.add(end, letter)
            moved[state] = (cost, end)
        kept.limit = max(kept.limit, 2 * len(kept.parent))
        return kept, moved


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.edits = Edits()
        self.best = {NOTHING: (0, 0)}
        self.insert(self.best)

    def offer(self, best: dict, state: int, cost: int, parent: int, letter: str) -> bool:
        old = best.get(state)
        if old is not None and old[0] < cost:
            return False
        node = self.edits.add(parent, letter)
        if old is not None and old[0] == cost and not self.edits.less(node, old[1]):
            return False
        best[state] = (cost, node)
        return True

    def insert(self, best: dict) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(best.items()):
                changed |= self.offer(best, NEXT_TURN[state], cost + COST[INSERT], node, INSERT)

    def turn(self, initial: str, must_go: bool, truncated: bool) -> None:
        best: dict[int, tuple[int, int]] = {}
        extra = TRUNCATED_COST * truncated
        for state, (cost, node) in self.best.items():
            self.offer(best, state, cost + COST[DELETE], node, DELETE)
            if not must_go:
                if state in FOLLOWS.get(initial, ()):
                    self.offer(best, FOLLOWS[initial][state], cost + extra, node, KEEP)
                self.offer(best, NEXT_TURN[state], cost + extra + COST[REROLE], node, REROLE)
        self.insert(best)
        # From any state an inserted turn, and deleting a system turn, catch up with any other.
        most = min(cost for cost, _ in best.values()) + COST[INSERT] + COST[DELETE]
        self.best = {state: way for state, way in best.items() if way[0] <= most}
        if len(self.edits.parent) > self.edits.limit:
            self.edits, self.best = self.edits.compact(self.best)

    def result(self) -> tuple[int, str]:
        ends = [self.best[s] for s in (NOTHING, ASSISTANT) if s in self.best]
        cost, node = ends[0]
        for other in ends[1:]:
            if other[0] < cost or other[0] == cost and self.edits.less(other[1], node):
                cost, node = other
        return cost, "".join([*self.edits.done, self.edits.text(node)])


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_turns(turns: Iterator[tuple[int | None, str, bytes, bool, bool]]) -> tuple:
    """The AUDIT columns of one conversation's turns in order.

    A turn is its number, its role's initial, a digest of role and text, and whether its
    text is blank and whether it ends a sentence.
    """
    repair, seen, faults = Repair(), set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, numbers, first, last, before = 0, 0, None, None, None
    for number, initial, digest, blank, ended in turns:
        fault = "blank" if blank else "duplicate" if digest in seen else None if ended else "truncated"
        seen.add(digest)
        if fault:
            faults[fault] += 1
        repair.turn(initial, fault in ("blank", "duplicate"), fault == "truncated")
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        if number is not None and number != last:
            first, last, numbers = number if first is None else first, number, numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    return (gaps, *faults.values(), illegal, *repair.result())


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def turns_of(df: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Columns id, turn, role and text; a missing role or text is one space."""
    space = F.lit(" ")
    return df.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text"),
    )


ORDER = ["id", "turn", "role", "text"]


def audit_conversations(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and cheapest edits of every conversation, one row for each.

    Returns ``id_col`` and: gaps (missing turn numbers), blank, duplicate and truncated
    (turns whose first fault is this one), illegal (neighbouring roles that may not
    meet), cost and audit. Blank turns and repeats of an earlier turn's role and text
    must go; a turn that stays although its text ends without a full stop, question or
    exclamation mark costs more. Of equally cheap audits the first in ASCII order wins.

    Turns are taken by number (null first), then role and text. A null role or text is
    one space; a null ``id_col`` is a conversation of its own. An empty table gives no
    rows. A conversation runs through one task as a stream, of which a digest of
    each turn and the audit are kept.
    """
    text = F.col("text")
    marks = turns_of(df, id_col, turn_col, role_col, text_col).repartition("id").sortWithinPartitions(*ORDER).select(
        "id", "turn", F.substring("role", 1, 1).alias("initial"), F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", text))).alias("digest"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"), text.rlike(rf"[.!?]{BLANKS}*\z").alias("ended"),
    )
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *T.StructType.fromDDL(AUDIT)])
    arrow = to_arrow_schema(schema)

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(each_row(batches), key=lambda row: row[0])
        return in_batches(((key, *audit_turns(row[1:] for row in rows)) for key, rows in groups), arrow)

    return marks.mapInArrow(audits, schema)


def apply_audit(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[int, str, str]]:
    """Position, role and text of each turn after the edits."""
    length = len(audit) - audit.count(DELETE)
    position = 0
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter != KEEP:  # an odd number of turns begins with the system's
            role = "assistant" if (position - length) % 2 else "user"
        yield position, role, text
        position += 1


def repaired_turns(
    df: DataFrame, audits: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of all conversations after the edits of ``audit_conversations``.

    Returns ``id_col``, position (from 0), role and text; an inserted turn has an empty
    text. The turns of one conversation follow each other in one partition, in order.
    Conversations without an audit or without turns after the edits have no rows.
    """
    turns = turns_of(df, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(F.col(id_col).alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = turns.unionByName(heads).repartition("id").sortWithinPartitions("id", F.col("audit").isNull(), *ORDER[1:])
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *T.StructType.fromDDL("position long, role string, text string")])
    arrow = to_arrow_schema(schema)

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(rows, key=lambda row: row[0]):
            audit = next(group)[-1]
            if audit is not None:
                for turn in apply_audit(audit, (row[2:4] for row in group)):
                    yield key, *turn

    return rows.mapInArrow(lambda batches: in_batches(repaired(each_row(batches)), arrow), schema)


def text_digests(repaired: DataFrame, name: str = "repaired_sha256") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for the result of ``repaired_turns``."""
    id_field = repaired.schema[0]
    schema = T.StructType([id_field, T.StructField(name, T.StringType())])
    arrow = to_arrow_schema(schema)

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(rows, key=lambda row: row[0]):
            whole = hashlib.sha256()
            for _, position, role, text in group:
                whole.update(("\n" * (position > 0) + role + ":" + text).encode())
            yield key, whole.hexdigest()

    return repaired.mapInArrow(lambda batches: in_batches(digests(each_row(batches)), arrow), schema)
