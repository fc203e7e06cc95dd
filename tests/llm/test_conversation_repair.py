"""Repair of conversations against every possible sequence of edits, on made-up turns."""

import hashlib
import random
import re
from itertools import product

from mercato.llm.conversation_repair import Edits, Repair, audit_conversations, repaired_turns, text_digests

SCHEMA = "conv_id long, turn long, role string, text string, id string, audit int"  # the last two clash with results
SAMPLE = [("user", "Hi."), ("assistant", "Yes!"), ("system", "Be kind."), ("user", " "), ("assistant", "cut of"), ("tool", "42."), ("", "x.")]


def faults(turns):
    seen = set()
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        yield "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))


def every_repair(turns):
    """(cost, audit, repaired lines) of all repairs with up to two inserted turns."""
    found = list(faults(turns))
    for letters in product("KRD", repeat=len(turns)):
        if any(f in ("blank", "duplicate") and x != "D" for f, x in zip(found, letters)):
            continue
        for n in range(3):
            for places in product(range(len(turns) + 1), repeat=n):
                edits = []
                for i in range(len(turns) + 1):
                    edits += [("I", ("", ""))] * places.count(i) + ([(letters[i], turns[i])] if i < len(turns) else [])
                stays = [(x, t) for x, t in edits if x != "D"]
                roles = ["user", "assistant"] * (len(stays) // 2)
                roles = ["system"] * (len(stays) % 2) + roles
                if len(stays) == 1 or any(x == "K" and t[0][:1] != r[0] or x != "K" and r == "system" for (x, t), r in zip(stays, roles)):
                    continue
                cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[x] for x, _ in edits)
                cost += 5 * sum(f == "truncated" and x != "D" for f, x in zip(found, letters))
                lines = [f"{t[0] if x == 'K' else r}:{t[1]}" for (x, t), r in zip(stays, roles)]
                yield cost, "".join(x for x, _ in edits), "\n".join(lines)


def test_repairs_are_the_cheapest_of_all(spark):
    draw = random.Random(11)
    talks = {i: [draw.choice(SAMPLE) for _ in range(draw.randint(1, 5))] for i in range(120)}
    rows = [(i, turn * 2, *t, None, None) for i, talk in talks.items() for turn, t in enumerate(talk)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = audit_conversations(df).cache()
    digests = {r["conv_id"]: r["repaired_sha256"] for r in text_digests(repaired_turns(df, audits)).collect()}
    found = {r["conv_id"]: r for r in audits.collect()}
    assert len(found) == len(talks)
    for i, talk in talks.items():
        cost, audit, lines = min(every_repair(talk))
        assert (found[i]["cost"], found[i]["audit"]) == (cost, audit), talk
        assert digests.get(i, hashlib.sha256().hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()
        own = list(faults(talk))
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [own.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i]["gaps"] == len(talk) - 1
        assert found[i]["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, "user", "Hi."), (1, 3, None, "x."), (1, 3, None, "x."), (1, 5, "assistant", None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in audit_conversations(df).collect()}
    assert tuple(found[1])[1:] == (1, 1, 1, 0, 3, 5, "KRDD")
    assert tuple(found[None])[1:] == (0, 1, 0, 0, 0, 2, "D")
    none = df.limit(0)
    assert audit_conversations(none).count() == repaired_turns(none, audit_conversations(none)).count() == 0


def test_long_conversations_keep_few_nodes():
    draw, repair = random.Random(2), Repair()
    repair.edits.limit = 500
    initials = [draw.choice("uuaax") for _ in range(20_000)]
    for initial in initials:
        repair.turn(initial, False, False)
    assert len(repair.edits.parent) < 2_000
    cost, audit = repair.result()
    whole = Repair()
    for initial in initials:
        whole.turn(initial, False, False)
    assert (cost, audit) == whole.result() and len(re.sub("I", "", audit)) == len(initials)


def test_first_difference_survives_colliding_hashes():
    edits = Edits()
    ends = []
    for text in ("KKDRKKKKRD" * 5, "KKDKKKKKRD" + "KKDRKKKKRD" * 4):
        node = 0
        for letter in text:
            node = edits.add(node, letter)
        ends.append(node)
    assert edits.less(ends[1], ends[0]) and not edits.less(ends[0], ends[1])
    edits.hash = [0] * len(edits.hash)  # every prefix collides
    assert edits.less(ends[1], ends[0]) and not edits.less(ends[0], ends[1])
