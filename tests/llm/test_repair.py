"""The conversations here are made up for the tests."""

import hashlib
import random
import re

import pytest

from featurelab.llm import repair


def by_hand(symbols):
    """Least cost and first edits, with whole strings for every state."""
    best = {"": (0, "")}

    def put(to, state, cost, edits):
        if state not in to or (cost, edits) < to[state]:
            to[state] = cost, edits

    def follows(state, role):
        return {"s": state == "", "u": state != "u", "a": state == "u"}.get(role, False)

    def inserted(states):
        out = dict(states)
        for _ in range(3):
            for state, (cost, edits) in list(out.items()):
                for role in "ua":
                    if follows(state, role):
                        put(out, role, cost + 3, edits + "I")
        return out

    for symbol in symbols:
        after = {}
        for state, (cost, edits) in inserted(best).items():
            put(after, state, cost + 4, edits + "D")
            if symbol:
                role, cut = "sua?"[(symbol - 1) // 2], 3 * ((symbol - 1) % 2)
                if follows(state, role):
                    put(after, role, cost + cut, edits + "K")
                for other in "ua":
                    if follows(state, other):
                        put(after, other, cost + cut + 3, edits + "R")
        best = after
    best = inserted(best)
    return min(best[state] for state in ("", "a") if state in best)


def test_the_grammar_finds_the_cheapest_first_edits():
    draw = random.Random(5)
    conversations = [bytes(draw.choice([0, 1, 2, 3, 3, 4, 5, 5, 6, 7, 8]) for _ in range(draw.randrange(0, 12))) for _ in range(1500)]
    conversations += [bytes([3] * n) for n in range(40)] + [bytes([3, 5] * 200), bytes([3, 5, 5] * 100), bytes(draw.choices(range(9), k=900))]
    grammar = repair.Grammar()
    assert grammar.repair(conversations) == [by_hand(c) for c in conversations]
    assert grammar.rules
    assert grammar.repair([]) == []


@pytest.fixture(scope="module")
def turns(spark):
    return lambda rows: spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")


def run(turns):
    plans = repair.plan_repairs(turns)
    repaired = repair.apply_repairs(turns, plans)
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repaired).collect()}
    out = {}
    for row in sorted(repaired.collect(), key=lambda r: (r.conv_id is None, r.conv_id, r.place)):
        out.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in out.items()}
    return {r.conv_id: r for r in plans.collect()}, out


def test_faults_and_repairs(turns):
    plans, out = run(turns([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", " \n"), (2, 5, "assistant", "Cut of"),
        (3, None, None, None), (3, 7, "tool", "Result."), (3, 7, "tool", "Result."),
        (None, 1, "user", "Only a question?"), (4, 0, "user", "")]))
    assert tuple(plans[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK") and len(out[1]) == 3
    assert tuple(plans[2])[1:] == (2, 1, 1, 1, 2, 11, "KDDK") and out[2] == ["user:Hi.", "assistant:Cut of"]
    assert tuple(plans[3])[1:] == (0, 1, 1, 0, 2, 12, "DDD") and 3 not in out
    assert tuple(plans[None])[1:] == (0, 0, 0, 0, 0, 3, "KI") and out[None] == ["user:Only a question?", "assistant:"]
    assert plans[4].audit == "D" and 4 not in out


def test_random_conversations_come_out_sound(turns):
    draw = random.Random(9)
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             draw.choice(["Yes.", "No", "", None, "Why?", "So!", "Text " * 20_000])) for c in range(60) for _ in range(draw.randrange(1, 10))]
    plans, out = run(turns(rows * 2))
    assert len(plans) == len({row[0] for row in rows})
    for conv_id, plan in plans.items():
        kept = out.get(conv_id, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in kept))
        assert len(plan.audit) - plan.audit.count("I") == 2 * sum(row[0] == conv_id for row in rows)


def test_empty_tables(turns):
    assert run(turns([])) == ({}, {})
