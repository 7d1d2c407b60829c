"""The repair of conversations against a search over all edits."""

import random
import re
from itertools import product

from stopaudit.llm.structure import SuffixAutomaton, faults, repair_structure

GOOD = re.compile("(s?(ua)+)?")
LETTERS = "suaxSUAX-"


def all_audits(signature):
    """(cost, audit, roles) of every way to edit the turns, with up to two inserted ones in each place."""
    def ways(at):
        for n in range(3):
            for added in product("ua", repeat=n):
                if at == len(signature):
                    yield 5 * n, "I" * n, "".join(added)
                    continue
                x = signature[at]
                own = [(2, "D", "")]
                if x != "-":
                    own += [(0 if x.islower() else 5, "K", x.lower())] + [(1 if x.islower() else 6, "R", r) for r in "ua"]
                for cost, edit, role in own:
                    for c, a, r in ways(at + 1):
                        yield 5 * n + cost + c, "I" * n + edit + a, "".join(added) + role + r
    return (x for x in ways(0) if GOOD.fullmatch(x[2]))


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(5)
    signatures = ["".join(x) for n in range(3) for x in product(LETTERS, repeat=n)] + ["".join(draw.choices(LETTERS, k=3)) for _ in range(40)]
    automaton = SuffixAutomaton()
    for signature in sorted(signatures, key=lambda x: x[::-1]):
        got = automaton.mend(signature)
        roles = "".join((s["role"] or signature[s["at"]].lower())[0] for s in got["steps"])
        assert (got["cost"], got["audit"], roles) == min(all_audits(signature)), signature


def test_shared_ends_are_worked_out_once():
    automaton, made = SuffixAutomaton(), []
    node = automaton.node
    automaton.node = lambda letter, after: made.append(letter) or node(letter, after)
    for signature in ("ua", "Aua", "sua", "suA"):
        automaton.mend(signature)
    assert made == ["a", "u", "A", "s", "A", "u", "s"]


def test_faults_of_a_conversation():
    """Made-up turns, some broken on purpose."""
    turns = [(None, "system", "Be kind."), (1, "user", "Hello"), (2, "user", "Hello"), (5, "", "\t \n"), (5, "assistant", "Yes! \n"), (6, "bot", "No?")]
    assert faults([{"turn": n, "role": r, "text": t} for n, r, t in turns]) == {"signature": "sU--ax", "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 4}


def test_repaired_turns(spark):
    """Nulls are empty, repeated rows are duplicates, further columns do not matter; one conversation is very long."""
    long = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_001)]
    rows = [(1, 2, "assistant", "Fine."), (1, 1, "user", "How?"), (1, 1, "user", "How?"), (2, None, None, None), (None, 1, "user", "Lost."), (3, 7, "assistant", "Late."), *long]
    turns = spark.createDataFrame([(*r, "mine") for r in rows], "conv_id bigint, turn int, role string, text string, signature string")
    got = {r["conv_id"]: r for r in repair_structure(turns).collect()}
    assert set(got) == {1, 2, 3, 9}
    assert got[1]["audit"] == "KDK" and [x[:] for x in got[1]["repaired"]] == [("user", "How?"), ("assistant", "Fine.")]
    assert got[2]["audit"] == got[3]["audit"] == "D" and got[2]["repaired"] == []
    assert got[9]["cost"] == 2 and got[9]["audit"] == "K" * 20_000 + "D" and len(got[9]["repaired"]) == 20_000
    assert repair_structure(turns.limit(0)).count() == 0
