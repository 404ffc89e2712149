"""Conversation repair against a search through all role sequences. All chat turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from retigrade.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(codes):
    """Cheapest (cost, edits) by states: for each last role written, the best way to get there, turn by turn."""
    def insertions(ways):
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                due = "a" if last == "u" else "u"
                ways[due] = min(ways.get(due, (1e9, "")), (cost + 5, edits + "I"))
        return ways

    ways = insertions({"": (0, "")})
    for code in codes:
        new = {}
        for last, (cost, edits) in ways.items():
            options = [(last, 2, "D")]
            if code != "x":
                late, due = 5 * code.isupper(), "a" if last == "u" else "u"
                options += [(due, late, "K") if code.lower() == due else (due, 1 + late, "R")]
                if last == "" and code in "sS":
                    options.append(("s", late, "K"))
            for state, more, edit in options:
                new[state] = min(new.get(state, (1e9, "")), (cost + more, edits + edit))
        ways = insertions(new)
    return min(ways[last] for last in ("", "a") if last in ways)


@pytest.mark.parametrize("block", [3, 512])
def test_repairs_cost_the_least_and_come_first(monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    draw = random.Random(5)
    rows_of = {"x": (b"user", b"", "blank"), "o": (b" ", b"t.", None)}
    rows_of |= {c: (name, b"t.", None) for c, name in (("s", b"system"), ("u", b"user"), ("a", b"assistant"))}
    rows_of |= {c.upper(): (*rows_of[c][:2], "truncated") for c in "suao"}
    for _ in range(3000):
        codes = "".join(draw.choice("xsuaoSUAOuauaua") for _ in range(draw.randint(0, 11)))
        left, turns = [], C.repair(iter((i, *rows_of[c]) for i, c in enumerate(codes)))
        while True:
            try:
                left.append(next(turns))
            except StopIteration as end:
                *_, cost, edits = end.value
                break
        assert (cost, edits) == cheapest(codes), codes
        assert re.fullmatch("(s?(ua)+)?", "".join(role.decode()[0] for role, _ in left)), codes


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"), (1, 5, "assistant", "So!"),
        (2, 0, "user", None), (2, None, None, " \t"), (3, 7, "system", "Be kind."), (3, 8, "user", "Why? "), (4, None, "user", "One."), (4, None, "user", "One."),
        *[(5, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(1300) if i != 700],
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    found = {r["conv_id"]: tuple(r)[1:] for r in C.report_repairs(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (2, 0, 1, 1, 1, 6, "KDDDK", sha("user:Hi.", "assistant:So!"))
    assert found[2] == (0, 2, 0, 0, 1, 4, "DD", sha())
    assert found[3] == (0, 0, 0, 0, 0, 2, "RR", sha("user:Be kind.", "assistant:Why? "))
    assert found[4] == (0, 0, 1, 0, 1, 4, "DD", sha())
    assert found[5][0] == 1 and found[5][5] == 2 and found[5][6].count("D") == 1
    left = C.repair_turns(turns).where("conv_id = 1").orderBy("position").collect()
    assert [(r["position"], r["role"], r["text"]) for r in left] == [(0, "user", "Hi."), (1, "assistant", "So!")]
    assert C.report_repairs(turns.limit(0)).count() == 0
