"""Repairs compared with a search through all of them; the conversations are made up for the test."""

import hashlib
import heapq
import random
import re

from evchunk.llm.conversation_repair import (
    BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, judged_turns, repair_plans, repair_report, repaired_turns,
)

ORDERLY = re.compile("(s?(ua)+)?")


def searched(turns):
    """The cheapest, then smallest, edit string by trying them in order of cost and letters."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(turns) and ORDERLY.fullmatch(roles):
            return cost, edits
        steps = [(5, "I", 0, role) for role in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append((2, "D", 1, ""))
            if fault not in (BLANK, DUPLICATE):
                extra = 5 if fault == TRUNCATED else 0
                steps += [(extra, "K", 1, role), *[(1 + extra, "R", 1, new) for new in "ua"]]
        for price, letter, used, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + price, edits + letter, at + used, roles + role))


def test_edits_equal_a_search_through_all_repairs():
    choose = random.Random(5)
    for _ in range(400):
        turns = [(choose.choice("suauax"), choose.choice((SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED)))
                 for _ in range(choose.randrange(8))]
        assert cheapest_edits(turns) == searched(turns)


def test_long_conversation_stays_as_it_is():
    assert cheapest_edits([("u", SOUND), ("a", SOUND)] * 5000) == (0, "K" * 10000)


ROWS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 3, "user", "Hi."), (1, 4, "assistant", "No!\t"),
    (2, 0, "assistant", "A."), (2, None, None, None), (2, 1, "assistant", "Cut off"), (2, 1, "assistant", "Cut off"),
    (None, 5, "system", "Be kind."), (None, 6, "user", "Who?"), (None, 7, "assistant", "x" * 50000 + "."),
]


def test_report_of_small_conversations(spark):
    turns = spark.createDataFrame([(*r, "extra") for r in ROWS], "conv_id long, turn int, role string, text string, cost string")
    asked = spark.createDataFrame([(1,), (2,), (3,), (None,), (1,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_report(turns, asked).collect()}
    assert set(got) == {1, 2, 3, None}
    found = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in got.items()}
    # In the first, the repeated question goes, and with it one of the answers.
    assert found[1] == (1, 0, 1, 0, 0, 4, "KDDK")
    assert found[2] == (0, 1, 1, 1, 3, 8, "DDDD")
    assert found[3] == (0, 0, 0, 0, 0, 0, "")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KKK")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["repaired_sha256"] == digest("user:Hi.\nassistant:No!\t")
    assert got[2]["repaired_sha256"] == got[3]["repaired_sha256"] == digest("")


def test_repaired_turns_are_in_order_and_complete(spark):
    turns = spark.createDataFrame([(7, 0, "assistant", "Well."), (7, 1, "assistant", "Fine.")],
                                  "conv_id long, turn int, role string, text string")
    judged = judged_turns(turns)
    rows = repaired_turns(judged, repair_plans(judged)).collect()
    assert [(r["place"], r["role"], r["text"], r["edit"]) for r in rows] == [(1, "user", "Well.", "R"), (2, "assistant", "Fine.", "K")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_report(empty, empty).collect() == []
