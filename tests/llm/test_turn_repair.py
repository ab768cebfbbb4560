"""Conversation repair; all chat turns here are made up for the test."""

import hashlib
import random

from waybill.llm.turn_repair import cheapest_edits, repair_conversations

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def best_of_all_edits(initials, faults):
    """Least price, then least audit, over every way to edit the turns."""
    found = []

    def go(read, state, price, audit):
        if price > 2 * len(initials):  # deleting everything costs no more
            return
        if read == len(initials) and state in (0, 3):
            found.append((price, audit))
        if read < len(initials):
            go(read + 1, state, price + 2, audit + "D")
            if faults[read] not in "bd":
                extra = 5 * (faults[read] == "t")
                if (state, initials[read]) in NEXT:
                    go(read + 1, NEXT[state, initials[read]], price + extra, audit + "K")
                for role in "ua":
                    if (state, role) in NEXT:
                        go(read + 1, NEXT[state, role], price + 1 + extra, audit + "R")
        for role in "ua":
            if (state, role) in NEXT:
                go(read, NEXT[state, role], price + 5, audit + "I")

    go(0, 0, 0, "")
    return min(found)


def test_edits_are_the_cheapest_and_first_in_order():
    random.seed(1)
    for size in [*range(8)] * 150:
        initials = "".join(random.choices("suua?" if size % 2 else "uasua", k=size))
        faults = "".join(random.choices("----bdt", k=size))
        price, edits = cheapest_edits(initials, faults)
        assert (price, "".join(letter for letter, _, _ in edits)) == best_of_all_edits(initials, faults)


def test_a_long_conversation():
    price, edits = cheapest_edits("ua" * 20_000 + "u", "-" * 40_001)
    # The last turn has no answer, so only deleting it costs as little as 2.
    assert (price, "".join(letter for letter, _, _ in edits)) == (2, "K" * 40_000 + "D")


TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 5, "assistant", "Yes."), (2, 2, "user", "Is it?"), (2, 3, "user", "Is it?"), (2, None, "user", " \n"),
    (3, 0, "user", None), (3, 1, None, ""),
    (None, 1, "user", "One."), (None, 2, "user", "Two."),
    (4, 0, "user", "Same."), (4, 0, "user", "Same."), (4, 1, "assistant", "cut off"), (4, 2, "user", "More?"), (4, 3, "assistant", "No."),
]


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_of_each_conversation(spark):
    turns = spark.createDataFrame([(*turn, 9, "x") for turn in TURNS], "conv_id long, turn long, role string, text string, position int, fault string")
    got = {row.conv_id: tuple(row)[1:] for row in repair_conversations(turns).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit, checksum
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello.", "assistant:Hi!")),
        2: (1, 1, 1, 0, 2, 4, "DKDK", digest("user:Is it?", "assistant:Yes.")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest()),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:One.", "assistant:Two.")),
        4: (0, 0, 1, 1, 1, 6, "DDDKK", digest("user:More?", "assistant:No.")),
    }


def test_an_empty_table_has_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
