"""Conversation repairs against a plain search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from martflow.llm.conversation_repair import SuffixGraph, plan_repairs, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def searched(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple]:
    """Least cost, first audit and repaired turns of (role, text, fault) rows, by uniform-cost search."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        new = FOLLOWS[last]
        heapq.heappush(heap, (cost + 3, audit + "I", at, new, (*out, (FULL[new], ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if fault not in "bd":
                extra = 3 if fault == "t" else 0
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, new, (*out, (FULL[new], text))))
                if role[:1] == new or (last == "" and role[:1] == "s"):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*out, (role, text))))


def faults(turns: list[tuple[str, str]]) -> str:
    seen, out = set(), ""
    for role, text in turns:
        ending = text.rstrip(" \t\n\v\f\r")
        out += "b" if not ending else "d" if (role, text) in seen else "k" if ending[-1] in ".!?" else "t"
        seen.add((role, text))
    return out


def test_reports_match_a_search_over_all_edits(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for conv in range(150):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "", "tool", "Upper"]),
                  rng.choice(["", " \t", "yes.", "no", f"about {rng.random()}?", "well! \n", " "])) for _ in range(rng.randint(1, 9))]
        found = faults(turns)
        cost, audit, out = searched([(*turn, fault) for turn, fault in zip(turns, found)])
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        want[conv] = (found.count("b"), found.count("d"), found.count("t"), illegal, cost, audit, len(turns) - 1,
                      hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())
        rows += [(conv, 2 * at, *turn, "x") for at, turn in enumerate(turns)]
    rng.shuffle(rows)
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.gaps, r.repaired_sha256) for r in report} == want


def test_repaired_turns_have_the_right_order_of_roles(spark):
    rows = [(1, None, "assistant", "hello.", None), (1, 3, "user", "why?", None), (1, 3, "user", "why?", None),
            (1, 9, None, "because.", None), (None, 1, "system", "be kind.", None), (2, 1, "user", None, None)]
    got = repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got if r.conv_id == 1) == [
        (1, 1, "user", ""), (1, 2, "assistant", "hello."), (1, 3, "user", "why?"), (1, 4, "assistant", "because.")]
    assert {r.conv_id for r in got} == {1}
    plans = {r.conv_id: (r.cost, r.audit) for r in plan_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert plans == {1: (10, "IKKDR"), None: (4, "D"), 2: (4, "D")}


def test_very_long_conversation_and_empty_table(spark):
    rows = [(1, at, "user" if at % 2 == 0 else "assistant", f"turn {at}.", None) for at in range(20_000)]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report.cost, report.audit, report.gaps) == (0, "K" * 20_000, 0)
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_endings_give_the_same_result_as_fresh_graphs():
    rng = random.Random(3)
    words = sorted(("".join(rng.choices("ABCDEFGHIJKLMNOP", k=rng.randint(1, 12))) for _ in range(500)), key=lambda w: w[::-1])
    shared = SuffixGraph()
    assert [shared.best(w) for w in words] == [SuffixGraph().best(w) for w in words]
