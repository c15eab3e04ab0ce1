"""Cheapest repairs of conversation structure, worked out once for all conversations that end alike.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Each turn is reduced to one letter for its role and fault, so a conversation is a short word. Sorted by their
reversed words, conversations that end alike lie together and share the nodes of their endings in a word graph.
A node holds, for every state of the grammar, the cost of what follows and the first edits of the best way on.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
KEEP_TRUNCATED = 3
SPACES = " \t\n\v\f\r"
# Sixteen letters: four for each role class (s, u, a, any other), one each for sound, truncated, blank, duplicate.
ROLES = "sua"
LETTERS = "ABCDEFGHIJKLMNOP"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # where an inserted or reroled turn leads
ORDER = ["conv_id", "turn", "role", "key"]

# (costs above the least one, edits up to and with the next turn, state after it), each by grammar state
Node = tuple[tuple[int, ...], tuple[str, ...], tuple[int, ...]]


def _with_inserts(options: list[tuple[int, str, int]]) -> tuple[int, Node]:
    """A node from its best (cost, edits, next state) without inserts; inserted turns lead from one to the other."""
    user, assistant = options[USER], options[ASSISTANT]
    insert = lambda option: (option[0] + INSERT, "I" + option[1], option[2])
    best = [None, None, min(user, insert(assistant)), min(assistant, insert(user))]
    best[START], best[SYSTEM] = (min(options[q], insert(best[USER])) for q in (START, SYSTEM))
    least = min(cost for cost, _, _ in best)
    costs, edits, states = zip(*best)
    return least, (tuple(c - least for c in costs), edits, states)


NEVER = 1 << 40
END = _with_inserts([(0, "", START), (NEVER, "", START), (NEVER, "", START), (0, "", START)])[1]


@lru_cache(maxsize=1 << 16)
def _before(letter: str, after: Node) -> tuple[int, Node]:
    """The node of one more turn in front of `after`, and what its least cost adds.

    From one state the first edits of all options differ, so comparing (cost, edits) finds the least audit.
    """
    role, fault = divmod(LETTERS.index(letter), 4)
    options = []
    for state in range(4):
        ways = [(DELETE + after[0][state], "D", state)]
        if fault in (SOUND, TRUNCATED):
            extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
            ways.append((REROLE + extra + after[0][NEXT[state]], "R", NEXT[state]))
            if (state, role) == (START, 0):
                ways.append((KEEP + extra + after[0][SYSTEM], "K", SYSTEM))
            elif role == NEXT[state] - 1:
                ways.append((KEEP + extra + after[0][NEXT[state]], "K", NEXT[state]))
        options.append(min(ways))
    return _with_inserts(options)


class SuffixGraph:
    """The nodes along the last word looked up; a word that ends like it only adds the nodes before that ending."""

    def __init__(self) -> None:
        self.word, self.nodes, self.costs, self.found = "", [END], array("q", [0]), (0, "")

    def best(self, word: str) -> tuple[int, str]:
        """Least cost and, among the audits of that cost, the first by ASCII. Fast if words come sorted from their ends."""
        if word == self.word:
            return self.found
        turned, last, shared = word[::-1], self.word[::-1], 0
        while shared < min(len(turned), len(last)) and turned[shared] == last[shared]:
            shared += 1
        del self.nodes[shared + 1 :], self.costs[shared + 1 :]
        for letter in islice(turned, shared, None):
            added, node = _before(letter, self.nodes[-1])
            self.nodes.append(node)
            self.costs.append(self.costs[-1] + added)
        state, audit = START, []
        for _, edits, states in reversed(self.nodes):
            audit.append(edits[state])
            state = states[state]
        self.word, self.found = word, (self.costs[-1] + self.nodes[-1][0][START], "".join(audit))
        return self.found


def _turns(turns: DataFrame) -> DataFrame:
    """The columns that matter, nulls in role and text as one space, and a key that stands for the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("key"))


def _words(turns: DataFrame) -> DataFrame:
    """(conv_id, word): the letters of each conversation's turns in order.

    The first of equal turns is found by an aggregate and sorted in front of it as a mark. Turns are sorted over
    ranges of all partitions, so a very long conversation is spread over many tasks.
    """
    ending = F.rtrim("text", F.lit(SPACES))
    fault = F.when(ending == "", BLANK).when(F.right(ending, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES))
    role = F.when((role > 0) & (F.col("role") != ""), role - 1).otherwise(len(ROLES))
    slim = turns.select(*ORDER, (role * 4 + fault).cast("int").alias("code"))
    first = (slim.groupBy("conv_id", "role", "key").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("t"))
             .select("conv_id", "t.turn", "role", "key", F.lit(-1).alias("code")))
    sort = [*ORDER, "code"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = False
        for batch in batches:
            pieces: dict[object, list[str]] = {}
            for conv, code in zip(batch.column("conv_id").to_pylist(), batch.column("code").to_pylist()):
                if code >= 0:
                    repeated = not marked and code % 4 != BLANK
                    pieces.setdefault(conv, []).append(LETTERS[code - code % 4 + DUPLICATE if repeated else code])
                marked = code < 0
            yield pa.RecordBatch.from_arrays([pa.array(list(pieces), batch.schema.field("conv_id").type),
                                              pa.array(map("".join, pieces.values()), pa.string())], ["conv_id", "word"])

    key_type = turns.schema["conv_id"].dataType.simpleString()
    ranged = slim.union(first).repartitionByRange(*ORDER).sortWithinPartitions(*sort).select("conv_id", "code")
    # Ids grow from partition to partition and within each, as the ranges do.
    pieces = ranged.mapInArrow(run, f"conv_id {key_type}, word string").withColumn("at", F.monotonically_increasing_id())
    joined = F.array_sort(F.collect_list(F.struct("at", "word")))
    return pieces.groupBy("conv_id").agg(F.array_join(F.transform(joined, lambda p: p["word"]), "").alias("word"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """(conv_id, blank, duplicate, truncated, illegal, cost, audit) for each conversation of (conv_id, turn, role, text).

    Turns go by number, nulls first, then by role and text. A turn's first fault counts: blank (nothing but ASCII
    spaces), duplicate (role and text seen earlier), truncated (does not end in a full stop, question or exclamation
    mark). `illegal` counts neighbours whose roles may not follow each other. The audit has one letter for each edit
    of the cheapest repair: K keeps a turn, R gives it the role that fits, D deletes it, I inserts one without text;
    of equally cheap audits it is the first by ASCII. Blank and duplicate turns are always deleted. Nulls in role
    and text count as one space; rows without conv_id are one conversation; other columns are ignored.
    """
    words = _words(_turns(turns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = SuffixGraph()
        roles = str.maketrans(LETTERS, "".join(role * 4 for role in ROLES + " "))
        faults = str.maketrans(LETTERS, "ktbd" * 4)
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                initials, found = word.translate(roles), word.translate(faults)
                legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
                rows.append((found.count("b"), found.count("d"), found.count("t"), max(0, len(word) - 1) - legal, *graph.best(word)))
            *numbers, audits = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(n, pa.int64()) for n in numbers), pa.array(audits, pa.string())],
                                             ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    key_type = words.schema["conv_id"].dataType.simpleString()
    ends = F.reverse("word")
    return (words.repartitionByRange(ends, "conv_id").sortWithinPartitions(ends, "conv_id")
            .mapInArrow(run, f"conv_id {key_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def _with_plans(turns: DataFrame) -> DataFrame:
    """Every conversation's plan followed by its turns in order, all in one partition."""
    turns = _turns(turns)
    together = turns.unionByName(plan_repairs(turns), allowMissingColumns=True)
    return together.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from (row for at in range(0, batch.num_rows, 1000) for row in batch.slice(at, 1000).to_pylist())


def _repaired(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired conversation, read and written turn by turn."""
    fitting = "user"
    for edit in audit:
        turn = None if edit == "I" else next(turns)
        if edit != "D":
            role = turn["role"] if edit == "K" else fitting
            yield role, turn["text"] if turn else ""
            fitting = "assistant" if role[0] == "u" else "user"


def _batches(rows: Iterator[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the conversations as their plans repair them, positions from 1."""
    schema = turns.select("conv_id").schema.add("position", "long").add("role", "string").add("text", "string")

    def repaired(rows: Iterator[dict]) -> Iterator[dict]:
        for conv, turns in groupby(rows, lambda row: row["conv_id"]):
            for position, (role, text) in enumerate(_repaired(next(turns)["audit"], turns), 1):
                yield {"conv_id": conv, "position": position, "role": role, "text": text}

    return _with_plans(turns).mapInArrow(lambda batches: _batches(repaired(_rows(batches)), schema), schema)


def _report(rows: Iterator[dict], plan: list[str]) -> dict:
    """The report of one conversation, from its plan and then its turns, each read once."""
    head = next(rows)
    distinct, first, last = 0, None, None

    def counted() -> Iterator[dict]:
        nonlocal distinct, first, last
        for row in rows:
            if row["turn"] is not None and row["turn"] != last:
                distinct, first, last = distinct + 1, row["turn"] if first is None else first, row["turn"]
            yield row

    digest, turns, joint = hashlib.sha256(), counted(), ""
    for role, text in _repaired(head["audit"], turns):
        digest.update(f"{joint}{role}:{text}".encode())
        joint = "\n"
    gaps = last - first + 1 - distinct if distinct else 0
    return {**{name: head[name] for name in plan}, "gaps": gaps, "repaired_sha256": digest.hexdigest()}


def repair_report(turns: DataFrame) -> DataFrame:
    """Each conversation's plan with `gaps`, the missing turn numbers between its first and last, and `repaired_sha256`.

    The hash is over `role:text` of the repaired turns, joined by line feeds. It needs these bytes in order, so one
    task reads a conversation's texts, one after the other; none of them is kept.
    """
    together = _with_plans(turns)
    plan = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    schema = together.select(*plan).schema.add("gaps", "long").add("repaired_sha256", "string")

    def reports(rows: Iterator[dict]) -> Iterator[dict]:
        return (_report(group, plan) for _, group in groupby(rows, lambda row: row["conv_id"]))

    return together.mapInArrow(lambda batches: _batches(reports(_rows(batches)), schema), schema)
