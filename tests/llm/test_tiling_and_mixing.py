"""String tiling and source mixing against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.llm import decontamination, mixing


def plain_tiles(item: list[str], text: list[str], least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by comparing every pair of places anew for each tile."""
    ours, theirs, tiles = [False] * len(item), [False] * len(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and not ours[i + n] and not theirs[j + n]:
                    n += 1
                if n > best[2]:
                    best = (i, j, n)
        i, j, n = best
        if n < least:
            return tiles
        tiles.append(best)
        ours[i : i + n], theirs[j : j + n] = [True] * n, [True] * n


def test_leaks_equal_plain_tiling(spark):
    rng = random.Random(8)
    text = lambda n, letters: rng.choices(letters, k=n)
    items = [text(rng.randint(1, 30), "ab" if i % 2 else "abcdefgh") for i in range(12)]
    docs = [text(rng.randint(0, 50), "ab" if i % 2 else "abcdefgh") for i in range(25)]
    for i, item in enumerate(items):  # the same parts in another order, with other words between them
        cut = rng.randrange(len(item) + 1)
        docs.append([*item[cut:], "x", *item[:cut], *text(i, "abc")])
    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            tiles = plain_tiles(item, doc, 5)
            covered = sum(n for _, _, n in tiles) / len(item)
            if covered >= 0.8:
                want[d, i] = (pytest.approx(covered), len(tiles), max(n for _, _, n in tiles))
    table = lambda rows, key: spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], f"{key} long, text string")
    found = decontamination.find_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): (r.coverage, r.n_tiles, r.longest) for r in found} == want and len(want) > 12


def test_long_repetitions_stay_small(spark):
    docs = spark.createDataFrame([(1, "na " * 30_000), (2, "na " * 15_000), (3, "na no " * 15_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "na " * 20_000)], "item_id long, text string")
    assert [(r.doc_id, r.coverage, r.n_tiles) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(1, 1.0, 1)]


def test_tilt_meets_any_target():
    rng = np.random.default_rng(2)
    sizes = np.unique((rng.pareto(0.8, 3000) * 20).astype(int) + 1).astype(float)
    documents = rng.integers(1, 50, len(sizes)).astype(float)
    for share in (1e-4, 0.1, 0.9, 1.0, 1.3, 2.9, 3.0):
        target = share * (sizes @ documents)
        tilt = mixing.solve_tilt(sizes, documents, target, 3)
        assert (sizes * documents) @ np.minimum(3, np.exp(np.minimum(tilt * sizes, 2))) == pytest.approx(target, rel=1e-6)


def test_rates_follow_the_size_within_a_source(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 400), "ab"[i % 4 == 0]) for i in range(2000)] + [(2000, None, "empty"), (2001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    again = mixing.mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id", ignore_index=True)
    assert got["copies"].equals(again["copies"])
    for source in "ab":
        part = got[(got["source"] == source) & (got["size"] > 0)]
        free = part[part["rate"] < 3]
        tilt = np.log(free["rate"]) / free["size"]
        assert tilt.max() == pytest.approx(tilt.min()) and free["rate"].nunique() > 100
        assert (part["size"] * part["rate"]).sum() == pytest.approx(part["target"].iloc[0])
        assert (part["size"] * part["copies"]).sum() == pytest.approx(part["target"].iloc[0], rel=0.002)
        assert ((part["copies"] - part["rate"]).abs() <= 1).all()
    assert got[got["source"] == "empty"]["copies"].tolist() == [0, 0] and not math.isnan(got["target"].sum())


def test_words_are_counted_between_all_kinds_of_spaces(spark):
    texts = {"": 0, " \t\n": 0, "one": 1, " a\u000b\u000cb\r\nc  d ": 4, "no\u00a0break \u3000": 2}
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string").select("text", mixing.word_count(F.col("text")).alias("n")).collect()
    assert {r.text: r.n for r in rows} == {**texts, None: 0}
