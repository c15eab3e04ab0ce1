"""Ranked search against brute force, and languages on held-out text. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from martflow.llm.language_id import identify_languages, learn_languages
from martflow.llm.ranked_search import best_documents

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["Sun", "moon", "étoile", "Étoile", "x1", "rain_drop", "sea", "hill", "stone", "leaf", "ÄRA", "bird"]


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def ranked(docs: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    bags = [bag for bag in bags if bag[1]]
    total = sum(bag.total() for _, bag in bags)
    holders = Counter(t for _, bag in bags for t in bag)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in asked.items():
        scored = []
        for doc, bag in bags:
            length = 10 + 90 * bag.total() * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * holders[t] + 1))) *
                        (10**9 * bag[t] // (1000 * bag[t] + 8 * length)) for t in wanted if bag[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_search_matches_brute_force(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 30)))) for i in range(200)]
    docs += [(200 + i, docs[7][1]) for i in range(20)] + [(300, None), (301, ""), (302, "-- _ !"), (None, "sea sea"), (303, "leaf " * 50_000)]
    queries = [(i, " ".join(rng.choices(WORDS, k=4))) for i in range(15)] + [(3, "bird bird"), (50, None), (None, "moon"), (51, "absent"), (52, docs[7][1])]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = ranked(docs, queries, 10)
    assert {tuple(r) for r in best_documents(frame, asked).collect()} == want
    # Many small indexes give what one gives.
    assert {tuple(r) for r in best_documents(frame, asked, block_bytes=60).collect()} == want


def test_search_of_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "sea")], "doc_id long, text string")
    assert best_documents(some, queries).count() == 0
    assert best_documents(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0


SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "no"], "bb": ["sch", "ung", "ein", "ber", "acht"], "cc": ["eau", "ché", "oir", "que", "lle"]}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(4)
    known = [(prose(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(30)] + [(None, "aa"), ("nothing", None), ("", "bb")]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string").repartition(3))
    assert model.languages == sorted(SYLLABLES)
    rows = [(i, prose(rng, lang, 20), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 — 34 !", "und"), (103, prose(rng, "bb", 50_000), "bb")]
    mixed = [(200, prose(rng, "aa", 70) + " " + prose(rng, "cc", 30), "aa")]
    docs = spark.createDataFrame([(*r, "old") for r in rows + odd + mixed], "doc_id long, text string, want string, language string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(got) == len(rows) + 5
    assert all(r.language == r.want and 0 <= r.language_score <= 1 for r in got.values())
    assert all(len(got[i].languages) == 1 for i, _, _ in rows)
    assert set(got[200].languages) == {"aa", "cc"} and abs(got[200].languages["aa"] - 0.7) < 0.05
    assert all(got[i].language_score == 0 and got[i].languages == {} for i in (100, 101, 102))


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert learn_languages(docs) is None
    row = identify_languages(docs, None).first()
    assert (row.language, row.language_score, row.languages) == ("und", 0.0, {})
