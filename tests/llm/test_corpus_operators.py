"""Corpus operators against brute-force versions, on small rows with nulls, repeats, empty and long texts.

All texts, addresses, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from martflow.llm import (crf, decontamination, fingerprints, language_model, line_dedup, mixing, near_duplicates,
                          quality, toxicity, url_filter)

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("ton", "ver", "sil", "dar", "gem", "fo", "lin", "ba")]
SCHEMA = "doc_id long, text string, source string, key string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(words // 12))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, a null and an empty text, a null id, a repeated row, a very long text, a clashing column."""
    base = prose(1)
    near = base.replace(base.split()[5], "KATON", 1)
    texts = [base, base, near, prose(2), None, "", " \t\n", prose(3), prose(4, 60_000), "one", prose(5)]
    rows = [(i, t, f"s{i % 3}" if i != 4 else None, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(6), "s1", "x", 0)], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_near_duplicate_groups_match_all_pairs(odd_docs):
    def fingerprint(text):
        w = words_of(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in odd_docs.collect()]
    group = {i: {i} for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if (a ^ b).bit_count() <= 3 and group[i] is not group[j]:
                merged = group[i] | group[j]
                group.update(dict.fromkeys(merged, merged))
    want = Counter((i, fp, min((x for x in group[i] if x is not None), default=None)) for i, fp in rows)
    got = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.fp % (1 << 64), r.component_id) for r in got) == want


def test_links_connect_a_dense_group():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**64, 40, dtype=np.uint64)
    fps = np.unique(np.concatenate([seeds, *(seeds ^ (np.uint64(1) << np.uint64(rng.integers(64))) for _ in range(30))]))
    a, b = near_duplicates.link_group(fps, 3)
    root = {int(x): int(x) for x in fps}
    for x, y in zip(a.tolist(), b.tolist()):
        assert (x ^ y).bit_count() <= 3
        old, new = root[x], root[y]
        root = {k: new if v == old else v for k, v in root.items()}
    for x in fps.tolist():
        assert all(root[x] == root[y] for y in fps.tolist() if (x ^ y).bit_count() <= 3)


def test_repeated_lines_stay_once(spark):
    line, other = " ".join(WORDS[:40]), " ".join(reversed(WORDS[:40]))
    close = line.replace("kaver", "KAVER  ")
    docs = spark.createDataFrame([(1, f"{line}\nshort one\n{other}"), (2, f"{close}\nshort one\nowned by two only here now"),
                                  (3, None), (4, ""), (5, f"{other}\n{other}")], "doc_id long, text string")
    kept = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {1: (f"{line}\nshort one\n{other}", 0), 2: ("short one\nowned by two only here now", 1), 3: (None, 0), 4: ("", 0), 5: ("", 2)}


def test_edit_similarity_matches_plain_dynamic_programming():
    rng = random.Random(5)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        want = 1 - row[-1] / max(len(a), len(b)) if a or b else 1.0
        assert line_dedup.edit_similarity(a, b) == pytest.approx(want)


def test_like_lines_are_found_as_by_comparing_all(spark):
    rng = random.Random(4)
    lines = [[rng.choice(WORDS) for _ in range(rng.choice((5, 6, 9, 14, 30, 70)))] for _ in range(60)]
    for line in lines[:60]:
        for _ in range(2):
            edited = list(line)
            for _ in range(rng.randint(1, max(1, len(line) // 5))):
                at = rng.randrange(len(edited))
                edited[at : at + rng.randint(0, 1)] = rng.choice(([], [rng.choice(WORDS)], [rng.choice(WORDS)]))
            lines.append(edited)
    check_against_all_pairs(spark, lines)


def test_table_rows_are_compared_with_all_others(spark):
    rng = random.Random(5)
    check_against_all_pairs(spark, [f"| {rng.randrange(6)} | {rng.choice(WORDS[:5])} | {rng.choice(WORDS[:5])} | {rng.choice(WORDS[:3])} |".split() for _ in range(60)])


def test_edits_with_rare_words_hide_no_line_among_many(spark):
    """Copies with every fifth word replaced by a new one; all lines begin alike, so they share word pairs."""
    rng = random.Random(6)
    lines = [[*WORDS[:4], *rng.choices(WORDS, k=41)] for _ in range(30)]
    check_against_all_pairs(spark, lines + [[f"new{k}x{at}" if at % 5 == 4 else w for at, w in enumerate(x)] for k, x in enumerate(lines)])


def check_against_all_pairs(spark, lines: list[list[str]]) -> None:
    """Each line is a document; of every group linked by similarity 0.8 the first must stay."""
    root = list(range(len(lines)))
    for b, y in enumerate(lines):
        for a, x in enumerate(lines[:b]):
            if min(len(x), len(y)) >= 5 and line_dedup.word_edits(x, y) * 5 <= max(len(x), len(y)) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in line_dedup.repeated_lines(docs, thorough=True).collect()}
    repeats = {k for k, r in enumerate(root) if r != k}
    assert found == repeats
    fast = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert fast == repeats


def test_leaks_are_found_in_any_order(spark):
    item = prose(11, 48).replace("\n", " ").split()
    moved = " ".join(item[24:] + ["between"] + item[:24])
    docs = spark.createDataFrame([(1, f"{prose(12)} {' '.join(item).upper()} {prose(13)}"), (2, moved), (3, prose(14)), (4, " ".join(item[:20])), (5, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7, 1.0, 1), (2, 7, 1.0, 2)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.1) * 5)), rng.choice(["a"] * 20 + ["b", "c", "d", None]), "x", 0) for i in range(3000)]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    sizes = {s: sum(len(r[1].split()) for r in rows if r[2] == s) for s in ("a", "b", "c", "d", None)}
    weights = dict(zip(("a", "b", "c", "d", None), (5, 2, 1, 5, 2)))
    capped: set = set()
    while True:  # share anew until no source is above three times its size
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in weights if s not in capped and level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source, size in sizes.items():
        part = got[got["source"].isna() if source is None else got["source"] == source]
        want = 3 * size if source in capped else level * weights[source]
        assert part["target"].iloc[0] == pytest.approx(want)
        assert (part["size"] * part["copies"]).sum() == pytest.approx(want, rel=0.02, abs=20)
    assert got["copies"].max() <= 3


def test_url_verdicts_match_plain_rules(spark):
    urls = ["http://Example.com/en/1", "https://www.example.com/en/2?x#y", "http://a.net/fr/", "http://spam.example.org/x", "http://ok.org", None,
            "no scheme", "http://", "http://x.com/", "http://notexample.com/en/3", "http://example.com", "ftp://a.b.net/es/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.unwanted_hosts(pages)).collect()}
    assert got == {0: ("example.com/en/", "block"), 1: ("www.example.com/en/", "allow"), 2: ("net/fr/", "block"), 3: (None, "block"), 4: (None, "allow"),
                   5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: ("com/", "allow"), 9: ("com/", "allow"), 10: (None, "allow"), 11: ("net/es/", "block")}


def test_filter_cascade_is_exact(spark):
    universe = spark.range(5000).selectExpr("cast(id as string) as key")
    cascade = url_filter.FilterCascade(universe, universe.where("key % 7 = 0"))
    wrong = cascade.with_filters(universe).where(cascade.holds(universe["key"]) != (universe["key"] % 7 == 0))
    assert wrong.count() == 0 and len(cascade.bits) > 1


def test_language_model_matches_plain_kneser_ney(spark, odd_docs):
    docs = odd_docs.where("doc_id < 8")
    model = language_model.train(docs)
    tokens = Counter(w for r in docs.collect() for w in [*words_of(r.text), None])
    assert (model.tokens, model.words) == (sum(tokens.values()), len(tokens))
    # Plain interpolated modified Kneser-Ney over the same texts; None is the end, "" the start.
    pairs = Counter((a, b) for r in docs.collect() for w in [words_of(r.text)] for a, b in zip(["", *w], [*w, None]))
    followed, preceded = {}, {}
    for (a, b), n in pairs.items():
        followed.setdefault(a, []).append(n)
        preceded.setdefault(b, []).append(n)

    def discounts(counts):
        n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]

    of_pairs, of_words = discounts(list(pairs.values())), discounts([len(p) for p in preceded.values()])
    spare = sum(of_words[min(len(p), 3)] for p in preceded.values()) / len(pairs)

    def chance(a, b):
        n = len(preceded.get(b, []))
        alone = max(n - of_words[min(n, 3)], 0) / len(pairs) + spare / (len(tokens) + 1)
        if a not in followed:
            return alone
        own = max(pairs[a, b] - of_pairs[min(pairs[a, b], 3)], 0)
        return (own + sum(of_pairs[min(k, 3)] for k in followed[a]) * alone) / sum(followed[a])

    for word in ("katon", "", "unseen"):
        assert sum(chance(word, w) for w in [*tokens, "other"]) == pytest.approx(1)
    texts = ["katon", "katon unseen lover", prose(1), prose(77), prose(78, 6000), "", None]
    probes = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in language_model.score_texts(probes, model).collect():
        w = words_of(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(w) + 1, sum(t in tokens for t in [*w, None]))
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["", *w], [*w, None])))
        assert r.base_score == pytest.approx(sum(math.log10((tokens[t] + 1) / (model.tokens + model.words + 1)) for t in [*w, None]))


def test_language_model_counts_beyond_32_bits(tmp_path):
    many = np.array([3 << 30], np.uint64)
    word, total = language_model._combine(np.array([7, 7], np.uint64), np.concatenate((many, many)))
    language_model._save(str(tmp_path), "counts-0", total)
    language_model._save(str(tmp_path), "pairs-0", word)
    found = language_model._look_up(str(tmp_path), "pairs", "counts", np.zeros(2, np.int32), np.array([7, 8], np.uint64), 1)
    assert found.tolist() == [[6 << 30], [0]]


def test_native_fingerprints(spark, odd_docs):
    prints = fingerprints.simhash(odd_docs.where("doc_id IS NOT NULL"), ["doc_id"])
    fp = {r.doc_id: r.fp % (1 << 64) for r in prints.collect()}
    assert fp[0] == fp[1] and fp[4] == fp[5] == fp[6] == 0 and (fp[0] ^ fp[2]).bit_count() < 16 < (fp[0] ^ fp[3]).bit_count()
    near = fingerprints.within_radius(prints, prints, 16 - 13)
    want = {(a, b) for a in fp.values() for b in fp.values() if (a ^ b).bit_count() <= 3}
    got = [(r.query_fp % (1 << 64), r.fp % (1 << 64)) for r in near.collect()]
    assert set(got) == want and len(got) == len(want)


def test_next_row_crosses_buckets(spark):
    ids = [3, 5000, 1, 1023, 1024, 90_000, 2]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next(rows, "doc_id", ["text"]).collect()}
    order = sorted(ids)
    assert got == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    chain, features = crf.Chain(rng.normal(size=(3, 2)), rng.normal(size=(2, 2))), rng.normal(size=(7, 3))
    walk = crf.Sequences(np.array([4, 3]))
    marginals, _, total = walk.marginals(chain, features)
    best, norm = walk.best_labels(chain, features), 0.0
    for a, b in ((0, 4), (4, 7)):
        scores = features[a:b] @ chain.emit
        paths = {p: sum(scores[t, s] for t, s in enumerate(p)) + sum(chain.step[x, y] for x, y in zip(p, p[1:]))
                 for p in np.ndindex(*(2,) * (b - a))}
        z = sum(map(math.exp, paths.values()))
        norm += math.log(z)
        assert tuple(best[a:b]) == max(paths, key=paths.get)
        for t in range(b - a):
            assert marginals[a + t, 1] == pytest.approx(sum(math.exp(v) for p, v in paths.items() if p[t]) / z)
    assert total == pytest.approx(norm)


def test_toxicity_training_holds_little_more_than_its_texts():
    """Texts split into words take many times their size, so training must not hold all of them like that."""
    rng = random.Random(3)
    sample = pd.DataFrame([(" ".join(rng.choices(WORDS, k=1500)), i % 2) for i in range(120)], columns=["text", "label"])
    tracemalloc.start()
    assert toxicity.train(sample) is not None
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * sample["text"].str.len().sum()


def test_classifiers_learn_held_out_texts(spark):
    bad = lambda i: prose(i).replace(" ", "%%% ") if i % 2 else prose(i)
    good = pd.DataFrame([(i, bad(i), 1 - i % 2) for i in range(400)], columns=["doc_id", "text", "label"])
    insult = lambda i: re.sub(r"(\w+ \w+) \w+", r"\1 " + ("zornwicht", "zorngeist", "blödsack")[i % 3], prose(i), count=3) if i % 2 else prose(i)
    toxic = pd.DataFrame([(i, insult(i), i % 2) for i in range(400)], columns=["doc_id", "text", "label"])
    for frame, train, score, name in ((good, quality.train, quality.score_quality, "quality"), (toxic, toxicity.train, toxicity.score_toxicity, "toxicity")):
        docs = spark.createDataFrame([*frame[["doc_id", "text"]].iloc[300:].itertuples(index=False, name=None), (900, None), (901, "")], "doc_id long, text string")
        got = score(docs, train(frame.iloc[:300])).toPandas().set_index("doc_id")[name]
        right = (got.loc[300:399] >= 0.5) == (frame["label"].iloc[300:] == 1).to_numpy()
        assert right.mean() > 0.95 and got.between(0, 1).all()


def test_filters_keep_columns_and_rows(odd_docs, spark):
    benchmark = spark.createDataFrame([(1, prose(3))], "item_id long, text string")
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and Counter(r.doc_id for r in kept.collect())[3] == 2
    assert {r.doc_id for r in decontamination.drop_leaks(odd_docs, benchmark).collect()} == {*range(11), None} - {7}
    assert line_dedup.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert set(mixing.mixed_documents(odd_docs).columns) == {*odd_docs.columns, "copies"}
