"""The corpus pipeline from end to end over a small folder of tables. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra") for b in ("ton", "ver", "sil", "dar", "gem", "fo", "lin", "ba")]
INSULTS = ["blorgface", "snurkhead", "vexwit"]


def prose(rng: random.Random, lines: int = 6) -> str:
    return "\n".join(" ".join(rng.choices(WORDS, k=14)) for _ in range(lines))


def test_each_stage_takes_effect_and_keeps_other_columns(spark, tmp_path):
    rng = random.Random(9)
    texts = [prose(rng) for _ in range(160)]
    toxic = {i for i in range(160) if i % 4 == 0}
    for i in toxic:
        words = texts[i].split(" ")
        for at in range(3, len(words), 6):
            words[at] = rng.choice(INSULTS)
        texts[i] = " ".join(words)
    item = prose(rng).replace("\n", " ")
    shared = " ".join(rng.choices(WORDS, k=30))
    texts[1] = f"{texts[1]}\n{item}"        # holds a benchmark text
    texts[3] = texts[2]                     # an exact copy
    texts[5] += f"\n{shared}"               # a line that two documents share
    texts[6] += f"\n{shared}"
    rows = [(i, t, "en", f"s{i % 2}", len(t), 0.5, 7) for i, t in enumerate(texts)] + [(900, None, None, None, None, None, None), (901, "", "en", "s1", 0, 0.1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity double, n_removed int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not toxic & set(kept)
    assert 1 not in kept and not {2, 3} <= set(kept)
    assert sum(shared in (r.text or "") for r in kept.values()) <= 1
    assert len(kept) > 60  # the mix leaves some of the larger source out
    assert all(r.copies >= 1 and r.toxicity in (0.5, 0.1, None) and r.n_removed in (7, 1, None) for r in kept.values())
