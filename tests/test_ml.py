"""MLlib workflow: laws of the fitted model, reloads, tokens and sparse vectors."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.ml.functions import vector_to_array

from martflow.ml import models
from martflow.session import work_dir
from tests.conftest import rows


def test_logreg_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    bodies = spark.read.parquet(f"{tables}/body_measurements.parquet")
    train = models.labeled_points(bodies)
    model = models.fit_logreg(train)
    w, b = list(model.coefficients), model.intercept
    assert w[0] > 0 and w[1] > 0
    labelled = [(r.label, list(r.f)) for r in
                train.select("label", vector_to_array("features").alias("f")).collect()]
    correct = sum((1.0 / (1.0 + math.exp(-(sum(a * x for a, x in zip(w, f)) + b))) > 0.5) == (y == 1.0)
                  for y, f in labelled)
    majority = max(Counter(y for y, _ in labelled).values())
    assert correct / len(labelled) >= 0.75 and correct > majority
    scored = models.scores(model.transform(models.assemble(models.unlabeled(bodies))), ["id"])
    feats = {r.id: (r.height, r.weight, float(r.age)) for r in models.unlabeled(bodies).collect()}
    for r in scored.collect():
        p = 1.0 / (1.0 + math.exp(-(sum(a * x for a, x in zip(w, feats[r.id])) + b)))
        assert abs(p - r.probability) < 1e-9 and r.prediction == (1.0 if p > 0.5 else 0.0)
    loaded = models.save_and_load_model(model, work_dir(spark, "test_model") + "/m")
    again = models.scores(loaded.transform(models.assemble(models.unlabeled(bodies))), ["id"])
    assert sorted(rows(again)) == sorted(rows(scored))


def test_chain_scores_raw_rows_and_reloads(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    assert sorted(rows(models.ml_chain_fit_score(spark, tables))) == sorted(
        rows(models.ml_chain_reload(spark, tables)))


def test_tokenizer_keeps_inner_empty_tokens(spark):
    df = spark.createDataFrame([(" A  b ",), ("",), (" ",), ("x\ty\u000bZ",), (None,)], "m string")
    got = [list(r.tokens) for r in models.tokenize(df, "m").collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x", "y", "z"]]


def test_token_counts_match_brute_force(spark):
    texts = ["a b a", "B  c", " a", None, "", "Ä ä c\nc"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    n, recs = Counter(), Counter()
    for t in texts:
        if t is None:
            continue
        toks = [x for x in __import__("re").split(r"[ \t\n\x0b\f\r]", t.lower()) if x]
        n.update(toks)
        recs.update(set(toks))
    assert {r.token: (r.n, r.n_records) for r in models.token_counts(df, "m").collect()} == {
        k: (n[k], recs[k]) for k in n}


def test_sparse_parts_round_trip(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(1.0, Vectors.sparse(6, [0, 4], [2.5, 1.0]))], ["label", "features"])
    parts = models.sparse_parts(df, "features", 6)
    r = parts.first()
    assert list(r.indices) == [0, 4] and list(r.values) == [2.5, 1.0]
    assert list(r.dense) == [2.5, 0, 0, 0, 1.0, 0] and sum(r.dense) == sum(r.values)
    back = models.sparse_parts(models.dense_to_vector(parts.select("dense"), "dense", "v"), "v", 6)
    assert list(back.first().indices) == [0, 4]


def test_assemble_leaves_out_null_features(spark):
    df = spark.createDataFrame([(1, 170.0, 60.0, 30, 1.0), (2, None, 60.0, 30, None)],
                               "id long, height double, weight double, age int, gender double")
    got = models.assemble(df).select("id", vector_to_array("features")).collect()
    assert [(r[0], list(r[1])) for r in got] == [(1, [170.0, 60.0, 30.0])]
    assert models.labeled_points(df).count() == 1 and models.unlabeled(df).count() == 0


def _accuracy(scored):
    rs = scored.collect()
    return sum(r.prediction == r.label for r in rs) / len(rs), rs


def test_held_out_accuracy(spark, data_root):
    bodies = spark.read.parquet(f"{data_root}/sf0.01/body_measurements.parquet")
    train, test = models.labeled_points(bodies).randomSplit([0.8, 0.2], seed=7)
    model = models.fit_logreg(train)
    acc, _ = _accuracy(models.scores(model.transform(test), ["label"]))
    assert acc >= 0.7


def test_chain_training_accuracy(spark, data_root):
    bodies = spark.read.parquet(f"{data_root}/sf0.01/body_measurements.parquet")
    train = models.complete_rows(bodies.where("gender IS NOT NULL")).selectExpr("*", "gender AS label")
    model = models.chain().fit(train)
    acc, rs = _accuracy(models.scores(model.transform(train), ["label"]))
    assert acc >= 0.75
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == (1.0 if r.probability > 0.5 else 0.0)
               for r in rs)


def test_libsvm_model_laws(spark, data_root, tmp_path):
    src = str(tmp_path / "samples")
    spark.read.parquet(f"{data_root}/sf0.01/sparse_samples.parquet").select("line").write.text(src)
    from martflow.sources.files import read_libsvm
    samples = read_libsvm(spark, src, 200)
    scored = models.scores(models.fit_logreg(samples).transform(samples), ["label"])
    acc, rs = _accuracy(scored)
    labels = Counter(r.label for r in rs)
    assert acc >= max(labels.values()) / len(rs)
    assert all(r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in rs)


def test_libsvm_entries_keep_explicit_zeros(spark, tmp_path):
    from martflow.sources.files import read_libsvm_entries
    (tmp_path / "a.txt").write_text("1 1:2.5 5:0 \n# note\n\n0\n-1 6:1e1\n")
    entries = read_libsvm_entries(spark, str(tmp_path / "a.txt"), 6)
    got = entries.withColumn("dense", models.dense_entries(6)).collect()
    assert [(r.label, r["indices"], r["values"], r.dense) for r in got] == [
        (1.0, [0, 4], [2.5, 0.0], [2.5, 0, 0, 0, 0, 0]), (0.0, [], [], [0] * 6), (-1.0, [5], [10.0], [0, 0, 0, 0, 0, 10.0])]
    (tmp_path / "b.txt").write_text("1 3:1 2:1\n")
    with pytest.raises(Exception, match="must ascend"):
        read_libsvm_entries(spark, str(tmp_path / "b.txt"), 6).collect()
