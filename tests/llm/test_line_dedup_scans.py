"""Passes over all documents that line deduplication makes: picking lines by their keys, counting word pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martflow.llm import line_dedup
from martflow.llm import text as tx
from tests.conftest import rows


def test_linked_lines_are_picked_by_a_scan(spark):
    hashes, *_ = line_dedup._words_of_lines(*tx.texts(pa.array(["one two three four five"])))
    key = int(line_dedup._line_keys(hashes, np.array([5])).view(np.int64)[0])
    marks = line_dedup._marks(spark.createDataFrame([(key,)], "key long"))
    text = "other words stay out of it\nOne  two three FOUR five\nshort line"
    docs = spark.createDataFrame([(text,), (None,), (text,)], "text string").coalesce(1)
    assert rows(docs.mapInArrow(line_dedup._pick_lines(marks, 5), "key long, words string")) == [(key, "one two three four five")]


def test_word_pairs_of_every_document_are_counted(spark):
    docs = spark.range(40_000).selectExpr("'same words' AS text")
    assert line_dedup.common_pairs(docs).max() == 15  # 2**15 is the last power of 2 below 40,000


def test_lines_with_a_frequent_word_pair_are_told_apart_by_the_words_around_it(spark):
    lines = [" ".join([*(f"w{k}x{at}" for at in range(12)), "of", "the", *(f"w{k}y{at}" for at in range(12))]) for k in range(100)]
    docs = spark.createDataFrame([(line,) for line in lines], "text string")
    common = np.full(1 << 20, 9, np.uint8)
    pair = line_dedup._pair_hashes(*line_dedup._words_of_lines(*tx.texts(pa.array(["of the"])))[:2])
    common[(pair >> np.uint64(44)).astype(np.int64)] = 0  # so that each line lists this pair
    listed = line_dedup._listed_pairs(docs, common, 5, 0.8)
    assert listed.groupBy(F.shiftright("pair", 24)).count().agg(F.max("count")).first()[0] > line_dedup.FEW
    assert line_dedup._first_links(listed, 0.8, thorough=False).where("b IS NULL").count() == 0


def test_short_lines_do_not_list_their_commonest_pairs(spark):
    hashes, line, *_ = line_dedup._words_of_lines(*tx.texts(pa.array(["one two three four five six seven eight nine ten"])))
    common = np.zeros(1 << 20, np.uint8)
    pairs = line_dedup._pair_hashes(hashes, line)
    common[(pairs[:4] >> np.uint64(44)).astype(np.int64)] = 9
    assert line_dedup._rare_pairs(hashes, line, np.array([10]), common, 0.8).tolist() == [4, 5, 6, 7, 8]  # 2 edits change 4 pairs at most


def test_word_pairs_that_one_line_lists_are_left_out(spark, tmp_path):
    line = [f"word{at}" for at in range(30)]
    lines = [" ".join(line), " ".join([*line[:29], "other"]), " ".join(f"single{at}" for at in range(30))]
    docs = spark.createDataFrame([(text,) for text in [*lines, lines[2]]], "text string").repartition(4)
    common = line_dedup.common_pairs(docs)
    shared = line_dedup._shared_pairs(docs, common, 5, 0.8, f"{tmp_path}/shared")
    every = line_dedup._listed_pairs(docs, common, 5, 0.8)
    kept = line_dedup._listed_pairs(docs, common, 5, 0.8, shared)
    assert every.select("key").distinct().count() == 3
    assert kept.select("key").distinct().count() == 2  # equal lines are one line
    several = every.distinct().groupBy(F.shiftright("pair", 24).alias("name")).count().where("count > 1").count()
    assert kept.select(F.shiftright("pair", 24)).distinct().count() >= several > 0


def test_long_lines_of_other_words_are_no_candidates(spark):
    lines = [[f"w{k}x{at}" for at in range(1500)] for k in range(3)]
    lines.append([f"new{at}" if at % 5 == 0 else word for at, word in enumerate(lines[0])])
    lines.append(lines[0][:1230])
    parities = line_dedup._word_parities(spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(lines)], "key long, words string"))
    links = spark.createDataFrame([(a, b) for b in range(5) for a in range(b)], "a long, b long")
    assert sorted(rows(line_dedup._near(links, parities, 0.8))) == [(0, 3), (0, 4)]


def test_replaced_words_and_a_missing_passage_are_few_edits():
    line = [f"w{at}" for at in range(50)]
    others = [line, ["new", *line[1:]], [*line[:20], *line[28:49], "new"], [*line[:20], *line[31:]], line[::-1]]
    few = line_dedup._few_edits(pa.array([" ".join(line)] * 5), pa.array([" ".join(x) for x in others]), 0.8)
    assert few.tolist() == [True, True, True, False, False]
