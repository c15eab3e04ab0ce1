"""Mix sources to target weights: entropy balancing of document rates, rounded into whole copies."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.joins import small_side
from martflow.session import table_path, work_dir

# Source weights, given to the sources in code point order (null last) and repeated.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Documents of one source and size class are dealt over this many buckets before rounding.
BUCKETS = 1024
# Words owed are summed in whole parts of a word, so that the order of rows changes nothing.
PARTS = 1000


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line breaks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size): words each source should give.

    All words are shared by weight. No target passes `max_copies` times its source's size; what is
    above goes to the other sources by weight until none is above. With the sources in order of
    size per weight, the capped ones come first, so one running sum finds them all.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = max_copies * F.col("source_size").cast("double")
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)  # words per weight if this source and all later ones stay below
    ranked = ranked.withColumn("cap", cap).withColumn("level", level)
    ranked = ranked.withColumn("free", F.max(F.col("level") * F.col("weight") <= F.col("cap")).over(order))
    return (ranked.withColumn("common", F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(order))
            .select("source", "source_size",
                    F.when(F.col("free"), F.col("common") * F.col("weight")).otherwise(F.col("cap")).alias("target")))


def solve_tilt(sizes: np.ndarray, documents: np.ndarray, target: float, max_copies: int) -> float:
    """The lambda at which documents taken at the rates min(max_copies, exp(lambda * size)) hold `target` words.

    Of all rates up to `max_copies` that meet the target, these have the least sum of r log r - r + 1, so they
    stay as near to one copy a document as the target allows. Lambda minimises the convex dual of that problem.
    Newton steps on the logarithm of the words find it; a step that leaves the bracket halves it instead.
    """
    words, top = sizes * documents, np.log(max_copies)
    near, far = np.log(target / words.sum()) / sizes.min(), top / sizes.min()
    low, high = (0.0, far) if near > 0 else (near, 0.0)
    at = 0.0
    for _ in range(200):
        rates = np.exp(np.minimum(at * sizes, top))
        taken = words @ rates
        if abs(taken - target) <= 1e-10 * target:
            break
        low, high = (at, high) if taken < target else (low, at)
        slope = (words * sizes)[at * sizes < top] @ rates[at * sizes < top]
        step = at - np.log(taken / target) * taken / slope if slope else high
        at = step if low < step < high else (low + high) / 2
    return float(at)


def _tilts(max_copies: int):
    """For one source, from its number of documents of each size: its target and lambda."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        first, filled = frame.iloc[:1], frame[frame["size"] > 0].sort_values("size")
        tilt = solve_tilt(filled["size"].to_numpy(float), filled["n"].to_numpy(float), first["target"].iloc[0], max_copies) if len(filled) else 0.0
        return first[["source", "source_size", "target"]].assign(tilt=tilt)

    return run


def _cutoffs(frame: pd.DataFrame) -> pd.DataFrame:
    """For one source: how many buckets of each size class get one copy more than the whole part of their rate.

    The largest class decides first; what it gives too much or too little is made up by the next.
    """
    owed, rows = 0, []
    for size_class, cells in sorted(frame.groupby("size_class"), reverse=True):
        cells = cells.sort_values("bucket")
        owed += int(cells["owed"].sum())
        given = [0, *(cells["words"].cumsum() * PARTS).tolist()]
        best = min(range(len(given)), key=lambda k: abs(given[k] - owed))
        owed -= given[best]
        rows.append((size_class, int(cells["bucket"].iloc[best - 1]) + 1 if best else 0))
    return pd.DataFrame(rows, columns=["size_class", "cutoff"]).assign(source=frame["source"].iloc[0])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(doc_id, source, size, source_size, target, rate, copies) per row of `docs`.

    Sizes are words. Each source's copies hold close to its target; no document is taken more than
    `max_copies` times. Within a source the rate is exp(lambda * size): long documents give most of what a
    source has to add or to save. The choice hangs on the doc_id's hash alone, so reruns agree. A null source
    is a source of its own; texts without words have size 0 and are never taken, as they give the mix nothing.

    One source's Newton steps run in one task, over its number of documents of each size. Those are few: a
    source of w words has less than sqrt(2 * w) different sizes.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "document_mix")
    (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
     .withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)).write.parquet(f"{path}/sizes"))
    sized = spark.read.parquet(f"{path}/sizes")
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_copies)
    solved = (counts.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select("c.*", "t.source_size", "t.target")
              .groupBy("source").applyInPandas(_tilts(max_copies), "source string, source_size long, target double, tilt double"))
    solved.write.parquet(f"{path}/tilts")
    tilts = small_side(spark.read.parquet(f"{path}/tilts"))
    rate = F.when(F.col("size") > 0, F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))).otherwise(0.0)
    extra = F.col("rate") - F.floor("rate")
    # A document whose draw lies below the fraction of its rate is in the lower half of the buckets.
    bucket = F.least(F.floor(F.col("draw") / extra * (BUCKETS // 2)), F.lit(BUCKETS - 1)).cast("int")
    rated = (sized.alias("d").join(tilts.alias("t"), F.expr("d.source <=> t.source")).select("d.*", "t.source_size", "t.target", "t.tilt")
             .withColumn("rate", rate).withColumn("size_class", F.length(F.bin("size"))).withColumn("bucket", F.when(extra > 0, bucket)))
    cells = (rated.where("bucket IS NOT NULL").groupBy("source", "size_class", "bucket")
             .agg(F.sum("size").alias("words"), F.sum(F.round(extra * F.col("size") * PARTS).cast("long")).alias("owed")))
    cells.groupBy("source").applyInPandas(_cutoffs, "size_class int, cutoff int, source string").write.parquet(f"{path}/cutoffs")
    cutoffs = small_side(spark.read.parquet(f"{path}/cutoffs"))
    return (rated.alias("d").join(cutoffs.alias("k"), F.expr("d.source <=> k.source AND d.size_class = k.size_class"), "left")
            .selectExpr("d.doc_id", "d.source", "d.size", "d.source_size", "d.target", "d.rate",
                        "cast(floor(d.rate) + if(d.bucket < k.cutoff, 1, 0) as int) AS copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The rows of `docs` that the mix takes, with the number of `copies` of each; an earlier column of that name is replaced."""
    path = work_dir(docs.sparkSession, "taken_documents")
    (mix_sources(docs, weights, max_copies).where("copies > 0").groupBy(F.col("doc_id").alias("__taken_id"))
     .agg(F.max("copies").alias("copies")).write.parquet(path))
    taken = docs.sparkSession.read.parquet(path)
    docs = docs.drop("copies")
    return docs.join(small_side(taken), docs["doc_id"].eqNullSafe(taken["__taken_id"])).drop("__taken_id")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document of the `documents` table the mix takes."""
    mixed = mix_sources(spark.read.parquet(table_path(sf_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "rate", "copies")
