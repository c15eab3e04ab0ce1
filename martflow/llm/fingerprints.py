"""SimHash document fingerprints and radius search, in Spark's own expressions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.joins import small_side
from martflow.session import table_path, work_dir

RADIUS = 3
# Documents per bucket of neighbouring ids; a bucket is what one window holds at a time.
BUCKET = 1024
LANES = 0x0000000100000001  # two 32-bit counters in one long


def terms(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words (of the only word, if there is one), A-Z lower-cased.

    A pair that occurs n times stands there n times, so it votes with weight n.
    """
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\u000b\f\r", "abcdefghijklmnopqrstuvwxyz     ")
    words = F.filter(F.split(lowered, " "), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(words) > 1, F.slice(pairs, 1, F.size(words) - 1)).otherwise(pairs)


def simhash(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """`keys` and `fp` for every distinct combination of keys, which must determine the text.

    Each term hash votes on 64 bits: plus its weight where its bit is set, minus its weight elsewhere. A
    fingerprint bit is set where the sum is positive. Votes are summed per task before the shuffle. Texts
    without words have fingerprint 0.
    """
    voted = texts.select(*keys, F.explode_outer(terms(F.coalesce(text, F.lit("")))).alias("h"))
    lanes = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(LANES))).alias(f"v{k}") for k in range(32)]
    votes = voted.groupBy(*keys).agg(F.count("h").alias("n"), *lanes)
    bit = lambda votes, at: F.when(votes * 2 > F.col("n"), F.lit(1 << at if at < 63 else -(1 << 63))).otherwise(F.lit(0))
    halves = [(F.col(f"v{k}").bitwiseAND(F.lit(0xFFFFFFFF)), k) for k in range(32)]
    halves += [(F.shiftrightunsigned(f"v{k}", 32), k + 32) for k in range(32)]
    fp = sum((bit(votes, at) for votes, at in halves[1:]), bit(*halves[0]))
    return votes.select(*keys, F.coalesce(fp, F.lit(0)).alias("fp"))


def likeness(a: Column, b: Column) -> Column:
    """Cosine similarity of two texts' term vectors, as their fingerprints estimate it: 1 if equal, 0 if unrelated."""
    return F.greatest(F.cos(F.bit_count(a.bitwiseXOR(b)) * F.pi() / 64), F.lit(0.0))


def block_masks(radius: int) -> list[int]:
    """Masks over two of radius + 2 blocks; fingerprints within the radius agree under at least one."""
    edges = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in (a | b for a, b in combinations(blocks, 2))]


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query_fp, fp) for every distinct fingerprint of `queries` and every one of `fingerprints` within `radius`.

    Both have a column `fp`. One table per pair of blocks holds the fingerprints under that pair's
    bits; equal entries are compared in full, and a pair counts only in the first table that has it.
    """
    masks = block_masks(radius)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for t, m in enumerate(masks)]
        return rows.select("fp").distinct().select(F.col("fp").alias(name), F.inline(F.array(*keys)))

    differing = F.col("query_fp").bitwiseXOR(F.col("other_fp"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, t) for t, m in enumerate(masks)])
    met = tables(queries, "query_fp").join(tables(fingerprints, "other_fp").withColumnsRenamed({"t": "t2", "key": "key2"}),
                                           (F.col("t") == F.col("t2")) & (F.col("key") == F.col("key2"))
                                           & (F.bit_count(differing) <= radius) & (first == F.col("t")))
    return met.select("query_fp", F.col("other_fp").alias("fp"))


def with_next(rows: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """`rows` with `next_<column>`: the value in the row with the next larger id; after the last, the first row's.

    Ids are cut into buckets of neighbouring values, each ordered by itself. Only the first row of every
    bucket crosses to the one before. Null ids come first; the order of repeated ids is by the columns.
    """
    rows = rows.withColumn("bucket", F.coalesce(F.floor(F.col(id_column) / BUCKET), F.lit(-(1 << 62))))
    heads = rows.groupBy("bucket").agg(F.min(id_column).alias("head_id"))
    order = Window.orderBy("bucket")
    heads = heads.select("head_id", F.coalesce(F.lag("bucket").over(order), F.max("bucket").over(Window.partitionBy())).alias("before"))
    values = F.struct(*columns)
    starts = (rows.join(small_side(heads), F.col(id_column).eqNullSafe(F.col("head_id"))).groupBy("before").agg(F.min(values).alias("following")))
    within = Window.partitionBy("bucket").orderBy(id_column, *columns)
    following = F.coalesce(F.lead(values).over(within), F.col("following"))
    joined = rows.join(starts, rows["bucket"] == starts["before"], "left").withColumn("following", following)
    return joined.withColumns({f"next_{c}": F.col("following")[c] for c in columns}).drop("bucket", "before", "following")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, whose last quarter is another document's start.

    near_edited and near_next tell how like the document is to its edited copy and to the next document.
    n_near counts, for each document whose id is divisible by 100, the documents within the search radius.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    length = F.length("text")
    cut = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next_text", F.lit(1), cut))
    both = with_next(docs, "doc_id", ["text"]).select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "text", edited.alias("edited"))
    texts = both.select("doc_id", "n_chars", "edited_sha256", F.inline(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    path = work_dir(spark, "document_fingerprints")
    simhash(texts, ["doc_id", "n_chars", "edited_sha256", "is_edited"]).write.parquet(path)
    prints = (spark.read.parquet(path).groupBy("doc_id", "n_chars", "edited_sha256")
              .agg(F.max(F.when(~F.col("is_edited"), F.col("fp"))).alias("fp"), F.max(F.when(F.col("is_edited"), F.col("fp"))).alias("edited_fp")))
    classes = prints.groupBy("fp").agg(F.count("*").alias("n"))
    near = (within_radius(prints.where("doc_id % 100 = 0"), classes).join(classes, "fp")
            .groupBy(F.col("query_fp").alias("fp")).agg(F.sum("n").alias("n_near")))
    digits = lambda fp: F.lower(F.lpad(F.hex(fp), 16, "0"))
    return (with_next(prints, "doc_id", ["fp"]).join(near, "fp", "left")
            .select("doc_id", "n_chars", "edited_sha256", digits("fp").alias("fingerprint"), digits("edited_fp").alias("edited_fingerprint"),
                    likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"), likeness(F.col("fp"), F.col("next_fp")).alias("near_next"),
                    F.when(F.col("doc_id") % 100 == 0, F.col("n_near")).alias("n_near")))
