"""URL filtering with a cascade of Bloom filters: exact list membership without joins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import table_path, work_dir

# (verdict, host and path prefix). A rule holds for its host and all subdomains; the longest one wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Hosts with one of these words in their name are listed as unwanted.
UNWANTED_HOST_WORDS = ("casino", "malware", "phish", "pills", "porn", "spam", "warez")
HASHES = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty for a null url or one without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bit(key: Column, level: int, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level * HASHES + k)), F.lit(bits))


def _bloom_filter(keys: DataFrame, level: int, bits: int, path: str) -> Column:
    """A Bloom filter of column `key` as an array of longs, written once and read as a scalar subquery."""
    spark = keys.sparkSession
    at = F.array(*[_bit(F.col("key"), level, k, bits) for k in range(HASHES)])
    filled = (keys.select(F.explode(at).alias("at"))
              .groupBy(F.expr("at div 64").alias("id")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("word")))
    every = spark.range(bits // 64).join(filled, "id", "left")
    rows = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word"))))
    every.agg(rows.alias("words")).selectExpr("words.word AS words").write.parquet(path)
    return spark.read.parquet(path).scalar()


def _might_hold(words: Column, key: Column, level: int, bits: int) -> Column:
    held = F.lit(True)
    for k in range(HASHES):
        at = _bit(key, level, k, bits)
        word = F.get(words, F.floor(at / 64).cast("int"))
        held = held & (F.call_function("shiftright", word, (at % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
    return held


class FilterCascade:
    """Exact membership in a list, for every key of a known universe, from a few Bloom filters.

    Level 0 holds the listed keys. Level 1 holds the keys of the universe that level 0 passes though
    they are not listed, level 2 the listed ones that level 1 passes as well, and so on until a level
    passes nothing wrongly. A key is listed if the first level that rejects it has an odd number. The
    filters grow with the list and only with the logarithm of the universe.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """`universe` and `listed` have one column `key`; listed keys outside the universe are not needed."""
        spark = universe.sparkSession
        root = work_dir(spark, "filter_cascade")
        marked = universe.where("key IS NOT NULL").distinct().join(
            listed.where("key IS NOT NULL").distinct().withColumn("listed", F.lit(True)), "key", "left")
        marked.select("key", F.coalesce("listed", F.lit(False)).alias("listed")).write.parquet(f"{root}/keys")
        keys = spark.read.parquet(f"{root}/keys")
        self.filters: list[Column] = []
        self.bits: list[int] = []
        inside, outside = keys.where("listed"), keys.where("NOT listed")
        while n := inside.count():
            level = len(self.bits)
            wrong = min(0.5, n / max(1, outside.count())) if level == 0 else 0.5
            bits = 64 * math.ceil(-HASHES * n / math.log(1 - wrong ** (1 / HASHES)) / 64)
            self.filters.append(_bloom_filter(inside, level, bits, f"{root}/level{level}"))
            self.bits.append(bits)
            passed = outside.where(_might_hold(self.filters[level], F.col("key"), level, bits))
            passed.write.parquet(f"{root}/passed{level}")
            inside, outside = spark.read.parquet(f"{root}/passed{level}"), inside

    def with_filters(self, rows: DataFrame) -> DataFrame:
        """`rows` with the filters as columns, which `holds` reads."""
        return rows.withColumns({f"filter{level}": words for level, words in enumerate(self.filters)})

    def holds(self, key: Column) -> Column:
        """True for listed keys of the universe, false for its other keys and for null."""
        result = F.lit(len(self.bits) % 2 == 1)
        for level in reversed(range(len(self.bits))):
            passes = _might_hold(F.col(f"filter{level}"), key, level, self.bits[level])
            result = F.when(passes, result).otherwise(F.lit(level % 2 == 1))
        return F.when(key.isNull(), False).otherwise(result)


def _suffix(host: Column, labels: int) -> Column:
    """The last so many labels of a host; null if it has fewer."""
    return F.when(F.size(F.split(host, r"\.")) >= labels, F.substring_index(host, ".", -labels))


def _rule_keys(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> list[Column]:
    """Every host suffix and path prefix of a url as long as some rule's, joined as in a rule."""
    shapes = {(rule.partition("/")[0].count(".") + 1, len(rule) - len(rule.partition("/")[0])) for _, rule in rules}
    return [F.when(F.length(path) >= n, F.concat(_suffix(host, labels), F.substring(path, 1, n)))
            for labels, n in sorted(shapes)]


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of `pages`.

    The longest rule that fits decides. Where none fits, a url is blocked if its whole host is in
    `listed_hosts` (column `host`) and allowed otherwise. Rules and hosts are looked up in one
    cascade built over all keys that the urls can ask for. A url that is null or has no `://` has an
    empty host and path, fits no rule and is allowed. `listed_hosts` may be of any size.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    verdicts = sorted({verdict for verdict, _ in rules})
    entry = lambda n, rule, verdict, key: F.struct(n.alias("n"), rule.alias("rule"), F.lit(verdict).alias("verdict"), key.alias("key"))
    asked = [entry(F.length(key), key, verdict, F.concat(F.lit(f"{verdict} "), key))
             for key in _rule_keys(F.col("host"), F.col("path"), rules) for verdict in verdicts]
    asked.append(entry(F.lit(0), F.lit(None).cast("string"), "block", F.concat(F.lit("host "), F.col("host"))))
    urls = urls.withColumn("asked", F.array(*asked))
    listed = spark.createDataFrame([(f"{verdict} {rule}",) for verdict, rule in rules], "key string").union(
        listed_hosts.select(F.concat(F.lit("host "), F.translate("host", UPPER, LOWER))))
    cascade = FilterCascade(urls.select(F.explode("asked.key").alias("key")), listed)
    found = cascade.with_filters(urls).withColumn("best", F.array_max(F.filter("asked", lambda x: cascade.holds(x["key"]))))
    return found.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def unwanted_hosts(pages: DataFrame, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Distinct hosts of `pages` with one of the words in their name."""
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    return hosts.where(F.col("host").rlike("|".join(words)))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every url of the `pages` table, by rule or by the list of unwanted hosts."""
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, unwanted_hosts(pages))
