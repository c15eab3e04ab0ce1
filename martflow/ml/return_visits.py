"""Which devices will come back: a calibrated chance of a visit in the coming week, from the daily visit mart."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.ml.models import save_and_load_chain
from martflow.session import configure, table_path, work_dir

WEEK = 7
# Training looks back from these many days before today, each at least a week, so that every outcome is known.
LOOK_BACK = (7, 8, 9, 10)
FEATURES = ["share_of_days", "recency", "intensity", "share_and_recency"]


def known_visits(mart: DataFrame) -> DataFrame:
    """``dvc_id, day, vst_cnt`` of the mart rows whose ``base_dt`` is a valid day."""
    day = F.when(F.col("base_dt").rlike(r"^[0-9]{8}\z"), F.to_date(F.try_to_timestamp("base_dt", F.lit("yyyyMMdd"))))
    return mart.where("dvc_id IS NOT NULL").select("dvc_id", day.alias("day"), "vst_cnt").where("day IS NOT NULL")


def device_history(visits: DataFrame, dates: Column) -> DataFrame:
    """One row per device and date of the array ``dates`` that it was seen before.

    ``n_days``, ``visits`` and ``days_since`` cover the rows before the date; ``returned`` says whether there is
    one from the date to six days later. Sums and day sets, which the calendar bounds, are combined before the shuffle.
    """
    past = F.col("day") < F.col("date")
    features = visits.withColumn("date", F.explode(dates)).where(F.col("day") < F.date_add("date", WEEK)).groupBy("dvc_id", "date").agg(
        F.size(F.collect_set(F.when(past, F.col("day")))).cast("long").alias("n_days"),
        F.coalesce(F.sum(F.when(past, F.col("vst_cnt"))), F.lit(0)).cast("long").alias("visits"),
        F.datediff("date", F.max(F.when(past, F.col("day")))).alias("days_since"),
        F.max((~past).cast("int")).cast("double").alias("returned"))
    return features.where("n_days > 0")


def _with_features(history: DataFrame, first_day: Column) -> DataFrame:
    """Features that mean the same however long the mart's history before a date is."""
    length = F.greatest(F.datediff("date", first_day), F.lit(1))
    return (history.withColumn("share_of_days", F.log((F.col("n_days") + 0.5) / (length + 1)))
            .withColumn("recency", F.log(F.col("days_since").cast("double")))
            .withColumn("intensity", F.log(F.greatest(F.col("visits"), F.lit(1)) / F.col("n_days")))
            .withColumn("share_and_recency", F.col("share_of_days") * F.col("recency")))


def score_returns(mart: DataFrame, today: str, model_path: str) -> DataFrame:
    """``dvc_id, n_days, visits, days_since, probability`` of every device seen before ``today`` (``yyyyMMdd``).

    The model learns from dates at least a week back: what was known then, and who came back in the week after.
    Rows of today or later are dropped first, so nothing depends on them. The trained model replaces what lies at
    ``model_path``, and the scores are those of the copy read back. Repeated rows count.
    """
    date = F.to_date(F.lit(today), "yyyyMMdd")
    visits = known_visits(mart).where(F.col("day") < date)
    first_day = F.lit(visits.agg(F.min("day")).first()[0]).cast("date")
    examples = _with_features(device_history(visits, F.array(*(F.date_sub(date, n) for n in LOOK_BACK))), first_day).select(*FEATURES, "returned")
    # One example of either outcome, so that a young mart still gives a model.
    both = mart.sparkSession.createDataFrame([(0.0,) * len(FEATURES) + (y,) for y in (0.0, 1.0)], examples.schema)
    regression = LogisticRegression(featuresCol="features", labelCol="returned", regParam=1e-4, maxIter=50)
    chain = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression])
    model = save_and_load_chain(chain.fit(examples.union(both)), model_path)
    scored = model.transform(_with_features(device_history(visits, F.array(date)), first_day))
    return scored.select("dvc_id", "n_days", "visits", "days_since", vector_to_array("probability")[1].alias("probability"))


def return_visit_model(spark: SparkSession, tables_dir: str, today: str = "20250623") -> DataFrame:
    """Every known device's chance to return within a week of 23 June."""
    configure(spark)
    mart = spark.read.parquet(table_path(tables_dir, "app_visit_daily"))
    return score_returns(mart, today, work_dir(spark, "return_visits") + "/model")
