"""Features, logistic regression, model persistence and LIBSVM vectors with MLlib.

The body-measurement workflow assembles ``height, weight, age`` into a dense
vector and fits binary logistic regression of ``gender`` with at most 10
iterations, L2 penalty 0.01, standardisation, an intercept and threshold
0.5. Training is distributed by MLlib (each iteration aggregates gradients
across tasks); scoring is a plain projection. Ten iterations need not
converge, so results are checked by laws (accuracy, the sigmoid identity,
identical scores after a reload), never by fixed coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Tokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.text import java_split
from martflow.session import configure, table_path, work_dir

FEATURES = ["height", "weight", "age"]
LABEL = "gender"
MAX_ITER, REG_PARAM, THRESHOLD = 10, 0.01, 0.5


def complete_rows(df: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Rows with no NULL among ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def assembler(cols: list[str] = FEATURES, out: str = "features") -> VectorAssembler:
    """Assembler of ``cols``, in order, into one dense feature vector."""
    return VectorAssembler(inputCols=cols, outputCol=out)


def assemble(df: DataFrame, cols: list[str] = FEATURES, out: str = "features") -> DataFrame:
    """Append a dense feature vector of ``cols`` (rows with a NULL feature are left out)."""
    return assembler(cols, out).transform(complete_rows(df, cols))


def labeled_points(df: DataFrame, label: str = LABEL, cols: list[str] = FEATURES) -> DataFrame:
    """Training set: rows with a label and all features, as ``id, label, features``."""
    rows = complete_rows(df.where(F.col(label).isNotNull()), cols)
    return assemble(rows, cols).select("id", F.col(label).cast("double").alias("label"), "features")


def logistic_regression() -> LogisticRegression:
    """Binary logistic regression: 10 iterations, L2 0.01, standardised, intercept, threshold 0.5."""
    return LogisticRegression(maxIter=MAX_ITER, regParam=REG_PARAM, standardization=True,
                              fitIntercept=True, threshold=THRESHOLD, featuresCol="features",
                              labelCol="label")


def fit_logreg(train: DataFrame) -> LogisticRegressionModel:
    """Fit on ``label, features`` rows."""
    return logistic_regression().fit(train)


def coefficient_rows(spark: SparkSession, model: LogisticRegressionModel,
                     names: list[str] = FEATURES) -> DataFrame:
    """``term, value``: one row per feature coefficient and one for the intercept."""
    rows = list(zip(names, [float(w) for w in model.coefficients])) + [
        ("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term string, value double")


def scores(scored: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the probability of class 1 and the prediction."""
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))


def unlabeled(df: DataFrame, label: str = LABEL, cols: list[str] = FEATURES) -> DataFrame:
    """Rows to score: NULL label, no NULL feature."""
    return complete_rows(df.where(F.col(label).isNull()), cols)


def chain() -> Pipeline:
    """Feature assembly and logistic regression fitted as one unit."""
    return Pipeline(stages=[assembler(), logistic_regression()])


def save_and_load_model(model: LogisticRegressionModel, path: str) -> LogisticRegressionModel:
    """Save a fitted regression model, replacing the path, and load it back."""
    model.write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def save_and_load_chain(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted assembler-plus-regression unit, replacing the path, and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at each single whitespace character (MLlib ``Tokenizer``).

    NULL text is left out first, because the tokenizer raises on it.
    """
    return Tokenizer(inputCol=col, outputCol=out).transform(df.where(F.col(col).isNotNull()))


def token_counts(df: DataFrame, col: str) -> DataFrame:
    """Per non-empty token: occurrences and number of rows containing it.

    Each row's tokens are sorted and paired with the token before them; a
    token starts a new run in its row when that neighbour differs, which
    counts rows without a second pass or a per-row id. Every step is linear
    after the per-row sort, and the only shuffle is the final per-token
    aggregate, combined map-side.
    """
    tokens = java_split(F.lower(F.col(col)), r"[ \t\n\x0B\f\r]")
    rows = df.where(F.col(col).isNotNull()).select(
        F.array_sort(F.filter(tokens, lambda t: t != "")).alias("s"))
    s = F.col("s")
    before = F.when(F.size(s) > 0, F.concat(F.array(F.lit(None).cast("string")),
                                            F.slice(s, 1, F.size(s) - 1)))
    pairs = rows.select(F.inline(F.arrays_zip(s.alias("token"), before.alias("before"))))
    first = F.col("before").isNull() | (F.col("before") != F.col("token"))
    return pairs.groupBy("token").agg(F.count(F.lit(1)).alias("n"),
                                      F.count(F.when(first, 1)).alias("n_records"))


def sparse_parts(df: DataFrame, col: str = "features", size: int | None = None) -> DataFrame:
    """``indices`` and ``values`` of the non-zero entries of a vector column, plus ``dense``."""
    dense = vector_to_array(col)
    n = F.size(dense) if size is None else F.lit(size)
    idx = F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.get(dense, i) != 0.0)
    return (df.withColumn("dense", dense)
            .withColumn("indices", idx)
            .withColumn("values", F.transform("indices", lambda i: F.get(F.col("dense"), i))))


def dense_entries(size: int, indices: str = "indices", values: str = "values") -> Column:
    """Ascending ``indices`` and their ``values`` as an array of ``size`` doubles, 0.0 elsewhere."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    following = F.slice(F.concat(F.col(indices), F.array(F.lit(size))), F.lit(2), F.size(indices))
    runs = F.transform(F.arrays_zip(F.col(indices).alias("at"), F.col(values).alias("value"), following.alias("next")),
                       lambda e: F.concat(F.array(e["value"]), zeros(e["next"] - e["at"] - 1)))
    return F.concat(zeros(F.coalesce(F.get(indices, F.lit(0)), F.lit(size))), F.flatten(runs))


def dense_to_vector(df: DataFrame, col: str = "dense", out: str = "vector") -> DataFrame:
    """A dense array column back to an MLlib vector."""
    return df.withColumn(out, array_to_vector(col))


# ------------------------------------------------------------ table entry points

def _bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "body_measurements"))


def ml_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body measurements with all features present, with the feature vector as an array."""
    df = assemble(_bodies(spark, tables_dir))
    return df.select("id", vector_to_array("features").alias("features"), "gender")


def ml_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled body measurements as ``id, label, features``."""
    df = labeled_points(_bodies(spark, tables_dir))
    return df.select("id", "label", vector_to_array("features").alias("features"))


def _fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, LogisticRegressionModel]:
    bodies = _bodies(spark, tables_dir)
    return bodies, fit_logreg(labeled_points(bodies))


def ml_logreg_fit(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit, keep the model at ``model_path`` (a fresh shared folder by default), return its terms."""
    _, model = _fitted(spark, tables_dir)
    model.write().overwrite().save(model_path or work_dir(spark, "models") + "/logreg")
    return coefficient_rows(spark, model)


def ml_logreg_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled body measurements scored by a model fitted on the labelled ones."""
    bodies, model = _fitted(spark, tables_dir)
    return scores(model.transform(assemble(unlabeled(bodies))), ["id"])


def ml_model_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``ml_logreg_score``, scoring with the model after a save and load."""
    bodies, model = _fitted(spark, tables_dir)
    loaded = save_and_load_model(model, work_dir(spark, "models") + "/logreg")
    return scores(loaded.transform(assemble(unlabeled(bodies))), ["id"])


def _fitted_chain(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, PipelineModel]:
    bodies = _bodies(spark, tables_dir)
    train = complete_rows(bodies.where(F.col(LABEL).isNotNull())).withColumn(
        "label", F.col(LABEL).cast("double"))
    return bodies, chain().fit(train)


def ml_chain_fit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit assembly and regression as one unit, then score raw unlabelled rows."""
    bodies, model = _fitted_chain(spark, tables_dir)
    return scores(model.transform(unlabeled(bodies)), ["id"])


def ml_chain_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``ml_chain_fit_score``, scoring with the unit after a save and load."""
    bodies, model = _fitted_chain(spark, tables_dir)
    loaded = save_and_load_chain(model, work_dir(spark, "models") + "/chain")
    return scores(loaded.transform(unlabeled(bodies)), ["id"])


def ml_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-NULL log message with its lower-cased whitespace tokens."""
    configure(spark)
    logs = spark.read.parquet(table_path(tables_dir, "log_records"))
    return tokenize(logs, "message").select("message", "tokens")


def ml_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and containing records of every token in the log messages."""
    configure(spark)
    return token_counts(spark.read.parquet(table_path(tables_dir, "log_records")), "message")


_TOKENS_SQL = r"""CASE WHEN message = '' THEN ['']
  WHEN regexp_replace(lower(message), '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
  ELSE regexp_split_to_array(regexp_replace(lower(message), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]')
  END"""

ML_TOKENIZE_SQL = f"""
SELECT message, {_TOKENS_SQL} AS tokens FROM log_records WHERE message IS NOT NULL
"""

ML_TOKEN_COUNTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, {_TOKENS_SQL} AS tokens
           FROM log_records WHERE message IS NOT NULL),
t AS (SELECT rid, unnest(tokens) AS token FROM r)
SELECT token, count(*) AS n, count(DISTINCT rid) AS n_records FROM t WHERE token <> '' GROUP BY token
"""

ML_ASSEMBLE_SQL = """
SELECT id, [height, weight, CAST(age AS DOUBLE)] AS features, gender FROM body_measurements
WHERE height IS NOT NULL AND weight IS NOT NULL AND age IS NOT NULL
"""

ML_LABELED_POINTS_SQL = """
SELECT id, gender AS label, [height, weight, CAST(age AS DOUBLE)] AS features FROM body_measurements
WHERE gender IS NOT NULL AND height IS NOT NULL AND weight IS NOT NULL AND age IS NOT NULL
"""
