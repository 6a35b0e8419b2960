"""Learned models over the warehouse data: climate clusters, a departure-record
classifier and a per-port arrival forecast.

Features are assembled with DataFrame expressions and models are fitted
with Spark ML, so training scans partitions in parallel and nothing is
gathered to the Spark driver beyond model coefficients and metrics.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.plans.temperatures import SERIES
from portolan.session import work_folder

MONTHS = list(range(1, 13))


def climate_profiles(climatology: DataFrame) -> DataFrame:
    """One row per series with its twelve monthly mean temperatures, null for a month without readings."""
    wide = climatology.groupBy(*SERIES).pivot("month", MONTHS).agg(F.first("mean_temp"))
    return wide.select(*SERIES, *[F.col(str(m)).alias(f"m{m:02d}") for m in MONTHS])


def city_climate_clusters(climatology: DataFrame, k: int = 6, seed: int = 11, max_iter: int = 10_000) -> DataFrame:
    """Cluster series by their monthly profile with k-means, iterating until the centres settle.

    Fails if they haven't after ``max_iter`` rounds.  A series without readings in some calendar
    month belongs to no cluster: its cluster is null.  Fewer distinct profiles than ``k`` give
    fewer clusters.
    """
    profiles = climate_profiles(climatology).checkpoint(eager=True)
    features = [f"m{m:02d}" for m in MONTHS]
    is_complete = " and ".join(f"{m} is not null" for m in features)
    complete = VectorAssembler(inputCols=features, outputCol="features").transform(profiles.where(is_complete))
    partial = profiles.where(f"not ({is_complete})").withColumn("cluster", F.lit(None).cast("int"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features",
                   predictionCol="cluster").fit(complete)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"cluster centres still move after {max_iter} iterations")
    clustered = model.transform(complete).drop("features").unionByName(partial)
    annual = sum(F.col(c) for c in features) / len(features)
    return clustered.select(*SERIES, F.col("cluster").cast("int"), annual.alias("annual_mean"),
                            F.col("m01").alias("january_mean"), F.col("m07").alias("july_mean"))


def departure_features(latest: DataFrame) -> DataFrame:
    """Label (1 for a matched departure record, flag ``M``; 0 otherwise, a missing flag
    included) and raw features of each arrival record; a missing age is 0, as cleaning
    writes it."""
    return latest.select(
        "cicid", F.when(F.col("match_flag") == "M", 1.0).otherwise(0.0).alias("label"),
        F.col("residence_code").cast("string").alias("residence"), F.col("visa_type").cast("string").alias("visa"),
        F.col("arrival_mode").cast("string").alias("mode"), F.coalesce("port_code", F.lit("?")).alias("port"),
        F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age"), F.col("arrival_month").cast("string").alias("month"))


def departure_record_model(latest: DataFrame, test_share: float = 0.2, seed: int = 5) -> DataFrame:
    """Fit a logistic regression predicting a matched departure; report held-out quality.

    Records are split by a hash of their id, so the split is repeatable and
    independent of partitioning.  Returns one row per metric: held-out rows,
    accuracy, the accuracy of always predicting the more common class, the
    positive rate and the area under the ROC curve.

    Fitting reads the records many times, so their features are stored once.
    """
    spark = latest.sparkSession
    folder = work_folder(spark, "departure-model")
    unit = F.xxhash64(F.lit(seed), F.col("cicid")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63))
    features = departure_features(latest).withColumn("_u", unit).drop("cicid")
    features.write.parquet(f"{folder}/features")
    data = spark.read.schema(features.schema).parquet(f"{folder}/features")
    train, test = data.where(F.col("_u") >= test_share), data.where(F.col("_u") < test_share)
    cats = ["residence", "visa", "mode", "port", "month"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["age"], outputCol="raw_features"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    Pipeline(stages=stages).fit(train).write().save(f"{folder}/model")
    # A fitted model carries its training summary, and with it the session, into every task; a stored one doesn't.
    scored = PipelineModel.load(f"{folder}/model").transform(test).select("label", "rawPrediction", "prediction")
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_rate"))
    # The accuracy of always predicting the more common class, to show the model's lift.
    majority = F.greatest(F.col("positive_rate"), F.lit(1.0) - F.col("positive_rate"))
    stacked = summary.select(F.explode(F.array(
        F.struct(F.lit("test_rows").alias("metric"), F.col("test_rows").cast("double").alias("value")),
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("majority_accuracy").alias("metric"), majority.alias("value")),
        F.struct(F.lit("positive_rate").alias("metric"), F.col("positive_rate").alias("value")),
        F.struct(F.lit("auc").alias("metric"), F.lit(float(auc)).alias("value")),
    )).alias("m")).select("m.*")
    return stacked


def arrival_volume_forecast(latest: DataFrame) -> DataFrame:
    """Next month's arrivals per port from a least-squares trend over its monthly history.

    Each port's line is fitted from five running sums (one aggregate), so the
    fit costs one pass and one row of state per port.
    """
    monthly = (latest.where(F.col("arrival_month").between(1, 12) & (F.col("arrival_year") > 0))
               .groupBy("port_code", (F.col("arrival_year") * 12 + F.col("arrival_month") - 1).alias("t"))
               .agg(F.count(F.lit(1)).cast("double").alias("y")))
    sums = monthly.groupBy("port_code").agg(
        F.count(F.lit(1)).alias("months"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"), F.max(F.struct("t", "y")).alias("_last"))
    n = F.col("months").cast("double")
    denom = n * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (n * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("st")) / n
    next_t = F.col("last_t") + 1
    forecast = F.greatest(F.lit(0.0), intercept + slope * next_t)
    return sums.select(
        "port_code", (F.floor(next_t / 12)).cast("int").alias("forecast_year"),
        (next_t % 12 + 1).cast("int").alias("forecast_month"), forecast.alias("forecast_arrivals"),
        F.col("_last.y").cast("bigint").alias("last_month_arrivals"), F.col("months").cast("int").alias("history_months"),
        slope.alias("trend_per_month"))
