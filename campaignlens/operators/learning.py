"""Distributed models from Spark MLlib: clustering and classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.sources.tables import fresh_path, materialize_table


def kmeans_segments(df: DataFrame, features: Sequence[str], k: int, seed: int = 7,
                    name: str = "segment") -> DataFrame:
    """Cluster rows on standardised ``features`` with k-means (k-means|| start).

    Cluster numbers are made stable by ranking clusters on the mean of the
    first feature, so segment 0 has the smallest mean of it.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    km = KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, km]).fit(df)
    scored = model.transform(df).drop("_raw", "_x")
    order = scored.groupBy("_cluster").agg(F.avg(features[0]).alias("_m"))
    # ``order`` has one row per cluster (k rows), so the global window and the
    # broadcast below are bounded by k.
    ranks = order.select("_cluster", F.row_number().over(Window.orderBy("_m", "_cluster")).alias("_rank"))
    return scored.join(F.broadcast(ranks), "_cluster").withColumn(name, (F.col("_rank") - 1).cast("int")) \
        .drop("_cluster", "_rank")


def logistic_scores(train: DataFrame, score: DataFrame, features: Sequence[str], label: str,
                    name: str = "propensity", reg: float = 0.01) -> DataFrame:
    """Fit a standardised logistic regression on ``train`` and add the positive-class
    probability of each ``score`` row as column ``name``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_x", labelCol=label, probabilityCol="_p", regParam=reg,
                            predictionCol="_pred", rawPredictionCol="_rawp")
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    out = model.transform(score).withColumn(name, vector_to_array("_p")[1]) \
        .drop("_raw", "_x", "_p", "_pred", "_rawp")
    return out


def auc(scored: DataFrame, score_col: str, label: str) -> float:
    """Area under the ROC curve of ``score_col`` against a 0/1 ``label``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.withColumn(label, F.col(label).cast("double")))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` with a whole number from 0 up, without gaps, as the int column ``name``.

    Rows are numbered within their partition and moved up by the sizes of the
    partitions before it, so nothing is sorted or gathered.
    """
    at = F.monotonically_increasing_id()
    stored = materialize_table(rows.select("*", F.shiftright(at, 33).alias("_part"), at.alias("_at")),
                               fresh_path(rows.sparkSession, "numbered"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_at") - F.shiftleft(F.col("_part"), 33)
    return stored.join(F.broadcast(starts), "_part").select(*rows.columns, number.cast("int").alias(name))
