"""Learning New versus Used from listing text to fill unknown conditions.

A Spark ML pipeline (tokenizer, hashed term frequencies, IDF, logistic
regression) trains on fact rows whose condition is known and predicts the
rows marked N/A. Everything runs in the JVM and scales with the cluster;
the hashed feature space keeps the model a fixed size whatever the
vocabulary. A held-out share of the labelled rows measures accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


@dataclass
class ConditionModel:
    model: PipelineModel
    holdout_accuracy: float | None
    train_rows: int
    holdout_rows: int


def _with_text(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.col("category"), F.col("title"), F.coalesce(F.col("description_snippet"), F.lit("")))
    return df.withColumn("text", F.lower(text))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1),
    ])


def train_condition_model(fact: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> ConditionModel:
    """Fit on labelled listings (New or Used); report held-out accuracy.

    A listing has a row per day with nearly the same text. It teaches once, as on
    its latest labelled day, and is either learned from or held out."""
    labelled = _with_text(fact.where(F.col("condition").isin("New", "Used"))).groupBy("listing_url").agg(
        F.max_by(F.struct("text", (F.col("condition") == "Used").cast("double").alias("label")), "scrape_date").alias("l")
    ).select("listing_url", "l.*")
    held_out = F.pmod(F.xxhash64("listing_url", F.lit(seed)), F.lit(10_000)) < int(holdout_fraction * 10_000)
    train, holdout = labelled.where(~held_out), labelled.where(held_out)
    model = _pipeline().fit(train)
    n_holdout = holdout.count()
    accuracy = None
    if n_holdout:
        evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
        accuracy = float(evaluator.evaluate(model.transform(holdout)))
    return ConditionModel(model=model, holdout_accuracy=accuracy, train_rows=train.count(), holdout_rows=n_holdout)


def fill_conditions(fact: DataFrame, trained: ConditionModel) -> DataFrame:
    """Fact rows marked N/A with the predicted condition and its probability."""
    unknown = _with_text(fact.where(F.col("condition") == "N/A"))
    scored = trained.model.transform(unknown)
    p_used = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "listing_url",
        "scrape_date",
        "category",
        "title",
        F.col("condition").alias("stated_condition"),
        F.when(F.col("prediction") == 1.0, F.lit("Used")).otherwise(F.lit("New")).alias("predicted_condition"),
        F.greatest(p_used, F.lit(1.0) - p_used).alias("confidence"),
        F.lit(trained.holdout_accuracy).cast("double").alias("holdout_accuracy"),
    )
