"""How likely recalls are Class I, for those that await their classification."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns whose words tell about the class. None of them follows from the classification.
TEXTS = ("reason_for_recall", "product_description", "distribution_pattern", "voluntary_mandated", "hazard_tag")
FEATURES = 1 << 14
#: Recalls that a task of the training holds, on average at most.
TASK_RECALLS = 500_000


def with_model_input(recalls: DataFrame) -> DataFrame:
    """``recalls`` with their text and held_out: classified recalls of events whose number ends in 7, as one event's recalls share their text."""
    held_out = F.col("class_rank").isNotNull() & F.coalesce(F.col("event_id").endswith("7"), F.lit(False))
    return recalls.select("recall_number", "class_rank", F.col("is_class_i").cast("double").alias("is_class_i"),
                          held_out.alias("held_out"), F.concat_ws(" ", *TEXTS).alias("text"))


def _probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("class_i_probability", vector_to_array("probability")[1])


def train(recalls: DataFrame, path: str) -> PipelineModel:
    """Learn from the classified recalls that aren't held out; write the model and its held-out quality to the new folder ``path``.

    The quality is the share of pairs of a Class I recall and another one that get the right order, null without such pairs.
    """
    known = with_model_input(recalls).where("class_rank IS NOT NULL")
    learnt = known.where("NOT held_out")
    tasks = max(recalls.sparkSession.sparkContext.defaultParallelism, -(-learnt.count() // TASK_RECALLS))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}0-9]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(labelCol="is_class_i", regParam=0.01, maxIter=30),
    ]).fit(learnt.repartition(tasks, "recall_number", "text"))
    model.save(f"{path}/model")
    held_out = known.where("held_out")
    classes = held_out.select("is_class_i").distinct().count()
    quality = BinaryClassificationEvaluator(labelCol="is_class_i").evaluate(model.transform(held_out)) if classes == 2 else None
    held_out.agg(F.count(F.lit(1)).alias("held_out"), F.lit(quality).cast("double").alias("area_under_curve")).write.parquet(
        f"{path}/quality")
    return model


def class_i_prediction(recalls: DataFrame, model: PipelineModel) -> DataFrame:
    """The probability of Class I for recalls without a class and, to judge it, for those held out."""
    asked = with_model_input(recalls).where("recall_number IS NOT NULL AND (held_out OR class_rank IS NULL)")
    return _probability(model.transform(asked)).select(
        "recall_number", "held_out", F.when(F.col("held_out"), F.col("is_class_i").cast("int")).alias("actual_class_i"),
        "class_i_probability")
