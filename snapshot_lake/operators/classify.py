"""Brewery type from name, place and contact attributes, with Spark ML.

Name words are hashed into a sparse vector, places are one-hot encoded and a
multinomial logistic regression is fit on the rows that have a type; it then
fills in the rows whose type is missing.  Fitting runs as distributed
aggregations over the training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_TEXT = "name_text"


def _prepared(silver: DataFrame) -> DataFrame:
    return silver.select(
        "*",
        F.lower(F.coalesce(F.col("name"), F.lit(""))).alias(FEATURE_TEXT),
        F.coalesce(F.nullif(F.col("country"), F.lit("")), F.lit("(none)")).alias("country_f"),
        F.coalesce(F.nullif(F.col("state"), F.lit("")), F.lit("(none)")).alias("state_f"),
        (F.col("website_url").isNotNull()).cast("double").alias("has_site"),
        (F.col("phone").isNotNull()).cast("double").alias("has_phone"),
        (F.col("latitude").isNotNull()).cast("double").alias("has_location"),
    )


def fit_type_model(
    training: DataFrame, num_features: int = 1 << 12, max_iter: int = 20, reg: float = 1.0
) -> PipelineModel:
    """Fit the type model on rows with a non-null brewery_type."""
    labelled = _prepared(training.where(F.col("brewery_type").isNotNull() & (F.col("brewery_type") != "")))
    label = StringIndexer(inputCol="brewery_type", outputCol="label", handleInvalid="skip")
    stages = [
        label,
        RegexTokenizer(inputCol=FEATURE_TEXT, outputCol="words", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="word_vec", numFeatures=num_features),
        StringIndexer(inputCols=["country_f", "state_f"], outputCols=["country_i", "state_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["country_i", "state_i"], outputCols=["country_v", "state_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["word_vec", "country_v", "state_v", "has_site", "has_phone", "has_location"], outputCol="features"
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, family="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(labelled)
    labels = fitted.stages[0].labels
    return PipelineModel(stages=[*fitted.stages[1:], IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)])


def predict_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted type and its probability for each row."""
    scored = model.transform(_prepared(rows))
    return scored.select(
        *rows.columns,
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def fill_missing_types(silver: DataFrame) -> DataFrame:
    """Rows of Silver without a type, with the type the model predicts."""
    model = fit_type_model(silver)
    missing = silver.where(F.col("brewery_type").isNull())
    return predict_types(model, missing).select(
        "ingestion_date", "id", "name", "country", "state", "predicted_type", "probability"
    )
