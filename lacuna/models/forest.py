"""The random forest classifier and evaluation metrics table shared by the gap models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.schemas import Table

MODEL_QUALITY = Table(
    "model_quality",
    "model string, metric string, held_out double, baseline double",
    ("model",),
)

_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 6,
    "maxBins": 64,
    "minInstancesPerNode": 10,
    "featureSubsetStrategy": "0.7",
    "seed": 0,
}


def with_class_probabilities(
    df: DataFrame, feature_columns: Sequence[str], class_count: int
) -> DataFrame:
    """Fit a random forest on the rows with a ``label`` and add ``chances``, an array of class probabilities.

    Labels are zero-based. Rows with a null label are scored but excluded from training.
    """
    if df.filter("label IS NOT NULL").isEmpty():
        return df.withColumn(
            "chances", F.array_repeat(F.lit(1 / class_count), class_count)
        )
    scored = _fit_transform(df, feature_columns, class_count)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability")).alias("chances")
    )


def with_leaf_indices(
    df: DataFrame, feature_columns: Sequence[str], class_count: int
) -> DataFrame:
    """Fit a random forest on the rows with a ``label`` and add ``leaves``, an array of one leaf index per tree."""
    if df.filter("label IS NOT NULL").isEmpty():
        return df.withColumn("leaves", F.lit([0]))
    scored = _fit_transform(df, feature_columns, class_count)
    return scored.select(
        *df.columns, vector_to_array(F.col("leaves")).cast("array<int>").alias("leaves")
    )


def _fit_transform(
    df: DataFrame, feature_columns: Sequence[str], class_count: int
) -> DataFrame:
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": class_count}}
    assembled = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(df)
    label = F.col("label").cast("double").alias("label", metadata=label_metadata)
    training = assembled.filter("label IS NOT NULL").select("features", label)
    return (
        RandomForestClassifier(leafCol="leaves", **_FOREST_PARAMS)
        .fit(training)
        .transform(assembled)
    )
