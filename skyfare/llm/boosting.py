"""Gradient-boosted trees over named feature columns, trained and applied by Spark ML."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_trees(rows: DataFrame, features: list[str], label: str, trees: int = 12, depth: int = 4):
    """A model of ``label`` (0.0 or 1.0); where only one label occurs, its share instead (0.5 without rows)."""
    share, n = rows.agg(F.avg(label), F.count(label)).first()
    if n == 0 or share in (0.0, 1.0):
        return 0.5 if n == 0 else share
    vectors = VectorAssembler(inputCols=features, outputCol="_vector", handleInvalid="keep").transform(rows)
    return GBTClassifier(featuresCol="_vector", labelCol=label, maxIter=trees, maxDepth=depth, stepSize=0.3,
                         seed=7).fit(vectors.select("_vector", label))


def tree_probability(rows: DataFrame, model, features: list[str], name: str) -> DataFrame:
    """``rows`` with the probability of label 1 in column ``name``."""
    if isinstance(model, float):
        return rows.withColumn(name, F.lit(model))
    vectors = VectorAssembler(inputCols=features, outputCol="_vector", handleInvalid="keep").transform(rows)
    return (model.transform(vectors).withColumn(name, vector_to_array("probability")[1])
            .select(*rows.columns, name))
