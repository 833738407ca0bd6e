"""Feature building and model fitting on Spark ML, for learning from ability rows.

Features: binary indicators of the parsed powers (``CountVectorizer``; its vocabulary is
a distributed count), the numeric stats with NULLs imputed by the column mean plus a
missing-value flag per stat, and optional extra numeric and categorical columns. Models
train with seeds fixed, so the same inputs give the same predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATS = ("intelligence", "strength", "speed", "durability", "power", "combat")


def feature_stages(
    powers_col: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    output: str = "features",
) -> list:
    """Pipeline stages producing one feature vector from powers, numbers and categories."""
    stages: list = [
        CountVectorizer(inputCol=powers_col, outputCol="__powers_vec", binary=True, vocabSize=2**31 - 1)
    ]
    imputed = [f"__imp_{c}" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=list(numeric), outputCols=imputed, strategy="mean"))
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"__idx_{c}", handleInvalid="keep"))
        encoded.append(f"__oh_{c}")
    if categorical:
        stages.append(
            OneHotEncoder(inputCols=[f"__idx_{c}" for c in categorical], outputCols=encoded, handleInvalid="keep")
        )
    flags = [f"__missing_{c}" for c in numeric]
    stages.append(VectorAssembler(inputCols=["__powers_vec", *imputed, *flags, *encoded], outputCol=output))
    return stages


def with_missing_flags(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Casts the numeric columns to double and adds a 0/1 flag for each NULL."""
    out = df
    for c in numeric:
        out = out.withColumn(c, F.col(c).cast("double")).withColumn(
            f"__missing_{c}", F.col(c).isNull().cast("double")
        )
    return out


def fit(train: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=stages).fit(train)
