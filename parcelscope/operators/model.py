"""A defect-probability model trained on earlier deliveries and scored on later ones.

Features are categorical: carrier, zone, their segment, delivery type, the stored
hour (null and out-of-range values are categories) and the day of week.  A Spark ML
pipeline indexes and one-hot encodes them and fits a logistic regression; the
fitted pipeline is saved so later deliveries can be scored by loading it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("carrier", "zone", "segment", "delivery_type", "hour_cat", "weekday")


def model_features(current: DataFrame) -> DataFrame:
    """Add the categorical feature columns (as strings, null as its own value)."""
    missing = F.lit("<null>")
    return current.withColumns({
        "carrier": F.coalesce("carrier", missing),
        "zone": F.coalesce("zone", missing),
        "delivery_type": F.coalesce("delivery_type", missing),
        "segment": F.concat_ws("|", F.coalesce("carrier", missing), F.coalesce("zone", missing)),
        "hour_cat": F.coalesce(F.col("hour").cast("string"), missing),
        "weekday": F.dayofweek("date").cast("string"),
        "label": F.col("is_defect").cast("double"),
    })


def defect_model_pipeline(reg_param: float = 0.001) -> Pipeline:
    """Index, one-hot encode and assemble the features, then a logistic regression."""
    stages = [
        StringIndexer(
            inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
            handleInvalid="keep", stringOrderType="alphabetAsc",
        )
    ]
    stages.append(OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
        handleInvalid="keep",
    ))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", weightCol="rows", regParam=reg_param, maxIter=100))
    return Pipeline(stages=stages)


def train_defect_model(current: DataFrame, cutoff: dt.date, model_path: str) -> str:
    """Fit the pipeline on rows dated before ``cutoff`` and save it to
    ``model_path``; returns the path.

    All features are categories, so the fit runs over one weighted row per combination
    of features and label: the same model, whatever the number of deliveries."""
    from pyspark import StorageLevel

    train = model_features(current.where(F.col("date").isNotNull() & (F.col("date") < F.lit(cutoff))))
    train = train.groupBy(*CATEGORICAL, "label").agg(F.count(F.lit(1)).cast("double").alias("rows"))
    # Fitting passes over the training rows several times; keep them for the fit.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        defect_model_pipeline().fit(train).write().overwrite().save(model_path)
    finally:
        train.unpersist()
    return model_path


def score_defect_model(current: DataFrame, model_path: str, since: dt.date | None = None) -> DataFrame:
    """Score deliveries dated on or after ``since`` with the saved model:
    delivery_id, is_defect and p_defect."""
    rows = current.where(F.col("date").isNotNull())
    if since is not None:
        rows = rows.where(F.col("date") >= F.lit(since))
    scored = PipelineModel.load(model_path).transform(model_features(rows))
    return scored.select("delivery_id", "is_defect", vector_to_array("probability")[1].alias("p_defect"))


def defect_risk_model(current: DataFrame, cutoff: dt.date, model_path: str) -> DataFrame:
    """Train on deliveries before ``cutoff``, save the model, and score the
    deliveries on or after it with the saved model."""
    train_defect_model(current, cutoff, model_path)
    return score_defect_model(current, model_path, since=cutoff)
