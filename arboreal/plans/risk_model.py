"""The estimated probability of high fall risk for every tree, assessed or not.

A logistic regression learns from the assessed trees.  Measures are taken in
broad classes and missing values are classes of their own, so trees can be
counted per combination of classes first: the model is fitted on these counts,
whose number is bounded however many trees there are.  As every class has its
own weight, the mean estimate of each class agrees with its observed share.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arboreal.plans.reports import HIGH_RISK

#: Width of the classes into which measures fall: metres, centimetres, years.
CLASS_WIDTHS = {"altura": 10, "perimetro": 100, "edad_arbol": 50}
LABELS = ("cod_especie", "n_distrito", "estado_sanitario", "necesidad_poda")

_MISSING = "missing"


def _classes() -> dict[str, Column]:
    """The class of each attribute, as text that is never null."""
    classes = {c: F.col(c) for c in LABELS} | {c: F.floor(F.col(c) / width) for c, width in CLASS_WIDTHS.items()}
    return {f"{c}_class": F.coalesce(value.cast("string"), F.lit(_MISSING)) for c, value in classes.items()}


def estimate_fall_risk(fact: DataFrame) -> DataFrame:
    """(cod_num, riesgo_caida, prob_alto): the risk as recorded and the estimated probability that it is high.

    Trees with the same attributes get the same estimate, whatever their
    recorded risk.  Where no tree was assessed, it is null.
    """
    classes = _classes()
    trees = fact.withColumns(classes)
    high = F.when(F.col("riesgo_caida") == HIGH_RISK, 1.0).otherwise(0.0)
    counts = trees.where("riesgo_caida is not null").groupBy(*classes, high.alias("high")).agg(F.count("*").cast("double").alias("trees"))
    counts = counts.persist()
    if counts.isEmpty():
        return fact.select("cod_num", "riesgo_caida", F.lit(None).cast("double").alias("prob_alto"))
    numbers, flags = [f"{c}_number" for c in classes], [f"{c}_flag" for c in classes]
    steps = [
        # A class that no assessed tree has counts as one more class.
        StringIndexer(inputCols=list(classes), outputCols=numbers, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="attributes"),
        LogisticRegression(featuresCol="attributes", labelCol="high", weightCol="trees", probabilityCol="odds", regParam=1e-6, maxIter=100, tol=1e-8),
    ]
    model = Pipeline(stages=steps).fit(counts)
    counts.unpersist()
    return model.transform(trees).select("cod_num", "riesgo_caida", vector_to_array("odds")[1].alias("prob_alto"))
