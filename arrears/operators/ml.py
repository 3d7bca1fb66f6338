"""Predicting which customers become delinquent within six months.

Features are computed at a cutoff date from the settlements known then; the
label is the customer's classification six months later.  Customers already
delinquent at the cutoff are left out, since their label is largely known.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.ingest import Stage
from arrears.operators.ranking import with_ranks
from arrears.operators.reconcile import Reconciled
from arrears.operators.settlement import as_of_col

FEATURES = ("n_transactions", "n_open", "n_late", "n_partial", "max_days_late", "tenure_days")


def delinquency_features(at_cutoff: Reconciled, half_year_later: Reconciled) -> DataFrame:
    """Per-customer features at the cutoff labelled with delinquency six months later."""
    later = half_year_later.customers.select("customer_id", F.col("inadimplente").alias("_label"))
    current = at_cutoff.customers.filter(~F.col("inadimplente")).select("customer_id")
    feats = at_cutoff.settled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_if(F.col("balance") > 0).alias("n_open"),
        F.count_if(F.col("settled_date") > F.col("due_date")).alias("n_late"),
        F.count_if(F.col("n_payments") > 1).alias("n_partial"),
        F.coalesce(F.max("max_days_late"), F.lit(0)).cast("int").alias("max_days_late"),
        F.datediff(as_of_col(at_cutoff.as_of), F.min("transaction_date")).cast("int").alias("tenure_days"),
    )
    rows = current.join(feats, "customer_id").join(later, "customer_id", "left")
    split = F.when(F.substring(F.sha2(F.col("customer_id"), 256), 1, 1).isin("0", "1", "2", "3"), F.lit("test")).otherwise(F.lit("train"))
    return rows.select(
        "customer_id", *[F.col(c).cast("bigint") if c.startswith("n_") else F.col(c) for c in FEATURES],
        F.coalesce(F.col("_label"), F.lit(False)).alias("label"), split.alias("split"),
    )


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def train_model(features: DataFrame) -> PipelineModel:
    """Logistic regression on standardised features, fitted on all given rows."""
    train = features.withColumn("label_num", F.col("label").cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label_num", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each customer's probability of becoming delinquent."""
    return model.transform(features).select("customer_id", vector_to_array("probability")[1].alias("probability"), "label")


def area_under_roc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of probability against label; None when only one label occurs."""
    if scored.select("label").distinct().count() < 2:
        return None
    data = scored.select(F.col("probability").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(data)


def save_model(model: PipelineModel, scored: DataFrame, folder: str) -> float | None:
    """Save a model with a report of its quality on scored customers; returns the area under the ROC curve."""
    area = area_under_roc(scored)
    model.save(f"{folder}/model")
    report = scored.agg(F.count("*").alias("n_customers"), F.count_if("label").alias("n_delinquent"), F.lit(area).cast("double").alias("auc"))
    report.write.json(f"{folder}/report")
    return area


def score_groups(scored: DataFrame, area: float | None, stage: Stage, groups: int = 10) -> DataFrame:
    """Scored customers in groups of equal size, from the highest probability to the lowest.

    Sizes differ by one at most, larger groups first.  Each row has the group's
    customers, how many of them became delinquent, and the area under the curve of all.
    """
    ranked = with_ranks(scored, [F.desc("probability"), F.asc("customer_id")], stage)
    size, larger = divmod(scored.count(), groups)
    rank, in_larger = F.col("rank"), larger * (size + 1)
    group = F.when(rank < in_larger, F.floor(rank / (size + 1))).otherwise(larger + F.floor((rank - in_larger) / max(size, 1)))
    return ranked.groupBy((group + 1).cast("int").alias("group_no")).agg(
        F.count("*").alias("n_customers"), F.count_if("label").alias("n_delinquent"), F.avg("probability").alias("mean_probability")
    ).withColumn("auc", F.lit(area).cast("double"))
