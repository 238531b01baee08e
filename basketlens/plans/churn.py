"""Chance that a customer stops buying, learned from what customers did in earlier years."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import days_between
from basketlens.plans.customers import CUSTOMER

FEATURES = ["recency", "tenure", "buying_days", "last_year", "last_quarter", "yearly_rate", "overdue"]


def buying_habits(lines: DataFrame, day: dt.date) -> DataFrame:
    """Per customer that bought before ``day``: how long ago, how long, how often and how
    regularly, from the days it ordered on. Counts and spans are on a log scale."""
    days = lines.where(F.col("order_date") < F.lit(day)).select(CUSTOMER, "order_date").distinct()
    ago = days_between("order_date", F.lit(day))
    habits = days.groupBy(CUSTOMER).agg(
        F.min(ago).alias("recency"),
        F.max(ago).alias("tenure"),
        F.count(F.lit(1)).alias("buying_days"),
        F.count_if(ago <= 365).alias("last_year"),
        F.count_if(ago <= 91).alias("last_quarter"),
    )
    rate = F.col("buying_days") / F.col("tenure")
    measured = habits.withColumn("yearly_rate", rate * 365).withColumn("overdue", F.col("recency") * rate)
    return measured.select(CUSTOMER, *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def with_outcome(habits: DataFrame, later: DataFrame) -> DataFrame:
    """Add ``churned``: whether the customer has no line in ``later``."""
    back = later.select(CUSTOMER).distinct().withColumn("_back", F.lit(True))
    return habits.join(back, CUSTOMER, "left").withColumn("churned", F.col("_back").isNull()).drop("_back")


def train_churn_model(lines: DataFrame, cutoff: dt.date, years: int = 2) -> PipelineModel | float:
    """Fit a logistic regression to the customers at the same day of each of the ``years``
    before ``cutoff``, with what they did in the year that followed. No line from
    ``cutoff`` on is read.

    If the history is too short to have such customers, or all of them did the same, there is
    nothing to tell apart: then the result is one chance for everybody, the share of those
    that stopped with one more of either kind added."""
    examples = None
    for back in range(1, years + 1):
        day, end = (cutoff - dt.timedelta(days=365 * n) for n in (back, back - 1))
        later = lines.where((F.col("order_date") >= F.lit(day)) & (F.col("order_date") < F.lit(end)))
        part = with_outcome(buying_habits(lines, day), later)
        examples = part if examples is None else examples.unionByName(part)
    known, stopped = examples.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    if stopped in (0, known):
        return (stopped + 1) / (known + 2)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", regParam=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples.withColumn("label", F.col("churned").cast("double")))


def score_churn(lines: DataFrame, model: PipelineModel | float, cutoff: dt.date) -> DataFrame:
    """Per customer that bought before ``cutoff``: churn_probability, and whether it really
    has no order from ``cutoff`` on."""
    habits = buying_habits(lines, cutoff)
    if isinstance(model, float):
        scored = habits.select(CUSTOMER, F.lit(model).alias("churn_probability"))
    else:
        scored = model.transform(habits).select(CUSTOMER, vector_to_array("probability")[1].alias("churn_probability"))
    return with_outcome(scored, lines.where(F.col("order_date") >= F.lit(cutoff)))


def churn_quality(scores: DataFrame) -> DataFrame:
    """One row: the share of (churned, other) pairs ranked rightly, the mean squared error of
    the probabilities, and that of giving everyone the true share."""
    judged = scores.withColumn("label", F.col("churned").cast("double"))
    ranked = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", numBins=0).evaluate(judged)
    return judged.agg(
        F.lit(ranked).alias("ranked_rightly"),
        F.avg(F.pow(F.col("churn_probability") - F.col("label"), 2)).alias("squared_error"),
        F.var_pop("label").alias("squared_error_of_share"),
    )
