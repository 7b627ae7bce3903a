"""Predict the probability that a session includes a payment, using only pre-purchase features."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    when,
)

from shoptrail.functions.times import epoch_seconds_to_date
from shoptrail.jobs import job
from shoptrail.plans.sessions.rollup import aggregate_sessions, with_profiles
from shoptrail.sources.actions import (
    LIST_COLUMNS,
    SESSION_KEY,
    behaviour_conditions,
    read_actions,
)
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize

# Log-transform counts so that extremely long sessions don't dominate the fit.
_FEATURE_EXPRESSIONS = (
    "ln(1 + views)",
    "ln(1 + searches)",
    "ln(1 + clicks)",
    "ln(1 + coalesce(browsing_seconds, 0))",
    "double(views = 0)",
    "if(age BETWEEN 1 AND 100, age / 100, 0D)",
    "double(sex <=> 'female')",
    "double(sex <=> 'male')",
)


def session_examples(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each session's ``start_date``, ``paid`` label and ``predictors``, which exclude orders and payments."""
    is_browsing = coalesce(*LIST_COLUMNS).isNull()
    behaviours = behaviour_conditions()
    browsing_second = when(is_browsing, col("second"))
    sessions = aggregate_sessions(
        actions,
        bool_or(behaviours["pay"]).alias("paid"),
        count_if(is_browsing).alias("views"),
        count_if(is_browsing & behaviours["search"]).alias("searches"),
        count_if(is_browsing & behaviours["click"]).alias("clicks"),
        (F.max(browsing_second) - F.min(browsing_second)).alias("browsing_seconds"),
    )
    return with_profiles(sessions, users, "left").select(
        *SESSION_KEY,
        epoch_seconds_to_date(col("first_second")).alias("start_date"),
        "paid",
        array(*map(expr, _FEATURE_EXPRESSIONS)).alias("predictors"),
    )


def predict_payments(training_set: DataFrame, scoring_set: DataFrame) -> DataFrame:
    """Add ``pay_probability`` to the scoring set, using the base rate if the training set lacks either class."""
    label = col("paid").cast("double")
    (base_rate,) = training_set.agg(avg(label)).first()
    if base_rate in (None, 0.0, 1.0):
        return scoring_set.withColumn("pay_probability", lit(base_rate or 0.0))
    features = array_to_vector(col("predictors")).alias("features")
    # Fit logistic regression with Newton's method (IRLS), which needs only a few passes with so few features.
    regression = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    model = regression.fit(training_set.select(features, label.alias("label")))
    predictions = model.transform(scoring_set.select("*", features))
    return predictions.drop("features").withColumnRenamed(
        "prediction", "pay_probability"
    )


@job
def session_pay_prediction(
    spark: SparkSession, data_dir: str, *, split_date: date = date(2019, 11, 24)
) -> DataFrame:
    """Train a payment model on sessions that start before ``split_date`` and score the remaining sessions."""
    examples = session_examples(
        read_actions(spark, data_dir), read_table(spark, data_dir, "user_info")
    )
    examples = materialize(examples, "session-examples")
    is_training = col("start_date") < split_date
    return predict_payments(
        examples.filter(is_training), examples.filter(~is_training)
    ).select(*SESSION_KEY, "paid", "pay_probability")
