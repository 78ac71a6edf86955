"""Who comes back, and who will leave: weekly cohorts and churn scores from activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import is_valid_event_type, utc_date
from strata.session import shared_dir
from strata.sources.landed import read_landed

CHURN_AS_OF = dt.date(2025, 4, 16)
HISTORY_DAYS = 30
HORIZON_DAYS = 15
RECENT_DAYS = (3, 7, 14)
FEATURES = ["days_idle", "days_known", "active_days", "mean_gap", "log_events", *[f"active_{n}d" for n in RECENT_DAYS]]


def active_days(raw_events: DataFrame) -> DataFrame:
    """The days on which each user was active, with the number of events."""
    used = F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull() & is_valid_event_type("event_type")
    return (raw_events.where(used).groupBy("user_id", utc_date("event_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("events")))


def user_retention(raw_events: DataFrame) -> DataFrame:
    """For each week of first activity, the share of its users who were active in each later week.

    Weeks are UTC and start on Monday. Weeks in which nobody came back have a row as well.
    """
    week = F.trunc("day", "week")
    weeks = active_days(raw_events).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    number = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = visits.groupBy("cohort_week", number.alias("week_number")).agg(F.count(F.lit(1)).alias("active"))
    # From here on there is a row for each pair of weeks at most.
    shared_dir(raw_events.sparkSession)
    active = active.checkpoint(eager=True)
    last = F.lit(active.agg(F.max(F.date_add("cohort_week", F.col("week_number") * 7))).first()[0]).cast("date")
    cohorts = active.where("week_number = 0").select("cohort_week", F.col("active").alias("cohort_users"))
    weeks_since = F.sequence(F.lit(0), (F.datediff(last, "cohort_week") / 7).cast("int"))
    grid = cohorts.select("cohort_week", "cohort_users", F.explode(weeks_since).alias("week_number"))
    users = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_week", "week_number"], "left").select(
        "cohort_week", "week_number", "cohort_users", users.alias("active_users"), (users / F.col("cohort_users")).alias("retention"))


def activity_features(days: DataFrame, as_of: dt.date, history: int = HISTORY_DAYS) -> DataFrame:
    """How each user was active in the days before ``as_of``; users without activity there have no row."""
    ago = F.datediff(F.lit(as_of), F.col("day"))

    def within(n: int) -> Column:
        return F.count_if(ago <= n).cast("double").alias(f"active_{n}d")

    sums = days.where(ago.between(1, history)).groupBy("user_id").agg(
        F.min(ago).cast("double").alias("days_idle"), F.max(ago).cast("double").alias("days_known"),
        F.count(F.lit(1)).cast("double").alias("active_days"), F.log1p(F.sum("events")).alias("log_events"), *map(within, RECENT_DAYS))
    return sums.withColumn("mean_gap", (F.col("days_known") - F.col("days_idle")) / F.col("active_days"))


def with_outcome(users: DataFrame, days: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Mark users who aren't active in the ``horizon`` days from ``as_of`` on."""
    ahead = F.datediff(F.col("day"), F.lit(as_of))
    active = days.where(ahead.between(0, horizon - 1)).select("user_id").distinct().withColumn("active", F.lit(True))
    return users.join(active, "user_id", "left").withColumn("churned", F.col("active").isNull()).drop("active")


def churn_scores(raw_events: DataFrame, as_of: dt.date = CHURN_AS_OF) -> DataFrame:
    """The probability that each user active before ``as_of`` won't be active in the days after it.

    A logistic model learns from the same question asked one horizon earlier, whose answer was
    known by ``as_of``. ``churned`` is what happened; the model never sees it. Without any earlier
    activity to learn from, each score is 0.5.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    shared_dir(raw_events.sparkSession)
    days = active_days(raw_events).checkpoint(eager=True)
    known = days.where(F.col("day") < F.lit(as_of))
    earlier = as_of - dt.timedelta(days=HORIZON_DAYS)
    past = with_outcome(activity_features(known, earlier), known, earlier)
    past = past.withColumn("label", F.col("churned").cast("double")).checkpoint(eager=True)
    users = with_outcome(activity_features(known, as_of), days, as_of)
    if past.isEmpty():
        return users.select("user_id", F.lit(0.5).alias("churn_probability"), "churned")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past)
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(vectors)
    # A fitted model holds its session, which can't be sent to tasks once a query was observed; its weights can.
    margin = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray(), strict=True):
        margin = margin + F.col(name) * F.lit(float(weight))
    return users.select("user_id", (1 - 1 / (1 + F.exp(margin))).alias("churn_probability"), "churned")


def run_user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_retention(read_landed(spark, source_dir, "api_events"))


def run_user_churn_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_scores(read_landed(spark, source_dir, "api_events"))
