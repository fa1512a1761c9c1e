"""Approximate distinct counts of active users, from monthly sketches that can be merged over any range of months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytide.columns import FEED_TENANT
from studytide.functions.periods import period_start

# Theta sketches keep the smallest hashes, so duplicates and row order do not affect the estimate.
# They are exact up to 2^14 users and have a standard error of 0.8% above that.
_LOG2_ENTRIES = 14
_KEY = (FEED_TENANT, "environment_id")


def build_monthly_sketches(feed: DataFrame) -> DataFrame:
    """Aggregate the feed to a row count and a Theta sketch of user ids per environment and month."""
    valid_feed = feed.dropna(subset=["user_id", "environment_id", "interaction_date"])
    return valid_feed.groupBy(
        *_KEY, period_start("interaction_date", "MONTH").alias("month_start")
    ).agg(
        F.count("*").alias("source_rows"),
        F.theta_sketch_agg("user_id", _LOG2_ENTRIES).alias("users"),
    )


def estimate_active_users_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate active users per environment over an inclusive range of months, without reading the feed."""
    return (
        sketches.filter(F.col("month_start").between(first_month, last_month))
        .groupBy(*_KEY)
        .agg(*_sketch_aggregates())
    )


def estimate_active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time active users per environment."""
    periods_expr = "stack(3, 'MONTH', month_start, 'YEAR', trunc(month_start, 'year'), 'ALL', null) as (grain, period_start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy(*_KEY, "grain", "period_start")
        .agg(*_sketch_aggregates())
    )


def _sketch_aggregates() -> list[Column]:
    estimated_users = F.theta_sketch_estimate(F.theta_union_agg("users", _LOG2_ENTRIES))
    return [
        F.sum("source_rows").alias("source_rows"),
        estimated_users.alias("active_users"),
    ]
