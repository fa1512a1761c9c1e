"""Category trends and feature drift, computed from the stored labelled history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.columns import (
    CATEGORY,
    CONTEXT_IDS,
    GRAIN,
    LEVEL,
    METRICS,
    TENANT,
    UNDEFINED_CATEGORY,
)
from studytide.functions.features import damped
from studytide.functions.periods import period_start
from studytide.operators.profiling import unpivot_features
from studytide.plans.activity.metrics import ASSIGNED, SUBMITTED


def count_category_transitions(history_df: DataFrame) -> DataFrame:
    """Count learners' category transitions between consecutive periods of the same node."""
    series_key = F.struct("user_id", TENANT, LEVEL, GRAIN, *CONTEXT_IDS).alias("series")
    periods_df = (
        history_df.filter(F.col(CATEGORY).isNotNull())
        .groupBy(series_key, "data_inicio")
        .agg(
            F.min_by("data_fim", "row_id").alias("data_fim"),
            F.min_by(CATEGORY, "row_id").alias(CATEGORY),
        )
    )
    previous_df = periods_df.selectExpr(
        "series", "date_add(data_fim, 1) as data_inicio", f"{CATEGORY} as from_category"
    )
    current_df = periods_df.selectExpr(
        "series", "data_inicio", f"{CATEGORY} as to_category"
    )
    from_category_window = Window.partitionBy(LEVEL, GRAIN, "from_category")
    return (
        previous_df.join(current_df, ["series", "data_inicio"])
        .selectExpr(
            f"series.{LEVEL}", f"series.{GRAIN}", "from_category", "to_category"
        )
        .groupBy(LEVEL, GRAIN, "from_category", "to_category")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "share",
            F.col("transitions") / F.sum("transitions").over(from_category_window),
        )
    )


def compute_course_trend(history_df: DataFrame, courses_df: DataFrame) -> DataFrame:
    """Compute each category's learner count, share and completion per course and period, deduplicating learners."""
    course_key = [TENANT, "course_id"]
    period_key = [*course_key, GRAIN, "data_inicio"]
    learners_df = (
        history_df.filter(f"{LEVEL} = 'CRS' and course_id is not null")
        .fillna(UNDEFINED_CATEGORY, [CATEGORY])
        .groupBy(*period_key, "user_id")
        .agg(
            *(
                F.min_by(name, "row_id").alias(name)
                for name in (CATEGORY, ASSIGNED, SUBMITTED)
            )
        )
    )
    return (
        learners_df.groupBy(*period_key, CATEGORY)
        .agg(
            F.expr("count(*) as learners"),
            F.expr(
                "try_divide(sum(submitted_exercises), sum(assigned_exercises)) as conclusion_percent"
            ),
        )
        .withColumn(
            "share",
            F.col("learners") / F.sum("learners").over(Window.partitionBy(period_key)),
        )
        .join(
            courses_df.selectExpr(TENANT, "id as course_id", "name as course_name"),
            course_key,
            "left",
        )
        .select(
            *course_key,
            "course_name",
            GRAIN,
            "data_inicio",
            CATEGORY,
            "learners",
            "share",
            "conclusion_percent",
        )
    )


def compute_feature_drift(history_df: DataFrame, baseline_until: date) -> DataFrame:
    """Compute each log-scaled metric's mean shift per post-baseline quarter, in baseline standard deviations."""
    quarter = F.when(
        F.col("data_inicio") >= baseline_until, period_start("data_inicio", "QUARTER")
    )
    log_scaled_df = history_df.withColumns(
        {"quarter_start": quarter, **{name: damped(name) for name in METRICS}}
    )
    feature_key = [LEVEL, GRAIN, "feature"]
    stats_df = (
        unpivot_features(log_scaled_df, [LEVEL, GRAIN, "quarter_start"], METRICS)
        .groupBy(*feature_key, "quarter_start")
        .agg(
            F.expr("count(*) as quarter_rows"),
            F.expr("avg(value) as quarter_mean"),
            F.expr("stddev_samp(value) * int(min(value) < max(value)) as deviation"),
        )
    )

    def get_baseline_value(column: str) -> Column:
        return F.expr(f"max(if(quarter_start is null, {column}, null))").over(
            Window.partitionBy(feature_key)
        )

    shift_expr = """
        case when baseline_stddev >= 1e-9 then
            if(abs(quarter_mean - baseline_mean) < 1e-12, 0d, (quarter_mean - baseline_mean) / baseline_stddev)
        end as shift
    """
    baseline_cols = {
        "baseline_mean": get_baseline_value("quarter_mean"),
        "baseline_stddev": get_baseline_value("deviation"),
    }
    return (
        stats_df.withColumns(baseline_cols)
        .filter("quarter_start is not null")
        .selectExpr(
            LEVEL,
            GRAIN,
            "quarter_start",
            "feature",
            "quarter_rows",
            "quarter_mean",
            *baseline_cols,
            shift_expr,
        )
    )
