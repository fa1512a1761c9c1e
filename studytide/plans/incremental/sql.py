"""DuckDB reference queries that compute each incremental job's final table in one batch, for testing the Spark jobs."""

from studytide.columns import METRICS
from studytide.plans.activity.sql import (
    COUNTER_SUMS,
    END,
    START,
    format_each,
    first_results_sql,
    metric_rows_sql,
)

FIRST_SUBMISSION_MERGE = f"""
    select cliente, user_id, exercise_id, result_id, day as submitted_on, count(distinct id) as attempts
    from {first_results_sql()} join results using (cliente, user_id, exercise_id)
    where created_at::date between '{START}' and '{END}'
    group by all
"""

MONTHLY_COUNTER_MERGE = f"""
    select client, user_id, space_id, date_trunc('month', interaction_date)::date as month_start, {COUNTER_SUMS},
        count(*) as source_rows, min(number) as first_load, max(number) as last_load
    from (select *, 1 + (synced_at >= '2021-01-01')::int + (synced_at >= '2021-07-01')::int as number
        from cubo_comentarios)
    where interaction_date is not null
    group by all
"""

_EARLY = "(from {} where synced_at < '2021-07-01')"

ENGAGEMENT_INCREMENTAL_REFRESH = f"""
    select cliente, user_id, space_id, period_start_date, {format_each("late.{}", METRICS)}, late.performance_rate,
        {format_each("late.{} != early.{}", METRICS, " or ")} as changed
    from {metric_rows_sql("MONTH", ["SPA"])} late
    join {metric_rows_sql("MONTH", ["SPA"], feed=_EARLY.format("cubo_comentarios"), results=_EARLY.format("results"))} early
        using (cliente, user_id, space_id, period_start_date)
"""
