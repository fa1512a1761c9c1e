"""DuckDB reference queries for the cube jobs and reports. Tests validate the Spark results against them."""

from collections.abc import Iterable, Sequence

from studytide.columns import CONTEXT_IDS, CONTEXT_NAMES, LEVELS, METRICS
from studytide.plans.activity.sql import (
    END,
    IDS,
    METRIC_LIST,
    START,
    format_each,
    learner_rows_sql,
    mode_per_tenant_sql,
)

METRIC_SUMS = format_each("sum({})::bigint as {}", METRICS)
LABELS = "['engajamento excelente', 'engajamento consistente', 'desempenho crítico', 'não interagem']"


def logged(name: str) -> str:
    return f"ln(1 + greatest({name}, 0))"


def cube_input_sql(
    grain: str, levels: Sequence[str] = LEVELS, start: str = START, end: str = END
) -> str:
    """Return SQL for the training and cube input, with each learner row repeated ``copies`` times."""
    return f"""(
        select *, period_start_date as data_inicio, period_end_date as data_fim, unnest(range(copies)) as copy
        from {learner_rows_sql(grain, levels, start, end)}
    )"""


def distances_sql(point: str, centres: str) -> str:
    return f"list_transform({centres}, lambda centre: round(list_distance({point}, centre::double[]), 9))"


_TEMPLATE_CENTRES = "[[2, 2, 2, 2, 0.5, 3], [0, 0, 0, 0, 0.5, 3], [2, 2, 2, 2, 0, 0], [0, 0, 0, 0, 0, 0]]"


def _standardise_sql(values: Iterable[str]) -> str:
    """Return SQL that z-scores one value per metric using the log-transformed metric's global mean and stddev."""
    z_scores = (
        f"if(min({x}) over () < max({x}) over (), ({value} - avg({x}) over ()) / stddev_samp({x}) over (), 0)"
        for value, x in zip(values, map(logged, METRICS))
    )
    return f"[{', '.join(z_scores)}]"


_TEMPLATE_LABELLED = f"""(
    select *, {LABELS}[list_position(d, list_min(d))] as categoria_engajamento,
        {LABELS}[list_position(raw_d, list_min(raw_d))] as undamped_label
    from (
        select *, {distances_sql("z", _TEMPLATE_CENTRES)} as d, {distances_sql("raw_z", _TEMPLATE_CENTRES)} as raw_d
        from (
            select *, {_standardise_sql(map(logged, METRICS))} as z, {_standardise_sql(METRICS)} as raw_z
            from {cube_input_sql("MONTH", ["SPA"])}
        )
    )
)"""

CLASSIFY_WITH_STORED_MODEL = f"""
    select cliente, user_id, {IDS}, nivel_agregacao, tipo_agregacao_data, user_name, {format_each("{}", CONTEXT_NAMES)},
        data_inicio, data_fim, {METRIC_LIST}, submitted_exercises / nullif(assigned_exercises, 0) as conclusion_percent,
        categoria_engajamento, date '2022-04-01' as data_classificacao
    from {_TEMPLATE_LABELLED}
"""

UNDAMPED_SCORING_AUDIT = f"""
    select *, row_count / sum(row_count) over (partition by categoria_engajamento) as share
    from (
        select nivel_agregacao, tipo_agregacao_data, categoria_engajamento, undamped_label, count(*) as row_count
        from {_TEMPLATE_LABELLED} group by all
    )
"""

# Model-independent columns of the daily refresh summary.
CUBE_PERIOD_TOTALS = f"""
    select cliente, nivel_agregacao, tipo_agregacao_data, data_inicio, data_fim, count(*) as cube_rows, {METRIC_SUMS}
    from ({cube_input_sql("WEEK")} union all {cube_input_sql("MONTH")}) group by all
"""


def _busiest_node_sql(condition: str, column: str, grains: str) -> str:
    return f"""
        select * rename (performance_rate as conclusion_percent)
        from (from engagement_history where {condition} and tipo_agregacao_data in ({grains}))
        semi join {mode_per_tenant_sql(f"(from engagement_history where {condition})", column)} using (cliente, {column})
    """


CUBE_LOOKUP_COURSE = _busiest_node_sql(
    "nivel_agregacao = 'CRS'", "course_id", "'MONTH', 'WEEK'"
)

CUBE_LOOKUP_SPACE_HALF_YEAR = _busiest_node_sql(
    "nivel_agregacao = 'SUB' and tipo_agregacao_data = 'MONTH'"
    " and data_inicio >= '2018-07-01' and data_fim <= '2018-12-31'",
    "space_id",
    "'MONTH'",
)

SQL_CURRENT_CUBE_LOOKUP = """
    select stage, history.* rename (performance_rate as conclusion_percent)
    from (values (1), (2), (3)) stages(stage), engagement_history history
    where nivel_agregacao = 'SPA' and tipo_agregacao_data = 'MONTH' and (stage = 1) = (data_inicio < '2018-01-01')
        and (stage != 2 or data_classificacao < (select max(data_classificacao) from engagement_history))
"""

CUBE_APPEND_AND_VERIFY = """
    select h.cliente, data_classificacao, count(*) as total_rows, count(categoria_engajamento) as labelled_rows,
        count(u.name) as named_users, count(s.name) as named_spaces,
        data_classificacao = (select max(data_classificacao) from engagement_history) as appended
    from engagement_history h
    left join users u on u.cliente = h.cliente and u.id = h.user_id
    left join spaces s on s.cliente = h.cliente and s.id = h.space_id
    group by h.cliente, data_classificacao
"""

_SERIES = ("cliente", "user_id", "nivel_agregacao", "tipo_agregacao_data", *CONTEXT_IDS)

CATEGORY_TRANSITION_MATRIX = f"""
    with periods as (
        select distinct on ({format_each("{}", _SERIES)}, data_inicio) * from engagement_history
        where categoria_engajamento is not null order by row_id
    ),
    moves as (
        select a.nivel_agregacao, a.tipo_agregacao_data, a.categoria_engajamento as from_category,
            b.categoria_engajamento as to_category, count(*) as transitions
        from periods a join periods b on {format_each("a.{} is not distinct from b.{}", _SERIES, " and ")}
            and b.data_inicio = a.data_fim + 1
        group by all
    )
    select *, transitions / sum(transitions) over (partition by nivel_agregacao, tipo_agregacao_data, from_category)
        as share
    from moves
"""

COURSE_CATEGORY_TREND = """
    with once as (
        select distinct on (cliente, user_id, course_id, tipo_agregacao_data, data_inicio)
            * replace (coalesce(categoria_engajamento, 'Não Definido') as categoria_engajamento)
        from engagement_history where nivel_agregacao = 'CRS' and course_id is not null order by row_id
    ),
    mix as (
        select cliente, course_id, course_name, tipo_agregacao_data, data_inicio, categoria_engajamento,
            count(*) as learners,
            sum(submitted_exercises) / nullif(sum(assigned_exercises), 0) as conclusion_percent
        from once left join (select cliente, id as course_id, name as course_name from courses)
            using (cliente, course_id)
        group by all
    )
    select * exclude (conclusion_percent),
        learners / sum(learners) over (partition by cliente, course_id, tipo_agregacao_data, data_inicio) as share,
        conclusion_percent
    from mix
"""

FEATURE_DRIFT_BY_QUARTER = f"""
    with logs as (
        select nivel_agregacao, tipo_agregacao_data, data_inicio, feature, {logged("value")} as x
        from engagement_history unpivot (value for feature in ({METRIC_LIST}))
    )
    select *, case when baseline_stddev >= 1e-9 then
            if(abs(quarter_mean - baseline_mean) < 1e-12, 0, (quarter_mean - baseline_mean) / baseline_stddev)
        end as shift
    from (
        select nivel_agregacao, tipo_agregacao_data, date_trunc('quarter', data_inicio)::date as quarter_start, feature,
            count(*) as quarter_rows, avg(x) as quarter_mean
        from logs where data_inicio >= '2018-01-01' group by all
    )
    left join (
        select nivel_agregacao, tipo_agregacao_data, feature, avg(x) as baseline_mean, stddev_samp(x) as baseline_stddev
        from logs where data_inicio < '2018-01-01' group by all
    ) using (nivel_agregacao, tipo_agregacao_data, feature)
"""
