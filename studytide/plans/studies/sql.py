"""Reference DuckDB queries for the studies with exact results. Tests compare the Spark output against them."""

from studytide.columns import COUNTERS, FEATURES
from studytide.plans.activity.sql import format_each
from studytide.plans.cube.sql import logged
from studytide.sources.schemas import HISTORY_SCHEMA

_MODEL = "nivel_agregacao, tipo_agregacao_data"
_CLUSTER = f"{_MODEL}, categoria_engajamento"

# Engagement history with features cast to double and non-finite rates replaced with null.
FINITE_HISTORY = f"""(
    select * replace ({format_each("if(isfinite({}::double), {}::double, null) as {}", FEATURES)}) from engagement_history
)"""

_VALUES = f"(from {FINITE_HISTORY} unpivot include nulls (value for feature in ({format_each('{}', FEATURES)})))"
_LOG_OR_NULL = "if({} is null, null, " + logged("{}") + ") as {}"
_LOGGED = (
    f"(select * replace ({format_each(_LOG_OR_NULL, FEATURES)}) from {FINITE_HISTORY})"
)
_LOGGED_OR_ZERO = f"(select * replace (coalesce(performance_rate, 0) as performance_rate) from {_LOGGED})"


def _min_max_scale_sql(window: str) -> str:
    low = f"min({{}}) over ({window})"
    high = f"max({{}}) over ({window})"
    return f"if({low} = {high}, {{}} * 0, ({{}} - {low}) / ({high} - {low}))"


# Engagement history with features log-transformed and min-max scaled to [0, 1] over the whole table.
UNIT_POINTS = f"(select * replace ({format_each(_min_max_scale_sql('') + ' as {}', FEATURES)}) from {_LOGGED_OR_ZERO})"

COLUMN_PROFILE = " union all ".join(f"""
    select nivel_agregacao, '{field.name}' as column_name, '{field.dataType.simpleString()}' as data_type,
        count(*) as total_rows, count({field.name}) as non_null_rows, count(distinct {field.name}) as distinct_values
    from engagement_history group by 1
    """ for field in HISTORY_SCHEMA)

_QUARTILES = "quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.5) as q2, quantile_cont(value, 0.75) as q3"

FEATURE_SUMMARY = f"""
    select {_MODEL}, feature, count(value) as value_count, avg(value) as mean_value, stddev_samp(value) as stddev_value,
        min(value) as min_value, {_QUARTILES}, max(value) as max_value
    from {_VALUES} group by all
"""

FEATURE_HISTOGRAMS = f"""
    with ranges as (
        select nivel_agregacao, feature, min(value) - if(min(value) = max(value), 0.5, 0) as lo,
            max(value) + if(min(value) = max(value), 0.5, 0) as hi
        from {_VALUES} where value is not null group by all
    ),
    binned as (
        select nivel_agregacao, feature, least(floor(50 * (value - lo) / (hi - lo)), 49)::int as bin, count(*) as n
        from {_VALUES} join ranges using (nivel_agregacao, feature) where value is not null group by all
    )
    select nivel_agregacao, feature, bin, lo + bin * (hi - lo) / 50 as bin_low,
        lo + (bin + 1) * (hi - lo) / 50 as bin_high,
        coalesce(n, 0) as value_count
    from (select *, unnest(range(50))::int as bin from ranges) left join binned using (nivel_agregacao, feature, bin)
"""

FEATURE_BOX_STATS = f"""
    with fenced as (
        select *, value < q1 - 1.5 * (q3 - q1) - 1e-9 as is_low, value > q3 + 1.5 * (q3 - q1) + 1e-9 as is_high
        from {_VALUES} join (select nivel_agregacao, feature, {_QUARTILES} from {_VALUES} group by all)
            using (nivel_agregacao, feature)
        where value is not null
    )
    select nivel_agregacao, feature, q1, q2, q3,
        least(q1, min(value) filter (not is_low and not is_high)) as whisker_low,
        greatest(q3, max(value) filter (not is_low and not is_high)) as whisker_high,
        count(*) filter (is_low) as outliers_low, count(*) filter (is_high) as outliers_high
    from fenced group by nivel_agregacao, feature, q1, q2, q3
"""

CATEGORY_PROFILES = f"""
    with means as (
        select {_CLUSTER}, feature, count(*) as category_rows, avg(value) as mean_value
        from {_VALUES} where categoria_engajamento is not null group by all
    )
    select {_CLUSTER}, feature, category_rows,
        row_number() over (across order by category_rows desc, categoria_engajamento)::int as size_rank, mean_value,
        if(max(mean_value) over across - min(mean_value) over across < 1e-9, mean_value * 0,
            (mean_value - min(mean_value) over across) / (max(mean_value) over across - min(mean_value) over across)
        ) as scaled_mean
    from means window across as (partition by {_MODEL}, feature)
"""

FEATURE_CATEGORY_CORRELATION = f"""
    select nivel_agregacao, feature, count(value) as pair_count,
        if(count(distinct value) > 1 and count(distinct code) filter (value is not null) > 1, corr(value, code), null)
            as correlation
    from (
        select *, dense_rank() over (order by categoria_engajamento) - 1 as code
        from {_VALUES} where categoria_engajamento is not null
    ) group by all
"""

LOG_MEAN_IMPUTATION = f"""
    select row_id, {format_each("{} as {}_log", COUNTERS)},
        coalesce(performance_rate, avg(performance_rate) over (partition by {_MODEL})) as performance_rate_log,
        performance_rate is null as imputed
    from {_LOGGED}
"""

NEIGHBOUR_IMPUTATION = f"""
    with rows as {FINITE_HISTORY},
    nearest as (
        select asking.row_id, giving.performance_rate as rate
        from rows asking join rows giving using ({_MODEL})
        where asking.performance_rate is null and giving.performance_rate is not null
        qualify row_number() over (
            partition by asking.row_id order by {format_each("(asking.{} - giving.{}) ** 2", COUNTERS, " + ")}, giving.row_id
        ) <= 5
    )
    select row_id, coalesce(performance_rate, avg(rate)) as filled_rate, count(rate)::int as donors
    from rows left join nearest using (row_id) group by row_id, performance_rate
"""

LOG_MINMAX_SCALING = f"""
    select row_id, nivel_agregacao, {format_each(_min_max_scale_sql("partition by nivel_agregacao") + " as {}_scaled", FEATURES)}
    from {_LOGGED}
"""

_ON_TRAINING = "filter (is_training) over ()"
_Z_SCORE = (
    f"({{}} - avg({{}}) {_ON_TRAINING})"
    f" / if(min({{}}) {_ON_TRAINING} = max({{}}) {_ON_TRAINING}, 1, stddev_pop({{}}) {_ON_TRAINING})"
)

MEDIAN_IMPUTE_STANDARDISE = f"""
    with marked as (select *, data_inicio < '2018-07-01' as is_training from {FINITE_HISTORY}),
    filled as (
        select * replace (
            coalesce(performance_rate, (select median(performance_rate) from marked where is_training), 0)
                as performance_rate
        ) from marked
    )
    select row_id, is_training, {format_each(_Z_SCORE + " as {}_z", FEATURES)} from filled
"""

CLUSTER_VALIDITY_INDICES = f"""
    with located as (
        select {_CLUSTER}, [{format_each("{}", FEATURES)}] as point,
            [{format_each(f"avg({{}}) over (partition by {_CLUSTER})", FEATURES)}] as centre,
            [{format_each(f"avg({{}}) over (partition by {_MODEL})", FEATURES)}] as middle
        from {UNIT_POINTS} where categoria_engajamento is not null
    ),
    clusters as (
        select {_CLUSTER}, any_value(centre) as centre, count(*) as size,
            sum(list_distance(point, centre) ** 2) as within,
            sum(list_distance(centre, middle) ** 2) as between_sum, avg(list_distance(point, centre)) as scatter
        from located group by all
    ),
    rivals as (
        select {_MODEL}, a.categoria_engajamento, min(list_distance(a.centre, b.centre)) as gap,
            max((a.scatter + b.scatter) / list_distance(a.centre, b.centre)) as likeness
        from clusters a join clusters b using ({_MODEL}) where a.categoria_engajamento != b.categoria_engajamento
        group by all
    )
    select {_MODEL}, sum(size)::bigint as points, count(*)::int as clusters, sum(within) as wcss,
        if(count(*) > 1 and wcss >= 1e-12, (sum(between_sum) / (count(*) - 1)) / (wcss / (points - count(*))), null)
            as calinski_harabasz,
        if(min(gap) >= 1e-12, avg(likeness), null) as davies_bouldin
    from clusters left join rivals using ({_CLUSTER}) group by {_MODEL}
"""

_CATEGORY_MEANS = f"""(
    select {_CLUSTER}, count(*) as cluster_rows, avg(posts_amount) as mean_posts,
        avg(coalesce(performance_rate, 0)) as mean_rate
    from {FINITE_HISTORY} where categoria_engajamento is not null group by all
)"""


def _row_number_sql(order_by: str) -> str:
    return f"row_number() over (partition by {_MODEL} order by {order_by}, categoria_engajamento)::int"


def _label_clusters_sql(
    clusters: str,
    top: str,
    bottom: str,
    first_ranks_higher: str,
    names: tuple[str, str, str, str],
) -> str:
    """Build the labelling query. ``first_ranks_higher`` orders ``rest[1]`` and ``rest[2]``, the first two remaining clusters."""
    return f"""(
        select * exclude (is_top, is_bottom, rest), case
            when is_bottom then '{names[1]}'
            when is_top then '{names[0]}'
            when len(rest) < 2 then null
            when categoria_engajamento = rest[1].categoria_engajamento
                then if({first_ranks_higher}, '{names[2]}', '{names[3]}')
            when categoria_engajamento = rest[2].categoria_engajamento
                then if({first_ranks_higher}, '{names[3]}', '{names[2]}')
        end as label
        from (
            select *, list(marked order by categoria_engajamento) filter (not is_top and not is_bottom)
                over (partition by {_MODEL}) as rest
            from (select *, {_row_number_sql(top)} = 1 as is_top, {_row_number_sql(bottom)} = 1 as is_bottom from {clusters}) marked
        )
    )"""


_BY_EXTREMES = _label_clusters_sql(
    _CATEGORY_MEANS,
    "round(mean_posts, 9) desc",
    "round(mean_rate, 9)",
    "round(rest[1].mean_rate, 9) > round(rest[2].mean_rate, 9)",
    (
        "Engajamento consistente",
        "não interagem",
        "Engajamento excelente",
        "Desempenho crítico",
    ),
)

RULE_LABELS_BY_EXTREMES = f"""
    select *, case label
        when 'não interagem' then 'Desempenho Crítico' when 'Desempenho crítico' then 'Alerta de Desengajamento'
            else label
    end as alert_label
    from {_BY_EXTREMES}
"""

RULE_LABELS_BY_RANK_SUM = "select * from " + _label_clusters_sql(
    f"""(
        select *, {_row_number_sql("round(mean_posts, 9) desc")} as rank_posts, {_row_number_sql("round(mean_rate, 9) desc")} as rank_rate
        from {_CATEGORY_MEANS}
    )""",
    "rank_posts + rank_rate",
    "rank_posts + rank_rate desc",
    "rest[1].rank_rate < rest[1].rank_posts",
    (
        "Engajamento excelente",
        "Não interagem",
        "Engajamento consistente",
        "Desempenho crítico",
    ),
)

_COUNTS = ("support", "predicted_rows", "correct_rows")
_SCORES = ("precision_score", "recall_score", "f1_score")

CATEGORY_PREDICTION_REPORT = f"""
    with labelled as (from {_LOGGED_OR_ZERO} where categoria_engajamento is not null),
    centres as (
        select categoria_engajamento as predicted, [{format_each("avg({})", FEATURES)}] as centre
        from labelled where data_inicio < '2018-01-01' group by 1
    ),
    guesses as (
        select distinct on (row_id) categoria_engajamento as truth, predicted
        from labelled, centres where data_inicio >= '2018-01-01'
        order by round(list_distance([{format_each("{}", FEATURES)}], centre), 9), predicted
    ),
    classes as (
        select name as categoria_engajamento, count(*) filter (truth = name) as support,
            count(*) filter (predicted = name) as predicted_rows,
            count(*) filter (truth = name and predicted = name) as correct_rows,
            coalesce(correct_rows / nullif(predicted_rows, 0), 0) as precision_score,
            coalesce(correct_rows / nullif(support, 0), 0) as recall_score,
            coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) as f1_score
        from guesses, (select truth as name from guesses union select predicted from guesses) group by name
    )
    select 'category' as kind, * from classes
    union all
    select kind, null, {format_each("sum({})::bigint", _COUNTS)},
        {format_each("if(kind = 'macro', avg({}), sum({} * support) / sum(support))", _SCORES)}
    from classes, (values ('macro'), ('weighted')) t(kind) group by kind
"""
