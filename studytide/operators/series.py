"""Gap-filled time series that stay sparse until the last step.

Activity is summed per entity and period and packed into one map per entity, whose size is bounded
by the calendar. Only these rows are shuffled; inactive periods, usually the vast majority, are
generated in the final projection.
"""

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studytide.functions.literals import collection_literal
from studytide.functions.periods import Calendar, period_bounds
from studytide.operators.joins import GRID_CELL_COLUMNS, JoinGrid, wide_stage_tasks

# Repartitions a DataFrame so that all inputs of a series are co-partitioned.
Partitioner = Callable[[DataFrame], DataFrame]


def _entries(
    facts_df: DataFrame,
    key_cols: Sequence[str],
    period_measures: Sequence[str],
    total_measures: Sequence[str],
) -> DataFrame:
    """Sum the facts per key and slot, packing the ``period_measures`` sums into one map ``entry``."""
    sums_sql = ", ".join(
        f"coalesce(sum({name}), 0) as {name}" for name in period_measures
    )
    entry = F.expr(f"if(slot is null, null, struct(slot, struct({sums_sql}))) as entry")
    return (
        facts_df.groupBy(*key_cols, "slot")
        .agg(entry, *(F.sum(name).alias(name) for name in total_measures))
        .drop("slot")
    )


def pack_activity(
    facts_df: DataFrame,
    key_cols: Sequence[str],
    period_measures: Sequence[str],
    total_measures: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with ``activity`` mapping each ``slot`` to the sums of ``period_measures``.

    The ``total_measures`` columns are summed over all facts, including those with a null slot.
    """
    activity = F.expr("map_from_entries(collect_list(entry)) as activity")
    entries_df = _entries(facts_df, key_cols, period_measures, total_measures)
    return entries_df.groupBy(*key_cols).agg(
        activity, *(F.sum(name).alias(name) for name in total_measures)
    )


def with_activity(
    entities_df: DataFrame,
    facts_df: DataFrame,
    key_cols: Sequence[str],
    period_measures: Sequence[str],
    total_measures: Sequence[str] = (),
    place: Partitioner | None = None,
    grid: JoinGrid | None = None,
) -> DataFrame:
    """Attach facts, aggregated as in ``pack_activity``, to ``entities_df``, which must be unique by key.

    A single sort replaces both the group-by and the left join. A window holds at most one row per slot.
    If ``place`` has partitioned the facts by a subset of the key, only the entities are shuffled to match.
    Entities partitioned by ``grid`` cell are never shuffled: their facts are packed first, then co-located with them.
    """
    key_window = Window.partitionBy(*key_cols, *(GRID_CELL_COLUMNS if grid else ()))
    if grid:
        aggregated_df = grid.place(
            pack_activity(facts_df, key_cols, period_measures, total_measures)
        )
        activity = F.coalesce(
            F.first("activity", ignorenulls=True).over(key_window), F.create_map()
        )
    else:
        entities_df = place(entities_df) if place else entities_df
        aggregated_df = _entries(facts_df, key_cols, period_measures, total_measures)
        activity = F.map_from_entries(F.collect_list("entry").over(key_window))
    combined_df = entities_df.withColumn("is_holder", F.lit(True)).unionByName(
        aggregated_df, allowMissingColumns=True
    )
    if not (grid or place):
        # The stage that starts here explodes the periods, so set its partition count explicitly.
        combined_df = combined_df.repartition(
            wide_stage_tasks(entities_df, facts_df), *key_cols
        )
    return (
        combined_df.withColumns(
            {
                "activity": activity,
                **{name: F.sum(name).over(key_window) for name in total_measures},
            }
        )
        .filter("is_holder")
        .select(*entities_df.columns, "activity", *total_measures)
        .drop(*GRID_CELL_COLUMNS)
    )


def explode_activity(series_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode to one row per series and period, with its grain and dates. Inactive periods are zero-filled."""
    passthrough_cols = [name for name in series_df.columns if name != "activity"]
    measures = series_df.schema["activity"].dataType.valueType.names
    return (
        series_df.select("*", F.inline(calendar.by_slot()))
        .withColumn("activity", F.expr("try_element_at(activity, slot)"))
        .selectExpr(
            *passthrough_cols,
            "grain",
            "period_start_date",
            "period_end_date",
            *(f"coalesce(activity.{name}, 0) as {name}" for name in measures),
        )
    )


def build_activity_states(series_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode like ``explode_activity``, but collapse the inactive periods of each series and grain into one row.

    Each row lists the ``slots`` it covers and their count, ``periods``. Apply transformations that depend
    only on the measures to these rows, then call ``explode_state_periods`` last.
    """
    passthrough_cols = [name for name in series_df.columns if name != "activity"]
    measures = series_df.schema["activity"].dataType.valueType.names
    slots_by_grain = {
        grain: [period.slot for period in calendar.periods_of(grain)]
        for grain in calendar.grains
    }
    slot_ranges = [
        {"grain": grain, "first": slots[0], "last": slots[-1]}
        for grain, slots in slots_by_grain.items()
        if slots
    ]
    active_entries_sql = "coalesce(filter(map_entries(activity), entry -> entry.key between first and last), array())"
    return (
        series_df.select(
            "*",
            F.inline(
                collection_literal(
                    slot_ranges, "array<struct<grain:string,first:int,last:int>>"
                )
            ),
        )
        .withColumn("active", F.expr(active_entries_sql))
        .withColumns(
            {
                "silent": F.expr("last - first + 1 - size(active)"),
                "taken": F.col("active.key"),
            }
        )
        .withColumn(
            "entry",
            F.expr("explode(if(silent > 0, array_append(active, null), active))"),
        )
        .selectExpr(
            *passthrough_cols,
            "grain",
            "if(entry is null, array_except(sequence(first, last), taken), array(entry.key)) as slots",
            "if(entry is null, silent, 1) as periods",
            *(f"coalesce(entry.value.{name}, 0) as {name}" for name in measures),
        )
    )


def split_states_by_quarter(states_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Split the states by their periods' grain and start quarter, and sort within partitions by both."""
    by_quarter = groupby(
        calendar.periods,
        lambda period: (
            period.grain,
            period_bounds(period.period_start_date, "QUARTER"),
        ),
    )
    quarter_slots = [[period.slot for period in periods] for _, periods in by_quarter]
    slot_to_quarter = collection_literal(
        [index for index, slots in enumerate(quarter_slots) for _ in slots],
        "array<int>",
    )
    quarter_indices = F.array_distinct(
        F.transform("slots", lambda slot: F.get(slot_to_quarter, slot))
    )
    return (
        states_df.withColumn("_quarter", F.explode(quarter_indices))
        .withColumn(
            "slots",
            F.array_intersect(
                "slots",
                F.get(
                    collection_literal(quarter_slots, "array<array<int>>"), "_quarter"
                ),
            ),
        )
        .withColumn("periods", F.size("slots"))
        .sortWithinPartitions("_quarter")
        .drop("_quarter")
    )


def explode_state_periods(states_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode to one row per state and slot, with the period's start and end dates."""
    passthrough_cols = [
        name for name in states_df.columns if name not in ("slots", "periods")
    ]
    return (
        states_df.withColumn("slot", F.explode("slots"))
        .withColumn("period", F.get(calendar.by_slot(), "slot"))
        .select(*passthrough_cols, "period.period_start_date", "period.period_end_date")
    )
