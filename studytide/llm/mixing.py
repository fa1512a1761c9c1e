"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998), in pure Spark SQL.

A source's target gives each of its documents a fractional copy count. Each pivotal step randomly transfers words
between two documents with fractional counts, preserving both expected values, until one count is an integer.
The other document carries over to the next step of a tree reduction, so a source's total never drifts as it would
with independent sampling, and no task processes more than one tree node of any source at a time.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytide.llm.text import WORD_PATTERN
from studytide.operators.points import uniform
from studytide.sources.files import materialize

_BROADCAST_SOURCES = 1_000_000
_SALTS = 64
_DUEL_STATE = (
    "struct<entrant: struct<lot: long, size: long, words: double>, won: array<long>>"
)


@dataclass(frozen=True)
class Recipe:
    """Allocate ``budget`` times the corpus word count by weight, capping each source at ``max_epochs`` times its size.

    ``weights`` is a mapping from source to weight (0 if unlisted), or a sequence assigned round-robin to the sources
    in code point order, nulls last. Any allocation above a source's cap is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    fan_in: int = 64

    def weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(F.col("source").eqNullSafe(name), float(value))
                for name, value in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return F.get(
            F.lit([float(value) for value in self.weights]),
            source_idx % len(self.weights),
        )


def compute_source_targets(source_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Add ``weight`` and ``target`` columns, given one row per ``source`` with its ``source_size``.

    Uses water-filling: sources reach their caps in order of limit / weight. For each source, assuming all earlier
    ones are capped gives a candidate rate per unit of weight for the rest; the actual rate is the maximum of these.
    """
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(F.try_divide("limit", "weight"), "source")
    capped_words = F.sum("limit").over(
        asc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("limit")
    desc_window = Window.orderBy(
        F.try_divide("limit", "weight").desc(), F.desc("source")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        source_sizes.withColumn("weight", config.weight())
        .withColumn(
            "limit",
            F.when(
                F.col("weight") > 0, F.col("source_size") * float(config.max_epochs)
            ).otherwise(0),
        )
        .withColumn(
            "rate",
            F.try_divide(
                config.budget * F.sum("source_size").over(global_window) - capped_words,
                remaining_weight,
            ),
        )
        .withColumn(
            "target",
            F.least("limit", F.col("weight") * F.max("rate").over(global_window)),
        )
        .drop("limit", "rate")
    )


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return ``size``, ``source_size``, ``target``, words ``taken`` and ``copies`` per (doc_id, text, source) row.

    Sizes are word counts of the full texts. ``copies`` is ``target / source_size``, rounded up or down. A source's
    final remainder is rounded to the nearest copy, so its total is within half a document of its target. Null texts
    and texts without words get size 0 and no copies. A null source is treated as its own source. Rows that match on
    all three columns are sampled as one unit, so null ids need no special handling. Other columns are ignored.
    Results are deterministic regardless of partitioning.
    """
    doc_sizes = _compute_doc_sizes(docs)
    copy_counts = _sample_copy_counts(doc_sizes, config)
    return doc_sizes.join(
        copy_counts,
        _sampling_unit_join_condition(
            doc_sizes["lot"], doc_sizes["source"], copy_counts
        ),
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "source",
    )


def mix_sources(docs: DataFrame, config: Recipe) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``plan_mix`` copy count, preserving all columns."""
    copy_counts = _sample_copy_counts(_compute_doc_sizes(docs), config)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _sampling_unit_key(docs).alias("lot"), "source"
    )
    sampled_docs = keyed_docs.join(
        copy_counts.filter("copies > 0"),
        _sampling_unit_join_condition(
            keyed_docs["lot"], keyed_docs["source"], copy_counts
        ),
    )
    return sampled_docs.select("row", F.expr("explode(sequence(1, copies))")).select(
        "row.*"
    )


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(
        docs.select(
            "doc_id",
            "source",
            size.alias("size"),
            _sampling_unit_key(docs).alias("lot"),
        ),
        "sizes",
    )


def _sampling_unit_key(docs: DataFrame) -> Column:
    """Return the key shared by the rows of a source that are sampled as one unit."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _sampling_unit_join_condition(
    unit_key: Column, source: Column, copy_counts: DataFrame
) -> Column:
    return (unit_key == copy_counts["drawn_lot"]) & source.eqNullSafe(
        copy_counts["drawn_source"]
    )


def _sample_copy_counts(doc_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Sample the number of ``copies`` for each sampling unit (``lot``)."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    targets = materialize(compute_source_targets(source_sizes, config), "targets")
    num_sources, max_rows = targets.selectExpr(
        "count(*)", "coalesce(max(source_rows), 1)"
    ).first()
    units = doc_sizes.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    units = _join_targets(units, targets, num_sources)
    units = materialize(
        units.withColumn("expected", F.expr("if(size > 0, target / source_size, 0d)")),
        "lots",
    )

    leaf = F.pmod(
        F.xxhash64(F.lit(config.seed), "lot"),
        F.ceil(F.col("source_rows") / config.fan_in),
    )
    candidate = F.expr(
        "struct(lot, size, size * (expected - floor(expected)) as words) as entrant"
    )
    candidates = units.filter("expected > floor(expected)").select(
        "source", leaf.alias("node"), candidate
    )
    selected = _run_pivotal_sampling(
        candidates, math.ceil(max_rows / config.fan_in), config
    )
    joined = units.join(
        selected,
        (units["lot"] == selected["winner"]) & F.expr("source <=> winner_source"),
        "left",
    )
    copies_expr = "floor(expected) + int(winner is not null) as copies"
    output_columns = (
        "source as drawn_source",
        "lot as drawn_lot",
        "source_size",
        "target",
    )
    return materialize(joined.selectExpr(*output_columns, copies_expr), "copies")


def _join_targets(units: DataFrame, targets: DataFrame, sources: int) -> DataFrame:
    """Broadcast the targets if small enough; otherwise salt the join, as units may be skewed toward one source."""
    targets = targets.withColumnRenamed("source", "named")
    join_condition = F.expr("source <=> named")
    if sources <= _BROADCAST_SOURCES:
        return units.join(F.broadcast(targets), join_condition).drop("named")
    salted = targets.withColumn("salt", F.expr(f"explode(sequence(0L, {_SALTS - 1}L))"))
    return units.join(
        salted, join_condition & F.expr(f"salt = pmod(lot, {_SALTS})")
    ).drop("named", "salt")


def _run_pivotal_sampling(
    candidates: DataFrame, nodes: int, config: Recipe
) -> DataFrame:
    """Return the units whose copy count is rounded up. Each node passes its one undecided candidate to its parent."""
    selected_dfs = []
    while True:
        node_results = candidates.groupBy("source", "node").agg(
            F.sort_array(F.collect_list("entrant")).alias("entrants")
        )
        node_results = node_results.select(
            "source",
            "node",
            _reduce_candidates(F.col("entrants"), config.seed, nodes).alias("outcome"),
        )
        node_results = materialize(node_results, "duels").select(
            "source", "node", "outcome.*"
        )
        selected_dfs.append(node_results.select("source", F.explode("won")))
        if nodes == 1:
            selected_dfs.append(
                node_results.filter("2 * entrant.words > entrant.size").select(
                    "source", "entrant.lot"
                )
            )
            return reduce(DataFrame.union, selected_dfs).toDF("winner_source", "winner")
        candidates = node_results.selectExpr(
            "source", f"node div {config.fan_in} as node", "entrant"
        )
        nodes = math.ceil(nodes / config.fan_in)


def _reduce_candidates(candidates: Column, seed: int, level: int) -> Column:
    """Reduce a node's candidates to the units that are rounded up (``won``) and one undecided unit (``entrant``)."""

    def apply_pivotal_step(acc: Column, candidate: Column) -> Column:
        current = acc["entrant"]
        total_words = current["words"] + candidate["words"]

        def build_state(
            undecided: Column, remaining_words: Column, selected: Column
        ) -> Column:
            carryover = F.struct(
                undecided["lot"].alias("lot"),
                undecided["size"].alias("size"),
                remaining_words.alias("words"),
            )
            return F.struct(carryover.alias("entrant"), selected.alias("won"))

        def transfer_words(recipient: Column, donor: Column) -> Column:
            rounded_up = build_state(
                donor,
                total_words - recipient["size"],
                F.array_append(acc["won"], recipient["lot"]),
            )
            return F.when(total_words >= recipient["size"], rounded_up).otherwise(
                build_state(recipient, total_words, acc["won"])
            )

        max_words = F.least(current["size"], total_words)
        min_words = F.greatest(total_words - candidate["size"], F.lit(0))
        current_receives = (
            uniform(F.lit(seed), F.lit(level), candidate["lot"])
            * (max_words - min_words)
            < current["words"] - min_words
        )
        return F.when(current_receives, transfer_words(current, candidate)).otherwise(
            transfer_words(candidate, current)
        )

    initial_state = F.struct(candidates[0], F.array()).cast(_DUEL_STATE)
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, apply_pivotal_step
    )
