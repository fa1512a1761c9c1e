"""Tests for stratified splitting, class balancing, decision rules and random forests."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from studytide.columns import CATEGORY, FEATURES, RATE
from studytide.operators import sampling
from studytide.operators.evaluation import decode_label, confusion_matrix
from studytide.operators.forest import (
    PARAM_GRID,
    Forest,
    ForestParams,
    grid_search_forests,
)
from studytide.operators.profiling import compute_class_correlations
from studytide.operators.rules import extract_decision_rules
from studytide.operators.trees import to_mllib_instances, extract_tree_nodes
from studytide.plans.studies import queries, sql
from studytide.plans.studies.classifier import Classifier, train_classifier, tune_forest
from studytide.plans.studies.preparation import restore_features, build_min_max_points
from tests.layouts import run_report
from tests.support import (
    to_pandas,
    assert_same_rows,
    compute_pairwise_distances,
    compute_group_means,
    run_sql,
    sorted_rows,
)

FEATURE_COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def labelled(awkward_dir) -> pd.DataFrame:
    rows = run_sql(
        awkward_dir, f"from {sql.FINITE_HISTORY} where {CATEGORY} is not null"
    )
    return to_pandas(rows).set_index("row_id")


def compute_nearest_centroid_accuracy(
    train_pdf: pd.DataFrame, test_pdf: pd.DataFrame
) -> float:
    x_train, x_test = (
        pdf[FEATURE_COLUMNS].fillna(train_pdf[RATE].median()).to_numpy()
        for pdf in (train_pdf, test_pdf)
    )
    labels = train_pdf[CATEGORY].to_numpy()
    std = x_train.std(axis=0)
    predicted = np.unique(labels)[
        compute_pairwise_distances(
            x_test / std, compute_group_means(x_train / std, labels)
        ).argmin(axis=1)
    ]
    return (predicted == test_pdf[CATEGORY]).mean()


def test_stratified_split_has_exact_sizes_and_ignores_row_order(
    spark, awkward_dir, replicas, labelled
):
    result = run_report(queries.stratified_split, spark, awkward_dir)
    split_pdf = to_pandas(result)
    assert sorted(split_pdf.row_id) == sorted(labelled.index)
    for _, group in split_pdf.groupby(CATEGORY):
        test_size = math.ceil(len(group) / 5)
        assert set(group.category_rows) == {len(group)}
        assert (group.split == "test").sum() == test_size
        assert (group.split == "validation").sum() == math.ceil(
            (len(group) - test_size) / 4
        )
    assert split_pdf.row_id.rank(pct=True)[
        split_pdf.split == "test"
    ].mean() == pytest.approx(0.5, abs=0.08)
    reordered_df = sampling.stratified_split(
        replicas["engagement_history"].repartition(7), CATEGORY, "row_id"
    )
    assert_same_rows(reordered_df.select(result.columns), result)


def test_oversampling_interpolates_nearest_neighbours_and_is_deterministic(
    spark, awkward_dir, labelled
):
    result = run_report(queries.minority_oversampling, spark, awkward_dir)
    features = labelled[FEATURE_COLUMNS].fillna(labelled[RATE].median())
    class_sizes = labelled[CATEGORY].value_counts()
    scaled = features / features.std(ddof=0)
    synthetic_pdf = to_pandas(result)
    assert set(synthetic_pdf[CATEGORY]) == set(
        class_sizes[class_sizes.between(2, class_sizes.max() - 1)].index
    )
    for label, group in synthetic_pdf.groupby(CATEGORY):
        assert sorted(group.sample_no) == list(
            range(1, class_sizes.max() - class_sizes[label] + 1)
        )
        assert set(
            labelled[CATEGORY][[*group.base_row_id, *group.neighbour_row_id]]
        ) == {label}
        assert (group.base_row_id != group.neighbour_row_id).all()
        base, neighbour = (
            features.loc[ids].to_numpy()
            for ids in (group.base_row_id, group.neighbour_row_id)
        )
        assert group[FEATURE_COLUMNS].to_numpy() == pytest.approx(
            base + group[["gap"]].to_numpy() * (neighbour - base)
        )
        sorted_distances = np.sort(
            compute_pairwise_distances(
                scaled.loc[group.base_row_id], scaled[labelled[CATEGORY] == label]
            )
        )
        neighbour_distances = np.linalg.norm(
            (neighbour - base) / features.std(ddof=0).to_numpy(), axis=1
        )
        assert (
            neighbour_distances
            <= sorted_distances[:, min(5, class_sizes[label] - 1)] + 1e-9
        ).all()
    assert np.quantile(synthetic_pdf.gap, [0, 0.5, 1]) == pytest.approx(
        [0, 0.5, 1], abs=0.06
    )
    assert_same_rows(queries.minority_oversampling(spark, awkward_dir), result)


def test_restore_features_inverts_min_max_scaling(replicas):
    history_df = replicas["engagement_history"].where(
        " and ".join(f"{name} between 0 and 1000" for name in FEATURE_COLUMNS)
    )
    scaled_df, feature_ranges = build_min_max_points(history_df, ["row_id"])
    original_df = history_df.selectExpr(
        "row_id", *(f"double({name}) as {name}" for name in FEATURE_COLUMNS)
    )
    assert_same_rows(
        restore_features(scaled_df, feature_ranges, ()).select(original_df.columns),
        original_df,
    )


def count_correct_greedy_tree_predictions(
    features: np.ndarray, labels: np.ndarray, depth: int
) -> int:
    def compute_weighted_purity(mask: np.ndarray) -> float:
        return np.square(np.bincount(labels[mask])).sum() / mask.sum()

    split_masks = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if depth == 0 or not split_masks:
        return np.bincount(labels).max()
    left_mask = max(
        split_masks,
        key=lambda mask: compute_weighted_purity(mask) + compute_weighted_purity(~mask),
    )
    return sum(
        count_correct_greedy_tree_predictions(features[mask], labels[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )


def test_decision_rules_partition_rows_and_match_greedy_tree_accuracy(
    spark, awkward_dir, labelled
):
    features = labelled[FEATURE_COLUMNS].fillna(0)
    match_counts = np.zeros(len(labelled))
    leaves = sorted(
        run_report(queries.category_rule_tree, spark, awkward_dir).collect()
    )
    assert [leaf.leaf for leaf in leaves] == list(range(1, len(leaves) + 1)) and len(
        leaves
    ) <= 8
    for leaf in leaves:
        lower = np.array(leaf.lower_bounds, float)
        upper = np.array(leaf.upper_bounds, float)
        in_leaf = ~((features <= lower) | (features > upper)).any(axis=1)
        class_counts = labelled[CATEGORY][in_leaf].value_counts()
        assert in_leaf.equals(features.eval(leaf.rule_text))
        assert (leaf.leaf_rows, leaf.correct_rows, class_counts[leaf.predicted]) == (
            in_leaf.sum(),
            class_counts.max(),
            class_counts.max(),
        )
        match_counts += in_leaf
    assert set(match_counts) == {1}
    baseline_correct = count_correct_greedy_tree_predictions(
        features.to_numpy(), labelled[CATEGORY].factorize()[0], 3
    )
    assert sum(leaf.correct_rows for leaf in leaves) >= baseline_correct - 0.01 * len(
        labelled
    )


def test_single_point_produces_single_rule(spark):
    point_df = spark.createDataFrame(
        [("only", 1.0, 7)], "name string, x double, weight long"
    )
    assert sorted_rows(extract_decision_rules(point_df, "name", ["x"])) == [
        (1, [None], [None], "all rows", "only", 7, 7)
    ]


def test_predictions_from_extracted_nodes_match_mllib_model(spark):
    df = spark.range(400).selectExpr(
        "sin(id) as x",
        "cos(id * id) as y",
        "string(int(x > y) + int(id % 7 = 0)) as name",
        "1 as weight",
    )
    classes = ["0", "1", "2"]
    feature_cols = ["x", "y"]
    instances_df = to_mllib_instances(df, "name", classes, feature_cols)
    model = RandomForestClassifier(
        numTrees=9, maxDepth=6, minInstancesPerNode=3, seed=1
    ).fit(instances_df)
    actual_df = Forest(
        extract_tree_nodes(spark, model), ForestParams(9, 6, 3), feature_cols, classes
    ).predict(df)
    expected_df = model.transform(instances_df).select(
        decode_label("prediction", classes)
    )
    assert [row.predicted for row in actual_df.collect()] == [
        row[0] for row in expected_df.collect()
    ]


def test_grid_search_selects_first_forest_with_highest_accuracy(
    spark, awkward_dir, labelled
):
    grid_results = sorted(
        run_report(queries.forest_grid_search, spark, awkward_dir).collect()
    )
    is_train = labelled.data_inicio < queries.FOREST_CUTOFF
    assert [row[:5] for row in grid_results] == [
        (*params, is_train.sum(), (~is_train).sum()) for params in PARAM_GRID
    ]
    best = max(grid_results, key=lambda row: row.validation_accuracy)
    assert [row for row in grid_results if row.chosen] == [best]
    assert (
        best.validation_accuracy
        >= compute_nearest_centroid_accuracy(labelled[is_train], labelled[~is_train])
        - 0.03
    )


def test_forest_is_independent_of_other_grid_entries_and_can_train_on_all_rows(
    spark, workspace
):
    feature_exprs = (
        f"double(id * {step} % 7) as {name}"
        for step, name in enumerate(FEATURE_COLUMNS)
    )
    df = spark.range(600).selectExpr("id as row_id", *feature_exprs)
    df = df.withColumn(
        CATEGORY, F.expr("string(int(post_replies_amount > 2) + int(row_id % 5 = 0))")
    )
    small_params = ForestParams(5, 2, 3)
    large_params = ForestParams(30, 6, 40)

    def fit_and_collect_top_nodes(grid: list[ForestParams]) -> list[tuple]:
        nodes_df = grid_search_forests(
            df, df.limit(0), CATEGORY, FEATURE_COLUMNS, grid
        ).best.nodes
        return sorted_rows(
            nodes_df.where("node <= 1").select("tree", "node", "class_weights")
        )

    assert fit_and_collect_top_nodes([small_params]) == fit_and_collect_top_nodes(
        [small_params, large_params]
    )
    (report,) = tune_forest(
        df, df, workspace, [large_params], instances_per_point=None
    ).collect()
    predictions_pdf = to_pandas(workspace.table("validation_predictions").read())
    assert (
        sorted(predictions_pdf.row_id) == list(range(600))
        and report.training_rows == 600
    )
    assert report.validation_accuracy == pytest.approx(
        (predictions_pdf.predicted == predictions_pdf[CATEGORY]).mean()
    )


def test_forests_exceeding_broadcast_limit_are_scored_in_batches(spark, monkeypatch):
    df = spark.range(200).selectExpr(
        "double(id % 20) as x", "string(int(id % 20 > 2)) as name"
    )
    grid = [ForestParams(25, 1, 1), ForestParams(25, 1, 70)]
    single_batch_accuracies = grid_search_forests(
        df, df, "name", ["x"], grid
    ).accuracies
    monkeypatch.setattr("studytide.operators.forest.MAX_NODES", 25 * 3)
    assert (
        grid_search_forests(df, df, "name", ["x"], grid).accuracies
        == single_batch_accuracies
    )
    assert single_batch_accuracies[grid[0]] == 1 > single_batch_accuracies[grid[1]]


def test_correlation_and_balancing_support_high_cardinality_labels(spark):
    df = spark.range(604).selectExpr(
        "id", "format_string('c%03d', least(id div 2, 300)) as name", "double(id) as x"
    )
    actual = compute_class_correlations(df, (), "name", ["x"]).first()
    assert actual.correlation == pytest.approx(
        np.corrcoef(np.arange(604), np.minimum(np.arange(604) // 2, 300))[0, 1]
    )
    balanced_pdf = to_pandas(sampling.balance_classes(df, "name", "id", ["x"]))
    assert list(balanced_pdf.name.value_counts()) == [4] * 301
    original_pdf = balanced_pdf[~balanced_pdf.synthetic].sort_values("id")
    assert list(original_pdf.id) == list(original_pdf.x) == list(range(604))


def test_confusion_matrix_includes_zero_count_cells(spark):
    df = spark.createDataFrame(
        [("a", "a"), ("a", "b"), ("a", "b")], "name string, guess string"
    )
    expected = [("a", "a", 1), ("a", "b", 2), ("b", "a", 0), ("b", "b", 0)]
    assert sorted_rows(confusion_matrix(df, "name", "guess")) == expected


def test_classifier_meets_baseline_on_test_set_and_predicts_identically_after_reload(
    replicas, workspace, labelled
):
    history_df = replicas["engagement_history"].select(
        "row_id", CATEGORY, *FEATURE_COLUMNS
    )
    result = train_classifier(history_df, "row_id", workspace)
    scored_pdf = to_pandas(result).set_index("row_id")
    assert len(scored_pdf) == history_df.count() and scored_pdf.predicted.notna().all()
    assert scored_pdf.split.isna().equals(scored_pdf[CATEGORY].isna())
    assert (
        scored_pdf.groupby(FEATURE_COLUMNS, dropna=False).predicted.nunique().max() == 1
    )

    splits = dict(iter(scored_pdf.groupby("split")))
    correct_by_split = {
        name: group.predicted == group[CATEGORY] for name, group in splits.items()
    }
    baseline = compute_nearest_centroid_accuracy(
        labelled.loc[splits["train"].index], labelled.loc[splits["test"].index]
    )
    assert correct_by_split["test"].mean() >= baseline - 0.03
    chosen = workspace.table("grid_search").read().where("chosen").first()
    assert chosen.validation_accuracy == pytest.approx(
        correct_by_split["validation"].mean()
    )
    assert chosen.training_rows > len(splits["train"])
    weighted_metrics = (
        workspace.table("test_report").read().where("kind = 'weighted'").first()
    )
    assert (weighted_metrics.support, weighted_metrics.correct_rows) == (
        len(splits["test"]),
        correct_by_split["test"].sum(),
    )
    assert_same_rows(
        Classifier.load(workspace).predict(history_df), result.drop("split")
    )
