"""Supervised models that predict the engagement category from the five features."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.columns import CATEGORY, FEATURES, WEIGHT
from studytide.operators import kmeans
from studytide.operators.evaluation import (
    decode_label,
    classification_report,
    confusion_matrix,
)
from studytide.operators.forest import (
    PARAM_GRID,
    INSTANCES_PER_POINT,
    Forest,
    ForestParams,
    GridSearchResult,
    grid_search_forests,
)
from studytide.operators.points import weighted_mean
from studytide.operators.sampling import balance_classes, stratified_split
from studytide.plans.studies.preparation import Standardiser, log_transform_features
from studytide.session import run_concurrently
from studytide.sources.files import materialize
from studytide.sources.frames import collect_small, create_local_df
from studytide.sources.tables import Workspace

_MODEL_TABLE = "classifier"


class Classifier(NamedTuple):
    """A random forest and the fitted preprocessing used to train it."""

    preparation: Standardiser
    forest: Forest

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to a DataFrame containing the five raw features."""
        with_raw_df = df.withColumn("_raw", F.struct(*FEATURES))
        predictions_df = self.forest.predict(self.preparation.transform(with_raw_df))
        return predictions_df.withColumns(
            {name: F.col(f"_raw.{name}") for name in FEATURES}
        ).drop("_raw")

    def save(self, workspace: Workspace) -> None:
        """Write the trees to a new folder, then commit the metadata row that references them."""
        table = workspace.table(_MODEL_TABLE)
        folder = table.new_attachment()
        self.forest.nodes.write.parquet(f"{table.path}/{folder}")
        metadata = {
            **self.forest.setting._asdict(),
            "classes": list(self.forest.classes),
            "nodes": folder,
        }
        columns = {name: F.lit(value) for name, value in metadata.items()}
        table.replace(self.preparation.to_frame().withColumns(columns))

    @classmethod
    def load(cls, workspace: Workspace) -> "Classifier":
        """Load the most recently saved classifier from a workspace."""
        table = workspace.table(_MODEL_TABLE)
        metadata_df = table.read()
        row = metadata_df.first()
        nodes_df = workspace.spark.read.parquet(f"{table.path}/{row.nodes}")
        params = ForestParams(*(row[name] for name in ForestParams._fields))
        return cls(
            Standardiser.from_frame(metadata_df),
            Forest(nodes_df, params, FEATURES, row.classes),
        )


def _save_grid_search_report(
    workspace: Workspace, search: GridSearchResult
) -> DataFrame:
    row_counts = {
        "training_rows": search.training_rows,
        "validation_rows": search.validation_rows,
    }
    records = (
        {
            **params._asdict(),
            **row_counts,
            "validation_accuracy": accuracy,
            "chosen": params == search.best.setting,
        }
        for params, accuracy in search.accuracies.items()
    )
    schema = """
        trees int, max_depth int, min_leaf_rows int, training_rows bigint, validation_rows bigint,
        validation_accuracy double, chosen boolean
    """
    return workspace.save(
        "grid_search", create_local_df(workspace.spark, records, schema).coalesce(1)
    )


def tune_forest(
    train_df: DataFrame,
    validation_df: DataFrame,
    workspace: Workspace,
    param_grid: Sequence[ForestParams] = PARAM_GRID,
    instances_per_point: int | None = INSTANCES_PER_POINT,
) -> DataFrame:
    """Run a grid search, save the best forest and its validation predictions, and return the search report."""
    standardiser = Standardiser.fit(train_df)
    scaled_dfs = map(standardiser.transform, (train_df, validation_df))
    search = grid_search_forests(
        *scaled_dfs, CATEGORY, FEATURES, param_grid, instances_per_point
    )
    classifier = Classifier(standardiser, search.best)
    return run_concurrently(
        workspace.spark,
        partial(_save_grid_search_report, workspace, search),
        partial(classifier.save, workspace),
        partial(
            workspace.save, "validation_predictions", classifier.predict(validation_df)
        ),
    )[0]


def train_classifier(
    df: DataFrame,
    key_col: str,
    workspace: Workspace,
    param_grid: Sequence[ForestParams] = PARAM_GRID,
    instances_per_point: int | None = INSTANCES_PER_POINT,
) -> DataFrame:
    """Train, tune and evaluate a classifier, and return every row with its ``split`` and ``predicted`` category.

    Fitting and class balancing use only the training set; model selection uses only the validation set. Saves the
    classifier, the ``grid_search`` report, and the test set's ``confusion_matrix`` and ``test_report`` to the workspace.
    """
    unlabelled_df = df.filter(F.col(CATEGORY).isNull())
    split_df = stratified_split(df, CATEGORY, key_col).drop("category_rows")
    df = materialize(
        split_df.unionByName(unlabelled_df, allowMissingColumns=True), "split"
    )
    train_df, validation_df = (
        df.filter(F.col("split") == name) for name in ("train", "validation")
    )

    standardiser = Standardiser.fit(train_df)
    balanced_df = balance_classes(
        standardiser.transform(train_df), CATEGORY, key_col, FEATURES
    )
    search = grid_search_forests(
        balanced_df,
        standardiser.transform(validation_df),
        CATEGORY,
        FEATURES,
        param_grid,
        instances_per_point,
    )
    classifier = Classifier(standardiser, search.best)

    def predict_and_evaluate() -> DataFrame:
        predictions_df = workspace.save("predictions", classifier.predict(df))
        test_df = predictions_df.filter("split = 'test'")
        confusion_df = workspace.save(
            "confusion_matrix", confusion_matrix(test_df, CATEGORY, "predicted")
        )
        workspace.save("test_report", classification_report(confusion_df, CATEGORY))
        return predictions_df

    return run_concurrently(
        workspace.spark,
        predict_and_evaluate,
        partial(classifier.save, workspace),
        partial(_save_grid_search_report, workspace, search),
    )[0]


def evaluate_nearest_mean_baseline(
    train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return the confusion matrix of a nearest-centroid baseline on log-transformed features."""
    by_category = (
        log_transform_features(train_df, fill=True)
        .withColumn(WEIGHT, F.lit(1))
        .groupBy(CATEGORY)
    )
    means = dict(
        sorted(collect_small(by_category.agg(weighted_mean(FEATURES)), "categories"))
    )
    points_df = log_transform_features(
        test_df.groupBy(CATEGORY, *FEATURES).agg(F.count("*").alias(WEIGHT)), fill=True
    )
    assigned_df = kmeans.assign(
        points_df, (), FEATURES, {(): np.array(list(means.values()))} if means else {}
    )
    predictions_df = assigned_df.withColumn(
        "predicted", decode_label("cluster", list(means))
    )
    return confusion_matrix(predictions_df, CATEGORY, "predicted", WEIGHT)
