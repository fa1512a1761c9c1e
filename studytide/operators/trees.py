"""MLlib helpers shared by decision rules and random forests: input conversion and tree node extraction."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.columns import WEIGHT
from studytide.operators.evaluation import encode_label
from studytide.sources.files import new_scratch_path

# The fields of a saved MLlib tree node that are needed for prediction.
_SAVED_NODE_SCHEMA = """
    id int, leftChild int, rightChild int, impurityStats array<double>,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>>
"""


def to_mllib_instances(
    points_df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Convert weighted points to the input schema of MLlib classifiers."""
    # Setting the class count in the label metadata saves MLlib a pass over the data; it requires at least two.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    return points_df.select(
        array_to_vector(
            F.array(*(F.col(name).cast("double") for name in features))
        ).alias("features"),
        encode_label(label_col, classes)
        .cast("double")
        .alias("label", metadata=label_metadata),
        F.col(WEIGHT).cast("double"),
    )


def extract_tree_nodes(
    spark: SparkSession, model: RandomForestClassificationModel
) -> DataFrame:
    """Return one row per ``tree`` and ``node`` of a fitted forest, with per-class weights in ``class_weights``.

    Node IDs start at 0 for the root. A point goes to ``left`` if its ``feature`` is at most ``threshold``, otherwise
    to ``right``. Leaves have a null threshold.
    """
    path = new_scratch_path(spark, "trees")
    model.save(path)
    nodes_df = spark.read.schema(
        f"treeID int, nodeData struct<{_SAVED_NODE_SCHEMA}>"
    ).parquet(f"{path}/data")
    return nodes_df.selectExpr(
        "treeID as tree",
        "nodeData.id as node",
        "nodeData.split.featureIndex as feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) as threshold",
        "nodeData.leftChild as left",
        "nodeData.rightChild as right",
        "nodeData.impurityStats as class_weights",
    )
