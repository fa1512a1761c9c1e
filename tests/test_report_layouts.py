"""Test report schemas and keys. Report values are covered by the tests of the underlying jobs."""

from unittest.mock import patch

import pytest

from studytide.columns import CATEGORY, GRAIN, LEVEL
from studytide.plans.cube import queries as cube
from studytide.plans.studies import queries as studies
from studytide.plans.warehouse import queries as warehouse
from studytide.sources.tables import Workspace
from tests.layouts import run_report
from tests.support import assert_same_rows_on_expected_columns, run_sql

REPORTS = [
    cube.train_engagement_models,
    cube.retrain_and_relabel,
    studies.category_classifier,
    studies.yearly_space_segments,
    studies.environment_segments,
    studies.per_level_segments,
    studies.per_level_segment_profiles,
    studies.approx_feature_quartiles,
    warehouse.warehouse_hierarchy_load,
    warehouse.warehouse_interaction_load,
]


@pytest.mark.parametrize("report", REPORTS)
def test_report_has_expected_schema_and_keys(spark, awkward_dir, report):
    run_report(report, spark, awkward_dir)


def test_relabelled_rows_are_stored_with_cluster_labels(spark, awkward_dir, workspace):
    with patch.object(Workspace, "scratch", return_value=workspace):
        clusters = studies.rule_labels_by_rank_sum(spark, awkward_dir)
    reference_sql = f"select row_id, label from engagement_history join clusters using ({LEVEL}, {GRAIN}, {CATEGORY})"
    assert_same_rows_on_expected_columns(
        workspace.table("relabelled").read(),
        run_sql(awkward_dir, reference_sql, clusters=clusters),
    )
