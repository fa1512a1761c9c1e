"""Expected schemas and unique keys for reports whose results cannot be fully reproduced in SQL."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studytide.plans.activity import queries as activity
from studytide.plans.cube import queries as cube
from studytide.plans.studies import queries as studies
from studytide.plans.warehouse import queries as warehouse
from studytide.sources.files import materialize
from tests.support import assert_schema_and_unique_key

REPORT_SCHEMAS = {
    cube.train_engagement_models: (
        """
        nivel_agregacao string, tipo_agregacao_data string, centroid_id int, feature string, training_rows bigint,
        feature_mean double, feature_stddev double, numerical_value double, cluster_rows bigint
        """,
        "nivel_agregacao tipo_agregacao_data centroid_id feature",
    ),
    cube.retrain_and_relabel: (
        """
        nivel_agregacao string, tipo_agregacao_data string, ranking int, categoria_engajamento string,
        training_rows bigint, centroid_id int, cluster_rows bigint, posts_amount double, post_replies_amount double,
        help_requests_amount double, help_request_replies_amount double, submitted_exercises double,
        engagement_score double
        """,
        "nivel_agregacao tipo_agregacao_data ranking",
    ),
    studies.category_classifier: (
        """
        row_id bigint, categoria_engajamento string, split string, predicted string
        """,
        "row_id",
    ),
    studies.yearly_space_segments: (
        """
        cliente string, user_id bigint, space_id bigint, period_start_date date, posts_amount bigint,
        post_replies_amount bigint, help_requests_amount bigint, help_request_replies_amount bigint,
        performance_rate double, filled_rate double, pc1 double, pc2 double, cluster_id int,
        categoria_engajamento string
        """,
        "cliente user_id space_id period_start_date",
    ),
    studies.environment_segments: (
        """
        cliente string, user_id bigint, environment_id bigint, copies bigint, posts_amount bigint,
        post_replies_amount bigint, help_requests_amount bigint, help_request_replies_amount bigint,
        performance_rate double, filled_rate double, pc1 double, pc2 double, cluster_id int,
        categoria_engajamento string
        """,
        "cliente user_id environment_id",
    ),
    studies.per_level_segments: (
        """
        cliente string, nivel_agregacao string, user_id bigint, environment_id bigint, course_id bigint,
        space_id bigint, period_start_date date, copies bigint, posts_amount bigint, post_replies_amount bigint,
        help_requests_amount bigint, help_request_replies_amount bigint, performance_rate double,
        filled_rate double, cluster_id int, categoria_engajamento string
        """,
        "cliente nivel_agregacao user_id environment_id course_id space_id period_start_date",
    ),
    studies.per_level_segment_profiles: (
        """
        nivel_agregacao string, cluster_id int, feature string, categoria_engajamento string, level_rows bigint,
        cluster_rows bigint, mean_value double, centre_value double, scaled_mean double
        """,
        "nivel_agregacao cluster_id feature",
    ),
    studies.approx_feature_quartiles: (
        """
        cliente string, nivel_agregacao string, feature string, percent int, value_count bigint, estimate double
        """,
        "cliente nivel_agregacao feature percent",
    ),
    warehouse.warehouse_hierarchy_load: (
        """
        source_table string, cliente string, id_origem bigint, outcome string, warehouse_id bigint,
        parent_warehouse_id bigint
        """,
        "source_table cliente id_origem",
    ),
    warehouse.warehouse_interaction_load: (
        """
        cliente string, id_origem bigint, interaction_type string, struct_interaction_type string,
        struct_interaction_id bigint, parent_state string, author_state string, warehouse_id bigint,
        parent_warehouse_id bigint, user_warehouse_id bigint, type_interaction_id bigint
        """,
        "cliente id_origem",
    ),
    activity.approx_active_users: (
        """
        client string, environment_id bigint, grain string, period_start date, source_rows bigint,
        active_users bigint
        """,
        "client environment_id grain period_start",
    ),
    cube.classify_engagement_cube: (
        """
        cliente string, nivel_agregacao string, tipo_agregacao_data string, data_inicio date, data_fim date,
        cube_rows bigint, posts_amount bigint, post_replies_amount bigint, help_requests_amount bigint,
        help_request_replies_amount bigint, assigned_exercises bigint, submitted_exercises bigint,
        rank1_rows bigint, rank2_rows bigint, rank3_rows bigint, rank4_rows bigint
        """,
        "cliente nivel_agregacao tipo_agregacao_data data_inicio",
    ),
    cube.config_edit_and_rerun: (
        """
        nivel_agregacao string, tipo_agregacao_data string, ranking int, label string, job_rows bigint,
        job_posts bigint, job_submitted bigint, label_rows bigint
        """,
        "nivel_agregacao tipo_agregacao_data ranking",
    ),
    cube.cube_from_job_sources: (
        """
        nivel_agregacao string, tipo_agregacao_data string, ranking int, source_name string,
        categoria_engajamento string, job_rows bigint, job_posts bigint, job_post_replies bigint,
        job_help_requests bigint, job_help_replies bigint, job_assigned bigint, job_submitted bigint,
        centre array<double>, label_rows bigint
        """,
        "nivel_agregacao tipo_agregacao_data ranking",
    ),
    cube.retraining_impact: (
        """
        nivel_agregacao string, tipo_agregacao_data string, current_label string, candidate_label string,
        changed boolean, current_training_rows bigint, scored_rows bigint, pair_rows bigint,
        current_centre array<double>, candidate_centre array<double>
        """,
        "nivel_agregacao tipo_agregacao_data current_label candidate_label",
    ),
    cube.quarterly_train_and_classify: (
        """
        cliente string, user_id bigint, environment_id bigint, course_id bigint, space_id bigint, subject_id bigint,
        lecture_id bigint, nivel_agregacao string, data_inicio date, posts_amount bigint,
        post_replies_amount bigint, help_requests_amount bigint, help_request_replies_amount bigint,
        assigned_exercises bigint, submitted_exercises bigint, copies bigint, centroid_id int,
        engagement_score double, categoria_engajamento string
        """,
        "cliente user_id nivel_agregacao environment_id course_id space_id subject_id lecture_id data_inicio",
    ),
    cube.mean_imputed_space_model: (
        """
        centroid_id int, feature string, training_rows bigint, imputed_rows bigint, feature_mean double,
        feature_stddev double, numerical_value double, original_value double, cluster_rows bigint
        """,
        "centroid_id feature",
    ),
    studies.cluster_count_sweep: (
        """
        k int, points bigint, centres array<array<double>>, wcss double, calinski_harabasz double,
        davies_bouldin double, silhouette double
        """,
        "k",
    ),
    studies.mixture_bic_sweep: (
        """
        k int, points bigint, free_parameters int, weights array<double>, means array<array<double>>,
        covariances array<array<double>>, log_likelihood double, bic double
        """,
        "k",
    ),
    studies.category_silhouette: (
        """
        nivel_agregacao string, categoria_engajamento string, points bigint, silhouette double
        """,
        "nivel_agregacao categoria_engajamento",
    ),
    studies.principal_component_loadings: (
        """
        nivel_agregacao string, component int, feature string, loading double, explained_variance_ratio double
        """,
        "nivel_agregacao component feature",
    ),
    studies.principal_component_scores: (
        """
        row_id bigint, nivel_agregacao string, categoria_engajamento string, pc1 double, pc2 double
        """,
        "row_id",
    ),
    studies.refine_centroids: (
        """
        nivel_agregacao string, categoria_engajamento string, posts_amount double, post_replies_amount double,
        help_requests_amount double, help_request_replies_amount double, assigned_exercises double,
        submitted_exercises double, cluster_rows bigint, kept_rows bigint
        """,
        "nivel_agregacao categoria_engajamento",
    ),
    studies.category_rule_tree: (
        """
        leaf int, lower_bounds array<double>, upper_bounds array<double>, rule_text string, predicted string,
        leaf_rows bigint, correct_rows bigint
        """,
        "leaf",
    ),
    studies.stratified_split: (
        """
        row_id bigint, categoria_engajamento string, category_rows bigint, split string
        """,
        "row_id",
    ),
    studies.minority_oversampling: (
        """
        categoria_engajamento string, sample_no bigint, base_row_id bigint, neighbour_row_id bigint, gap double,
        posts_amount double, post_replies_amount double, help_requests_amount double,
        help_request_replies_amount double, performance_rate double
        """,
        "categoria_engajamento sample_no",
    ),
    studies.forest_grid_search: (
        """
        trees int, max_depth int, min_leaf_rows int, training_rows bigint, validation_rows bigint,
        validation_accuracy double, chosen boolean
        """,
        "trees max_depth min_leaf_rows",
    ),
}


def run_report(
    report: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Materialize a report, validate its schema and key uniqueness, and return the result."""
    report_df = materialize(report(spark, data_dir), report.__name__)
    assert_schema_and_unique_key(report_df, *REPORT_SCHEMAS[report])
    return report_df
