import pytest

from studytide.cli import main
from studytide.columns import CATEGORY, LEVEL, UNDEFINED_CATEGORY
from studytide.plans.activity.sql import metric_rows_sql
from studytide.plans.cube.config import Configuration, Job
from studytide.plans.cube.sql import cube_input_sql
from studytide.plans.discussions.sql import USER_WALL_POSTS
from studytide.session import setting
from studytide.streaming.sql import STREAM_FIRST_SUBMISSIONS
from tests.support import (
    to_pandas,
    assert_same_rows_on_expected_columns,
    assert_same_rows,
    run_sql,
)


@pytest.fixture
def run(spark, workspace):
    """Yield a CLI runner for the test workspace and restore the session time zone on teardown."""
    timezone_key = "spark.sql.session.timeZone"
    with setting(spark, timezone_key, spark.conf.get(timezone_key)):
        yield lambda command: main([*command.split(), "--workspace", workspace.root])


def test_configure_classify_and_lookup(run, workspace, awkward_dir, capsys):
    run("configure --tenant norte --level CRS --grain YEAR --start 2021-01-01")
    run(f"classify --sources {awkward_dir} --run-date 2022-01-02")
    assert "norte|        2022-01-02" in capsys.readouterr().out
    run(
        "lookup --tenant norte --level CRS --grain YEAR --environment-id -1 --save-as found"
    )
    expected_sql = f"""
        select user_id, course_id, data_inicio, posts_amount from {cube_input_sql("YEAR", ["CRS"], start="2021-01-01")}
        where cliente = 'norte' and environment_id = -1
    """
    assert_same_rows_on_expected_columns(
        workspace.table("found").read(), run_sql(awkward_dir, expected_sql)
    )


def test_relabel_trains_for_new_level_but_not_for_renamed_label(
    run, workspace, awkward_dir
):
    run("configure --level ENV CRS --grain WEEK")
    run(
        "edit --switch-off CRS --change-grain WEEK YEAR --range 2020-01-01 2020-12-31 --add-label 5 fifth"
    )
    settings = Configuration(workspace).load()
    assert (settings.jobs, settings.end.year) == ((Job.of("ENV", "YEAR"),), 2020)
    run(f"retrain --sources {awkward_dir}")
    run("edit --rename-label 1 best")
    run(f"relabel --sources {awkward_dir}")
    assert {"best", "fifth"} < set(
        to_pandas(workspace.table(settings.mapping_table).read())[CATEGORY]
    )
    assert workspace.table("models").version().number == 1

    run("edit --switch-on CRS")
    run(f"relabel --sources {awkward_dir}")
    run(f"classify --sources {awkward_dir}")
    cube = to_pandas(workspace.table(settings.cube_table).read())
    assert set(cube[LEVEL]) == {"ENV", "CRS"} and UNDEFINED_CATEGORY not in set(
        cube[CATEGORY]
    )


def test_preview_preserves_active_models_and_unused_lists_old_folders(
    run, workspace, awkward_dir
):
    run("configure --level SPA --grain YEAR")
    run("edit --change-source SPA counted_once")
    run(f"retrain --sources {awkward_dir}")
    run(f"preview-retraining --sources {awkward_dir} --save-as impact")
    impact = to_pandas(workspace.table("impact").read())
    assert impact.pair_rows.sum() > 0 == impact.pair_rows[impact.changed].sum()
    assert workspace.table("models").version().number == 1

    run("unused config/jobs --keep-versions 1 --save-as old")
    (folder,) = to_pandas(workspace.table("old").read()).folder
    assert folder.endswith(workspace.table("config/jobs").version(1).folders[0])


def test_merge_and_stream_of_same_results_can_share_workspace(
    run, workspace, replicas, awkward_dir, tmp_path
):
    replicas["results"].write.parquet(str(tmp_path / "landing"))
    run(f"merge first-submissions --load 1 --sources {awkward_dir}")
    run(
        f"stream first-submissions --landing {tmp_path / 'landing'} --sources {awkward_dir} --save-as counts"
    )
    assert_same_rows(
        workspace.table("counts").read(), run_sql(awkward_dir, STREAM_FIRST_SUBMISSIONS)
    )


def test_runs_report_by_name(run, workspace, awkward_dir):
    run(f"report user_wall_posts --sources {awkward_dir} --save-as walls")
    assert_same_rows(
        workspace.table("walls").read(), run_sql(awkward_dir, USER_WALL_POSTS)
    )


def test_measure(run, workspace, awkward_dir):
    run(
        f"measure engagement --sources {awkward_dir} --all-users --level ENV --grain SEMESTER --save-as totals"
    )
    expected = run_sql(
        awkward_dir, f"from {metric_rows_sql('SEMESTER', ['ENV'], by_user=False)}"
    )
    assert_same_rows(workspace.table("totals").read(), expected)


def test_sorted_flag_orders_performance_by_rate_descending(run, workspace, awkward_dir):
    run(
        f"measure performance --sources {awkward_dir} --level ENV --grain YEAR --sorted --save-as rates"
    )
    files = sorted(workspace.table("rates").read().inputFiles())
    rates = [
        row.performance_rate
        for path in files
        for row in workspace.spark.read.parquet(path).collect()
    ]
    assert rates == sorted(rates, reverse=True) and rates[0] > rates[-1]


def test_rejects_unknown_level(run):
    with pytest.raises(SystemExit):
        run("configure --level WORLD")
