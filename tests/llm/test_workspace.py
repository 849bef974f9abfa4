"""Test the Spark settings that are temporarily enabled while an operator's steps run."""

from pyspark import cloudpickle

from pageloom.llm.workspace import _running_steps, settle

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_settings_are_restored_only_after_last_overlapping_step_exits(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    steps = [_running_steps.step(session), _running_steps.step(session)]
    observed = []
    for step in steps:
        step.__enter__()
    for step in steps:
        step.__exit__(None, None, None)
        observed.append(session.conf.get(SHUFFLE_CLEANUP_SETTING))
    assert observed == ["true", "false"]


def test_task_code_is_picklable_while_step_is_running(spark):
    with _running_steps.step(spark):
        assert callable(cloudpickle.loads(cloudpickle.dumps(settle)))
