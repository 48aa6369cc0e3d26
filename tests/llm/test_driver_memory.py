import pytest

import corpus_pipeline
from rostersift.llm import driver_memory
from rostersift.llm.driver_memory import (
    EXPLAIN_MODE_SETTING,
    lean_driver,
    trim_native_heap,
)
from tests.llm.support import create_documents_df
from tests.support.frames import executions, settings


@pytest.fixture
def default_plans(spark):
    """Unset the session's explain mode for the duration of the test."""
    with settings(spark, {EXPLAIN_MODE_SETTING: "formatted"}):
        spark.conf.unset(EXPLAIN_MODE_SETTING)
        yield


def test_stage_records_compact_plans_and_releases_memory(
    spark, default_plans, monkeypatch
):
    trim_calls = []
    monkeypatch.setattr(driver_memory, "trim_native_heap", trim_calls.append)
    with executions(spark) as sql_executions:
        deduplicated_df = corpus_pipeline.keep_one_of_each_group(
            spark, create_documents_df(spark, ["a", "a", "b"]), ""
        )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    assert sql_executions and not any(
        "\nArguments: " in execution.plan for execution in sql_executions
    )
    assert trim_calls == [spark, spark]
    assert spark.conf.get(EXPLAIN_MODE_SETTING, None) is None


def test_trim_native_heap_succeeds(spark):
    assert trim_native_heap(spark)


def test_preserves_explicit_explain_mode(spark):
    with settings(spark, {EXPLAIN_MODE_SETTING: "extended"}):
        with lean_driver(spark):
            assert spark.conf.get(EXPLAIN_MODE_SETTING) == "extended"
        assert spark.conf.get(EXPLAIN_MODE_SETTING) == "extended"


def test_restores_session_config_on_failure(spark, default_plans):
    with pytest.raises(OSError), lean_driver(spark):
        raise OSError("disk full")
    assert spark.conf.get(EXPLAIN_MODE_SETTING, None) is None
