from pathlib import Path
from types import SimpleNamespace

import pytest

from eventpipe.scratch import Workspace, cached, materialize, create_scratch_folder
from eventpipe.session import default_settings
from tests.support import QUERIES, get_query_plan, collect_tuples


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())
    assert sorted(collect_tuples(df)) == [(0,), (1,), (2,)]
    assert "Range" not in get_query_plan(df)


def test_workspace_is_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), Workspace(spark, "steps") as workspace:
        file = Path(
            workspace.store(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file:")
        )
        assert file.exists()
        raise InterruptedError
    assert not file.parent.exists()


@pytest.mark.parametrize(
    "name",
    [
        "repost_clusters",
        "related_pins",
        "tag_importance",
        "tag_pair_affinity",
        "predict_missing_category",
    ],
)
def test_query_retains_only_the_table_backing_its_result(spark, odd_data, name):
    scratch_root = Path(
        create_scratch_folder(spark, "probe").uri().removeprefix("file:")
    ).parent
    existing_markers = set(scratch_root.rglob("_SUCCESS"))
    QUERIES[name](spark, odd_data).count()
    assert len(set(scratch_root.rglob("_SUCCESS")) - existing_markers) == 1


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_cached_unpersists_on_failure(spark):
    df = spark.range(5)
    with pytest.raises(InterruptedError), cached(df):
        assert df.is_cached
        raise InterruptedError
    assert not df.is_cached


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
