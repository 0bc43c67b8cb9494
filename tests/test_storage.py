from types import SimpleNamespace

import pytest

from clicktide import storage
from clicktide.runtime import is_local_mode, session_settings, get_shuffle_partitions
from tests.support import assert_rows


def make_fake_spark_session(master: str, settings: dict | None = None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings or {})


@pytest.mark.parametrize(
    "master, expected",
    [
        ("local", True),
        ("local[8,2]", True),
        ("local-cluster[2,1,1024]", False),
        ("yarn", False),
    ],
)
def test_detects_local_mode_from_master_url(master, expected):
    assert is_local_mode(make_fake_spark_session(master)) is expected


def test_cluster_requires_shared_dir_config():
    configured_spark = make_fake_spark_session(
        "yarn", {storage.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert storage.get_shared_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_dir(make_fake_spark_session("yarn"))


@pytest.mark.parametrize(
    "settings, expected",
    [
        ({}, 2),
        ({"spark.dynamicAllocation.enabled": "true"}, 200),
        ({"spark.sql.shuffle.partitions": "7"}, 7),
    ],
)
def test_shuffle_partitions_respect_dynamic_allocation_and_explicit_config(
    settings, expected
):
    conf = SimpleNamespace(get=lambda key, default="200": settings.get(key, default))
    assert (
        get_shuffle_partitions(
            SimpleNamespace(
                conf=conf, sparkContext=SimpleNamespace(defaultParallelism=2)
            )
        )
        == expected
    )


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert all(
        storage.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
