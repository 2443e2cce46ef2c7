"""Session helpers: the shared folder and run folders."""

from __future__ import annotations

from harrier.session import new_run_dir, recommended_settings, shared_dir


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "q"), new_run_dir(spark, "q")
    assert a.startswith(f"{root}/harrier/q/") and a != b


def test_recommended_settings_scale_with_cores():
    small, big = recommended_settings(8), recommended_settings(8000)
    assert small["spark.sql.adaptive.enabled"] == "true"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(big["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"])
