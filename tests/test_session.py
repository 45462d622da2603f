"""Shared working folders come from the session's checkpoint folder."""

from __future__ import annotations

from surveyframe.session import RECOMMENDED_CONF, checkpoint_root, work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "bounds"), work_dir(spark, "bounds")
    assert first != second
    assert first.startswith(root + "/") and second.startswith(root + "/")


def test_recommended_settings_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.ansi.enabled", "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == RECOMMENDED_CONF[key]
