"""Tests for publishing reports partitioned by month."""

from __future__ import annotations

import pytest

from tests.builders import make_df, values
from tillhouse.plans.extract import publish_months, published_folders, read_published

SCHEMA = "year_month int, note string"


def test_partial_refresh_leaves_other_months_unchanged(spark, tmp_path):
    path = str(tmp_path)
    publish_months(
        make_df(spark, SCHEMA, [(202501, "old"), (202502, "old"), (202503, "old")]),
        path,
    )
    original_folders = published_folders(spark, path)
    snapshot_df = read_published(spark, path)

    publish_months(
        make_df(spark, SCHEMA, [(202501, "new"), (202502, "new")]),
        path,
        [202502, 202503],
    )
    assert values(read_published(spark, path)) == [(202501, "old"), (202502, "new")]
    assert published_folders(spark, path)[202501] == original_folders[202501]
    assert values(snapshot_df, "note") == [("old",)] * 3


def test_empty_report_can_be_published_and_read(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish_months(make_df(spark, SCHEMA, []), str(tmp_path))
    assert values(read_published(spark, str(tmp_path)), "note") == []
