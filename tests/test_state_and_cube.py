"""The current-state table and the dashboard's stored counts."""

import os

import pytest

from staylens.operators.state_table import StateTable
from staylens.plans import dashboard, dashboard_cube
from tests.oracle import assert_matches_sql


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def folders(root):
    return [name for name in os.listdir(root) if name.startswith("part-")] + os.listdir(os.path.join(root, "versions"))


def test_cube_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(dashboard_cube.dashboard_count_cube(spark, folder), dashboard_cube.DASHBOARD_COUNT_CUBE_SQL, folder)


@pytest.mark.parametrize("selection", [
    dashboard.Selection(), dashboard.Selection(months=("June", "July")),
    dashboard.Selection(months=("June",), room_types=("Private room",)), dashboard.Selection(districts=("nowhere",)),
])
def test_selections_need_only_the_cube(spark, odd, selection):
    cube = dashboard_cube.dashboard_count_cube(spark, odd)
    got, expected = dashboard_cube.cube_kpis(cube, selection).first(), dashboard.dashboard_kpis(spark, odd, selection).first()
    assert got == expected
    assert same_rows(dashboard_cube.cube_price_histogram(cube, selection), dashboard.dashboard_price_histogram(spark, odd, selection))
    assert same_rows(dashboard_cube.cube_selection_panels(cube, selection), dashboard.dashboard_selection_panels(spark, odd, selection))


def test_readers_keep_their_version_during_a_merge(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/listings_raw.parquet")
    table = StateTable(spark, scratch)
    table.apply(raw.where("id % 2 = 0"))
    table.apply(raw.where("id % 2 = 1"))
    reader = table.rows()
    expected = reader.collect()
    table.merge()
    assert sorted(reader.collect(), key=str) == sorted(expected, key=str) == sorted(table.rows().collect(), key=str)


def test_stopped_merge_changes_nothing(spark, odd, scratch, monkeypatch):
    raw = spark.read.parquet(f"{odd}/listings_raw.parquet")
    table = StateTable(spark, scratch)
    table.apply(raw.where("id % 2 = 0"))
    table.apply(raw)
    expected = table.rows().collect()

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(table, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            table.merge()
    assert sorted(table.rows().collect(), key=str) == sorted(expected, key=str)
    table.merge()
    assert sorted(table.rows().collect(), key=str) == sorted(expected, key=str)


def test_empty_table(spark, scratch):
    table = StateTable(spark, os.path.join(scratch, "none"))
    assert table.rows().isEmpty() and table.log().isEmpty()
    table.merge()
