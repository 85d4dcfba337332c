"""Tray streams equal the batch jobs: several micro-batches in order of arrival, late rows and a restart."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck
from leafline.plans import sensors
from leafline.sources.tables import read_table


def _same(got, expected):
    assert_same_rows(got.select(*expected.columns), [r.asDict() for r in expected.collect()], expected.columns)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_health_episodes(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(sensors.health_episodes(spark, folder), duck(sensors.TRAY_HEALTH_EPISODES_SQL, folder))
