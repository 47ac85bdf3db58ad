"""Recall of recommendations on held-out friendships, against SQL."""

from __future__ import annotations

import os

import pytest

from sociable.plans import backtest
from tests.conftest import data_root
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_recall_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_matches(backtest.recommendation_backtest_job(spark, path), duck(path), backtest.RECOMMENDATION_RECALL_SQL)
