"""The friendship model: rows and labels against SQL, quality beside NDCC, and features free of held-out friendships."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.ml import PipelineModel

from sociable.operators.link_model import FEATURES, link_probability, pair_features, train_link_model
from sociable.plans import link_model
from sociable.session import output_dir
from sociable.sources.sinks import current_result
from tests.conftest import data_root
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pairs_labels_and_quality(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = link_model.link_classifier_job(spark, path)
    assert rows.where("probability is null or probability not between 0 and 1").count() == 0
    assert_matches(rows.drop("probability"), duck(path), link_model.LINK_MODEL_PAIRS_SQL)
    out = current_result(spark, output_dir(spark, "link_model", path))
    areas = {r.method: r for r in spark.read.parquet(f"{out}/auc").collect()}
    if areas and areas["model"].positives >= 100:
        assert areas["model"].auc >= areas["ndcc"].auc - 0.02
        assert len(PipelineModel.load(f"{out}/model").stages) == 2


def test_a_known_friendship_is_described_as_if_it_were_missing(spark):
    rnd = random.Random(5)
    edges = [pair for pair in itertools.combinations(range(24), 2) if rnd.random() < 0.25]
    members = spark.createDataFrame([(i, i % 2) for i in range(24)], "id long, community long")

    def described(known):
        found = pair_features(members, spark.createDataFrame(known, "src long, dst long")).collect()
        return {(r.src, r.dst): [r[name] for name in FEATURES if name != "size"] for r in found}

    every = described(edges)
    assert len(every) == 2 * 12 * 11 // 2
    for pair in [e for e in edges if e[0] % 2 == e[1] % 2][:3]:
        assert described([e for e in edges if e != pair])[pair] == pytest.approx(every[pair])


def test_nothing_to_learn_from(spark):
    members = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "id long, community long")
    pairs = pair_features(members, spark.createDataFrame([], "src long, dst long"))
    model = train_link_model(pairs)
    assert model is None
    assert [r.probability for r in link_probability(model, pairs).collect()] == [0.0] * 3


def test_pairs_are_joined_once(spark):
    """What is known about members travels with them; only what is known about pairs is joined with the pairs."""
    members = spark.createDataFrame([(i, i % 2, i / 4) for i in range(12)], "id long, community long, s double")
    known = spark.createDataFrame([(0, 2), (0, 4), (2, 4), (1, 3), (3, 4)], "src long, dst long")
    pairs = pair_features(members, known, "s")
    assert {(r.src, r.dst): r.score for r in pairs.collect()} == {(a, b): (a + b) / 4 for a, b in itertools.combinations(range(12), 2) if (a - b) % 2 == 0}
    plan = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = {i: len(line) - len(line.lstrip(" :+-")) for i, line in enumerate(plan) if "Join " in line}
    made = next(i for i in depth if "_bi" in plan[i])
    assert len([i for i in depth if i < made and depth[i] < depth[made]]) == 1
