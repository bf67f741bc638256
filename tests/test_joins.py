"""Test salted, point-in-box and nearest-neighbour joins against naive implementations."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from sunloam.operators.boxes import join_points_to_boxes
from sunloam.operators.lookup import salted_join
from sunloam.operators.neighbours import nearest_neighbours
from tests.compare import assert_results_equal, settings_of


@pytest.fixture
def skewed(frame):
    rows = [(i, [0, 0, None, i % 50][i % 4]) for i in range(2000)]
    lookup_rows = [
        (0, "hot"),
        (0, "hot again"),
        (None, "null"),
        *((key, "cold") for key in range(1, 9)),
    ]
    return frame("id long, key long", rows), frame(
        "key long, label string", lookup_rows
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed
    salted_df = salted_join(
        skewed_df, lookup_df, ["key"], ["id"], how, rows_per_task=10
    )
    assert_results_equal(salted_df, skewed_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_of(spark, shuffle_join_conf):
        joined_df = salted_join(*skewed, ["key"], ["id"], "left", rows_per_task=10)
        key_partitions = (
            joined_df.groupBy("key", spark_partition_id()).count().collect()
        )
    assert (
        sum(row.key == 0 for row in key_partitions)
        == sum(row.key is None for row in key_partitions)
        == 8
    )


def test_point_in_box_join_matches_brute_force(frame):
    rng = random.Random(5)
    values = [None, -400.0, -1.0, -0.5, -0.1, 0.0, 0.3, 0.5, 1.7, 95.0, 999.0]
    points = list(product(values, repeat=2))
    boxes = [(box_id, *rng.choices(values[:9], k=4)) for box_id in range(40)]
    boxes.append((40, 90.5, 1e300, 361.0, 1e300))
    joined_df = join_points_to_boxes(
        frame("lat double, lon double", points),
        frame(
            "id long, lat_min double, lat_max double, lon_min double, lon_max double",
            boxes,
        ),
        ["id"],
    )
    assert sorted(joined_df.select("id", "lat", "lon").collect()) == sorted(
        (box_id, lat, lon)
        for (box_id, *box), (lat, lon) in product(boxes, points)
        if None not in (*box, lat, lon)
        and box[0] <= lat <= box[1]
        and box[2] <= lon <= box[3]
    )


@pytest.mark.parametrize(
    ("size", "leaf_size"), [(900, 40), (60, 2), (4, 512), (1, 512)]
)
def test_nearest_neighbours_match_brute_force(frame, size, leaf_size):
    vectors = np.random.default_rng(6).normal(size=(size, 3))
    vectors[: size // 3] = vectors[0]
    vectors[-size // 3 :] = vectors[-size // 3 :].round()
    points_df = frame(
        "id long, x double, y double, z double", zip(range(size), *vectors.T)
    )
    rows = nearest_neighbours(
        points_df, ["id"], ["x", "y", "z"], 5, leaf_size
    ).collect()

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [np.inf] * size
    )
    ranks = range(1, min(5, size - 1) + 1)
    assert sorted((row.id, row.rank) for row in rows) == list(
        product(range(size), ranks)
    )
    assert len({(row.id, row.other_id) for row in rows}) == len(rows)
    for row in rows:
        assert row.distance == pytest.approx(distances[row.id, row.other_id])
        assert row.distance == pytest.approx(np.sort(distances[row.id])[row.rank - 1])
