"""Check components, co-occurrences and fuzzy matches against brute force on worst-case join inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from normalform.operators.components import connected_components
from normalform.operators.cooccurrence import find_cooccurring_pairs
from normalform.operators.spelling import find_one_edit_pairs
from tests import plain_python as plain
from tests.support import assert_same_rows


def test_connected_components_on_path_star_and_random_graphs(spark, like_a_cluster):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(600)] + [
        (1000, 1001 + n) for n in range(400)
    ]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(250)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        nodes_by_component[component].add(node)
    expected = plain.find_connected_components(edges)
    assert all(
        nodes == expected[component] for component, nodes in nodes_by_component.items()
    )
    assert sum(map(len, nodes_by_component.values())) == len(expected)


def find_repeated_player_pairs(memberships_df):
    return find_cooccurring_pairs(
        memberships_df, "team", "player", memberships_df.select("team").distinct()
    )


def test_cooccurring_pairs_across_group_sizes(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr("normalform.operators.cooccurrence.MEMBERS_PER_TILE", 8)
    rng = random.Random(8)
    teams = [
        rng.sample(range(150), size) for size in [90, 60, 40, *[12] * 10, *[3] * 60]
    ]
    teams += [rng.sample(range(200, 230), 27) for _ in range(8)]
    teams += [[0, 1, rng.randrange(2, 150)] for _ in range(100)]
    memberships = [
        (team, player) for team, players in enumerate(teams) for player in players
    ]
    pair_counts = Counter(
        pair for players in teams for pair in combinations(sorted(players), 2)
    )
    result = find_repeated_player_pairs(
        spark.createDataFrame(memberships * 2, "team int, player int")
    )
    assert_same_rows(
        result, [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    )


def test_cooccurrence_avoids_quadratic_blowup_on_skewed_keys(spark):
    ids_df = spark.range(1, 100_000)
    memberships_df = (
        ids_df.selectExpr("0L AS team", "id AS player")
        .union(ids_df.selectExpr("id", "id"))
        .union(ids_df.selectExpr("id", "0L"))
        .union(spark.createDataFrame([(-1, 5), (-1, 6)]))
    )
    assert_same_rows(find_repeated_player_pairs(memberships_df), [(5, 6, 2)])


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("padding", [0, 30, 200])
def test_one_edit_pairs_across_string_lengths(spark, like_a_cluster, padding):
    parts = product(["", "a", "𠇛"], repeat=4)
    padded = {
        a + "x" * padding + b + c + "y" * (padding + 1) + d for a, b, c, d in parts
    }
    values = sorted(padded | {"", "y"})
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame(list(zip(values)), "value string"), "value"
    )
    expected = [pair for pair in combinations(values, 2) if is_one_edit_apart(*pair)]
    assert_same_rows(pairs_df.select("a.value", "b.value"), expected)
