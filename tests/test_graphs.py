"""Test graph and similarity operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from mixledger.operators.communities import modularity_communities
from mixledger.operators.components import connected_components
from mixledger.operators.frames import create_literal_df
from mixledger.operators.groups import (
    deduplicate_groups,
    build_neighbour_channels,
    count_neighbours,
)
from mixledger.operators.label_spreading import spread_labels
from mixledger.operators.set_similarity import by_minhash_bands, find_similar_pairs
from mixledger.queries import network
from mixledger.runtime import materialized
from tests.builders import collect_sorted
from tests.comparison import run_duckdb


def make_memberships_df(spark, groups):
    rows = [
        (str(group_id), member)
        for group_id, group in enumerate(groups)
        for member in group
    ]
    return create_literal_df(spark, rows, "group string, member string")


def compute_pair_weights(data_dir, table, group_col, member_col):
    groups = run_duckdb(
        data_dir, f"SELECT list({member_col}) FROM {table} GROUP BY {group_col}"
    )[0].to_pylist()
    return Counter(pair for members in groups for pair in permutations(members, 2))


def assert_locally_optimal(weights, community_by_node):
    """Assert that communities are connected, labelled by their smallest node, and locally optimal."""
    total_weight = weights.total()
    strength = Counter()
    volume = Counter()
    weight_to_community = Counter()
    weight_between = Counter()
    internal_neighbours = defaultdict(set)
    for (node, neighbour), weight in weights.items():
        strength[node] += weight / total_weight
        volume[community_by_node[node]] += weight / total_weight
        weight_to_community[node, community_by_node[neighbour]] += weight / total_weight
        weight_between[community_by_node[node], community_by_node[neighbour]] += (
            weight / total_weight
        )
        if community_by_node[node] == community_by_node[neighbour]:
            internal_neighbours[node].add(neighbour)
    for label in set(community_by_node.values()):
        visited = {label}
        while (
            frontier := set().union(*(internal_neighbours[node] for node in visited))
            - visited
        ):
            visited |= frontier
        assert visited == {
            node for node, community in community_by_node.items() if community == label
        }
        assert label == min(visited)
    for (node, target), weight in weight_to_community.items():
        source = community_by_node[node]
        node_strength = strength[node]
        gain = (
            weight
            - weight_to_community[node, source]
            - node_strength * (volume[target] - volume[source] + node_strength)
        )
        assert target == source or 2 * gain <= 1e-4
    for (source, target), weight in weight_between.items():
        assert (
            source == target or 2 * (weight - volume[source] * volume[target]) <= 1e-4
        )


def test_connected_components_handles_long_shuffled_chain(spark):
    chain = [f"n{i:03}" for i in range(150)]
    random.Random(1).shuffle(chain)
    components_df = connected_components(
        make_memberships_df(spark, [*pairwise(chain), "xyz", "w"])
    )
    expected = [(node, "n000", 150) for node in chain] + [(n, "x", 3) for n in "xyz"]
    assert collect_sorted(components_df, "member", "component", "size") == sorted(
        [*expected, ("w", "w", 1)]
    )


def test_large_duplicate_groups_are_not_expanded_into_pairs(spark):
    large_group = [f"singer{i}" for i in range(3_000)]
    groups_df = deduplicate_groups(
        make_memberships_df(
            spark, [large_group, large_group, ["singer1", "singer2", "guest"]]
        )
    )
    assert build_neighbour_channels(groups_df).count() < 4 * len(large_group)
    degrees = dict(collect_sorted(count_neighbours(groups_df)))
    assert (degrees["singer0"], degrees["singer1"], degrees["guest"]) == (
        2_999,
        3_000,
        2,
    )


def test_large_near_duplicate_groups_are_not_expanded_into_pairs(spark):
    # Pairwise expansion would produce 900 million rows, and the duets give every singer
    # a distinct set of group memberships.
    large_group = [f"singer{i}" for i in range(30_000)]
    duets = [[singer, f"friend of {singer}"] for singer in large_group]
    groups_df = materialized(
        deduplicate_groups(
            make_memberships_df(spark, [large_group, [*large_group[1:], "new"], *duets])
        )
    )
    degrees = dict(collect_sorted(count_neighbours(groups_df)))
    assert (degrees["singer0"], degrees["singer1"], degrees["new"]) == (
        30_000,
        30_001,
        29_999,
    )


def test_label_propagates_along_long_chain(spark):
    chain = [f"n{i:02}" for i in range(31)]
    seeds_df = create_literal_df(
        spark, [(chain[0], "folk")], "member string, label string"
    )
    unlabelled_df = create_literal_df(spark, zip(chain[1:]), "member string")
    labelled_df = spread_labels(
        deduplicate_groups(make_memberships_df(spark, pairwise(chain))),
        seeds_df,
        unlabelled_df,
    )
    assert collect_sorted(labelled_df) == [
        (member, "folk", hops) for hops, member in enumerate(chain) if hops
    ]


def test_labels_propagate_by_majority_vote_of_distinct_neighbours(spark):
    memberships_df = make_memberships_df(
        spark, ["ax", "axq", "axr", "bx", "cx", "xy", "yz", "at", "bt", "uv"]
    )
    seeds_df = create_literal_df(
        spark,
        [("a", "folk"), ("b", "rock"), ("c", "rock")],
        "member string, label string",
    )
    unlabelled_df = create_literal_df(spark, "qrtuvxyz", "member string")
    assert collect_sorted(
        spread_labels(deduplicate_groups(memberships_df), seeds_df, unlabelled_df)
    ) == [
        ("q", "folk", 1),
        ("r", "folk", 1),
        ("t", "folk", 1),
        ("x", "rock", 1),
        ("y", "rock", 2),
        ("z", "rock", 3),
    ]


def test_influence_is_within_one_percent_of_exact_solution(spark, data_dir):
    weights = compute_pair_weights(
        data_dir, "dim_track_artists", "track_id", "track_artist_id"
    )
    artist_index = {
        artist: i for i, artist in enumerate({artist for artist, _ in weights})
    }
    adjacency = np.zeros((len(artist_index), len(artist_index)))
    for (source, target), weight in weights.items():
        adjacency[artist_index[source], artist_index[target]] = weight
    exact_scores = np.linalg.solve(
        np.eye(len(artist_index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(artist_index), 0.15),
    )
    actual = network.artist_influence_rank(spark, data_dir).collect()
    assert sorted(row.artist_id for row in actual) == sorted(artist_index)
    for row in actual:
        assert row.collaborators == np.count_nonzero(
            adjacency[artist_index[row.artist_id]]
        )
        assert row.influence == pytest.approx(
            exact_scores[artist_index[row.artist_id]], rel=0.01
        )


def test_genre_communities_are_locally_optimal(spark, data_dir):
    weights = compute_pair_weights(
        data_dir, "dim_artist_genres", "artist_id", "artist_genre"
    )
    genres = run_duckdb(
        data_dir, "SELECT DISTINCT artist_genre FROM dim_artist_genres"
    )[0].to_pylist()
    actual = network.genre_communities(spark, data_dir).collect()
    strength = dict.fromkeys(genres, 0)
    for (genre, _), weight in weights.items():
        strength[genre] += weight
    assert sorted((row.genre, row.link_weight) for row in actual) == sorted(
        strength.items()
    )
    assert_locally_optimal(weights, {row.genre: row.community for row in actual})


def test_cliques_joined_by_single_edges_form_separate_communities(spark):
    cliques = ["abcd", "efgh", "ijkl", "de", "hi"]
    weights = Counter(pair for clique in cliques for pair in permutations(clique, 2))
    edges_df = create_literal_df(
        spark,
        [(*pair, n) for pair, n in weights.items()],
        "node string, other string, weight long",
    )
    community_by_node = dict(
        collect_sorted(modularity_communities(edges_df), "node", "community")
    )
    assert_locally_optimal(weights, community_by_node)
    assert set(community_by_node.values()) == {"a", "e", "i"}


def test_communities_are_locally_optimal_with_one_dominant_community(spark):
    cliques = [*(("hub", f"spoke{i}") for i in range(600)), "abc", "de", ("hub", "a")]
    weights = Counter(pair for clique in cliques for pair in permutations(clique, 2))
    edges_df = create_literal_df(
        spark,
        [(*pair, n) for pair, n in weights.items()],
        "node string, other string, weight long",
    )
    community_by_node = dict(
        collect_sorted(modularity_communities(edges_df), "node", "community")
    )
    assert_locally_optimal(weights, community_by_node)
    assert max(Counter(community_by_node.values()).values()) > 500


def test_minhash_banding_prunes_candidates_with_high_recall(spark):
    rng = random.Random(4)
    sets = [rng.sample(range(500), 20) for _ in range(3_800)]
    sets += [
        [*members[:12], *rng.sample(sorted({*range(500)} - {*members}), 8)]
        for members in sets[:200]
    ]
    sets_df = create_literal_df(spark, enumerate(sets), "set int, members array<int>")
    candidates = set(collect_sorted(by_minhash_bands(sets_df, Fraction(2, 5))))
    assert len(candidates) < 0.01 * 4_000 * 3_999 / 2
    assert sum((i, 3_800 + i) in candidates for i in range(200)) >= 190


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(1, 2), Fraction(1)])
def test_similar_pairs_match_brute_force(spark, threshold):
    rng = random.Random(2)
    sets = {
        f"s{n:02}": {"hit", *rng.sample("abcdefghijklmn", n % 9)} for n in range(70)
    }
    sets |= {f"copy{n}": sets["s05"] for n in range(3)}
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    shuffled = [
        (set_id, rng.sample(sorted(members), len(members)))
        for set_id, members in sets.items()
    ]
    sets_df = create_literal_df(spark, shuffled, "id string, members array<string>")
    pairs_df = find_similar_pairs(sets_df, threshold)
    assert collect_sorted(pairs_df.drop("jaccard")) == sorted(expected, key=repr)
