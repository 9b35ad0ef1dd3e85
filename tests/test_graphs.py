"""Test graph algorithms and ordered operators against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from claimstrata.operators import graphs
from claimstrata.operators.communities import find_communities
from claimstrata.operators.components import connected_components
from claimstrata.operators.frames import create_literal_df
from claimstrata.operators.graphs import Graph
from claimstrata.operators.ordered import with_previous
from claimstrata.operators.pagerank import pagerank
from claimstrata.queries.providers import provider_communities, provider_referral_rank
from claimstrata.session import session_options
from claimstrata.sources.scratch import ScratchDir
from tests.support import (
    assert_same_rows,
    expected_records,
    plan_of,
    to_records,
    rows_of,
)


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


def build_graph(spark, scratch, weights: Counter) -> Graph:
    edges = [(*edge, weight) for edge, weight in weights.items()]
    return Graph.of(
        create_literal_df(spark, edges, "source string, target string, weight bigint"),
        scratch,
    )


def count_transfers(data_dir: str) -> Counter:
    claims = expected_records("clean_claims", data_dir)
    visits = sorted(
        {
            (row.member_id, row.service_date, row.provider_id)
            for row in claims
            if row.service_date
        }
    )
    return Counter(
        (source, target)
        for (member, day, source), (next_member, next_day, target) in pairwise(visits)
        if member == next_member and source != target and (next_day - day).days <= 30
    )


def solve_pagerank(weights: Counter) -> dict[str, float]:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks.tolist(), strict=True))


def test_with_previous_handles_small_groups_and_hot_key_across_range_partitions(
    spark, nothing_fits, scratch
):
    records = [("hot" if step % 2 else f"g{step % 50}", step) for step in range(400)]
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = with_previous(
            create_literal_df(spark, records * 2, "id string, step int"),
            "id",
            ["step"],
            scratch,
        )
    adjacent_pairs = pairwise([(None, None), *sorted(records)])
    expected = [
        (group, step, prev_step if group == prev_group else None)
        for (prev_group, prev_step), (group, step) in adjacent_pairs
    ]
    assert_same_rows(
        actual.selectExpr("id", "step", "previous.step AS before"), expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, scratch):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *[(199, leaf) for leaf in range(100, 199)],
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = (
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in range(101, 200)]
        + [(301, 300)]
    )
    assert_same_rows(
        connected_components(create_literal_df(spark, edges, "a int, b int"), scratch),
        expected,
    )


def test_pagerank_without_broadcasts_handles_hubs_cycles_and_dangling_nodes(
    spark, nothing_fits, scratch
):
    weights = Counter({(f"leaf{i}", "hub"): i + 1 for i in range(20)})
    weights.update({("hub", "a"): 3, ("hub", "end"): 1, ("a", "b"): 1, ("b", "a"): 1})
    assert_same_rows(
        pagerank(build_graph(spark, scratch, weights), scratch),
        solve_pagerank(weights).items(),
        1e-9,
    )


def test_referral_rank_matches_closed_form_pagerank(spark, small_book, odd_book):
    for data_dir in (small_book, odd_book):
        weights, sent, received = count_transfers(data_dir), Counter(), Counter()
        for (source, target), weight in weights.items():
            sent[source] += weight
            received[target] += weight
        expected = [
            (node, received[node], sent[node], rank)
            for node, rank in solve_pagerank(weights).items()
        ]
        assert_same_rows(provider_referral_rank(spark, data_dir), expected, 1e-9)


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_planted_communities_despite_shared_hub(
    spark, scratch, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_fits")
    groups = [[f"{group}{i}" for i in range(7)] for group in "abcd"]
    weights = Counter({edge: 3 for group in groups for edge in combinations(group, 2)})
    weights.update({(node, "hub"): 4 for group in groups for node in group})
    labels = dict(
        rows_of(find_communities(build_graph(spark, scratch, weights), scratch))
    )
    assert [len({labels[node] for node in group}) for group in groups] == [1, 1, 1, 1]
    assert len({labels[group[0]] for group in groups}) == 4


def test_provider_communities_have_high_modularity(spark, medium_book):
    weights = count_transfers(medium_book)
    actual = to_records(provider_communities(spark, medium_book))
    labels = {row.provider_id: row.community_id for row in actual}
    assert len(actual) == len(labels) and set(labels) == {
        node for edge in weights for node in edge
    }
    internal_weight = sum(
        weight
        for (source, target), weight in weights.items()
        if labels[source] == labels[target]
    )
    assert sum(row.internal_transfers for row in actual) == 2 * internal_weight
    volumes = Counter()
    sizes = Counter(labels.values())
    for row in actual:
        volumes[row.community_id] += row.transfers
        assert (
            row.community_id <= row.provider_id
            and row.community_size == sizes[row.community_id]
        )
    random_baseline = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert internal_weight / weights.total() - random_baseline > 0.3


@pytest.mark.parametrize("query", [provider_referral_rank, provider_communities])
def test_empty_input_returns_no_providers(spark, empty_book, query):
    assert rows_of(query(spark, empty_book)) == []


def test_large_graph_traversal_does_not_broadcast_values_or_shuffle_edges(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 100)
    graph = build_graph(
        spark, scratch, Counter({(str(i), str(i + 1)): 1 for i in range(20)})
    )
    with graph.walking(graph.edges, scratch) as join_edges:
        joined = join_edges(graph.nodes.selectExpr("node AS source", "name"))
        plan = plan_of(joined)
        assert joined.count() == 20
    assert "Broadcast" not in plan and not re.search(
        r"hashpartitioning.*ENSURE_REQUIREMENTS", plan
    )
