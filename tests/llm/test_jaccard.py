from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from vitalspark.llm.components import connected_components
from vitalspark.llm.jaccard import regions
from vitalspark.llm.jaccard.join import JaccardJoin
from vitalspark.llm.jaccard.sets import shingle_set
from vitalspark.llm.jaccard.voronoi import JoinRule, RegionMember, join_region
from vitalspark.runtime import create_local_dataframe


def shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_similar_pairs(
    sets: dict[int, set], threshold: Fraction = Fraction(3, 4)
) -> dict[tuple, float]:
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def brute_force_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def tangled() -> dict[int, str]:
    """Near-duplicates around the threshold, a long similarity chain, and texts sharing a passage."""
    base_text = random_text(1, 120)
    chain_words = random_text(2, 500).split()
    shared_passage = random_text(3, 80)
    texts = [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(60)]
    texts += [
        " ".join(chain_words[start : start + 64])
        for start in range(0, 420, 7)
        if start != 210
    ]
    texts += [
        f"{shared_passage} {random_text(100 + seed, 5 + seed)}" for seed in range(30)
    ]
    texts += [random_text(200 + seed, 50) for seed in range(20)]
    return {index * 37 % 1009: text for index, text in enumerate(texts)}


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 60),
            st.integers(1, 24),
            st.sets(st.integers(0, 80), max_size=3),
        ),
        min_size=1,
        max_size=90,
    ),
    st.sampled_from([Fraction(3, 4), Fraction(9, 10), Fraction(1, 3), Fraction(1)]),
)
def test_recursive_splits_preserve_all_edges(set_specs, threshold):
    sets = {
        n: {*range(start, start + size), *extras}
        for n, (start, size, extras) in enumerate(set_specs)
    }
    members = [
        RegionMember(n, np.array(sorted(hashes), np.uint64), True, True)
        for n, hashes in sets.items()
    ]
    expected = brute_force_similar_pairs(sets, threshold)
    edges = join_region(members, JoinRule(threshold, spanning=False))
    assert {
        (min(a, b), max(a, b)): score for a, b, score in edges if a != b
    } == expected
    spanning_edges = join_region(members, JoinRule(threshold, spanning=True))
    assert brute_force_components(sets, spanning_edges) == brute_force_components(
        sets, expected
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 40),
            st.integers(12, 24),
            st.sampled_from([(True, False), (False, True), (True, True)]),
        ),
        min_size=20,
        max_size=70,
    ),
    st.sampled_from([Fraction(3, 4), Fraction(9, 10), Fraction(1, 3), Fraction(1)]),
)
def test_finds_all_similar_probe_resident_pairs_for_any_role_assignment(
    member_specs, threshold
):
    members = [
        RegionMember(n, np.arange(start, start + size, dtype=np.uint64), *roles)
        for n, (start, size, roles) in enumerate(member_specs)
    ]
    sets = {member.node: set(member.shingles.tolist()) for member in members}
    reference_pairs = brute_force_similar_pairs(sets, threshold)
    required_pairs = {
        (a, b)
        for a, b in reference_pairs
        if (members[a].probe and members[b].resident)
        or (members[b].probe and members[a].resident)
    }
    edges = join_region(members, JoinRule(threshold, spanning=False))
    actual_pairs = {(min(a, b), max(a, b)): score for a, b, score in edges if a != b}
    assert (
        required_pairs <= actual_pairs.keys()
        and actual_pairs.items() <= reference_pairs.items()
    )
    components = brute_force_components(
        sets, join_region(members, JoinRule(threshold, spanning=True))
    )
    reference_components = brute_force_components(sets, reference_pairs)
    assert all(components[a] == components[b] for a, b in required_pairs)
    assert all(
        reference_components[node] == reference_components[root]
        for node, root in components.items()
    )


def test_tiled_join_preserves_edges_and_components(spark, monkeypatch):
    monkeypatch.setattr(regions, "_DEEPEST_SPLIT", 0)
    nodes = [100 * chain + position for chain in range(10) for position in range(40)]
    sets = {n: set(range(2 * n, 2 * n + 20)) for n in nodes}
    rows = [
        (n // 100, n, np.array(sorted(sets[n]), np.uint64).tobytes()) for n in nodes
    ]
    members_df = create_local_dataframe(
        spark, rows, "region long, node long, shingles binary"
    )
    edges, spanning_edges = (
        regions.join_regions(
            members_df, JoinRule(Fraction(3, 4), spanning), 1700
        ).collect()
        for spanning in (False, True)
    )
    expected = brute_force_similar_pairs(sets)
    assert {
        (min(a, b), max(a, b)): score for a, b, score in edges if a != b
    } == expected
    assert brute_force_components(sets, spanning_edges) == brute_force_components(
        sets, expected
    )


def test_spanning_join_connects_near_duplicates_without_emitting_all_pairs():
    texts = [
        replace_random_words(random_text(1, 300), seed, 2).encode()
        for seed in range(500)
    ]
    members = [
        RegionMember(n, shingle_set(text, 5), True, True)
        for n, text in enumerate(texts)
    ]
    edges = list(join_region(members, JoinRule(Fraction(3, 4), spanning=True)))
    assert len(edges) <= 2 * len(texts)
    assert set(brute_force_components(range(500), edges).values()) == {0}


def test_groups_are_exact_when_regions_exceed_task_limit(spark, tangled):
    sets = {doc_id: shingles(text) for doc_id, text in tangled.items()}
    expected = brute_force_components(sets, brute_force_similar_pairs(sets))
    join = JaccardJoin(task_shingles=2500, block_bytes=8000)
    assert_same_rows(
        join.groups(create_documents_df(spark, tangled.items())).drop("text"),
        [(doc_id, len(sets[doc_id]), expected[doc_id]) for doc_id in sets],
    )


def test_pairs_are_complete_when_regions_exceed_task_limit(spark, tangled):
    expected = brute_force_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in tangled.items()}
    )
    docs = create_documents_df(spark, [*tangled.items(), (5000, tangled[0])])
    pairs_df, members_df = JaccardJoin(task_shingles=4000).pairs(docs)
    assert_same_rows(pairs_df, [(*pair, score) for pair, score in expected.items()])
    assert_same_rows(members_df.drop("text"), [*zip(tangled, tangled), (5000, 0)])


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = random_text(4, 12).split()
    at_threshold = [(1, " ".join(words[:7])), (2, " ".join(words[:8]))]
    below_threshold = [(3, " ".join(words[5:11])), (4, " ".join(words[5:12]))]
    docs = create_documents_df(
        spark, [*at_threshold, *below_threshold, *EDGE_CASE_ROWS]
    )
    docs = with_conflicting_columns(docs, "component_id", "copy", "node")
    deduplicated_df = JaccardJoin().drop_near_copies(docs).cache()
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(deduplicated_df, "component_id", "copy", "node")
    expected_ids = [1, 3, 4, *range(9001, 9010), 9009, 9012, None, None, -(2**63)]
    assert_same_rows(deduplicated_df.select("doc_id"), zip(expected_ids))


def test_deduplication_tie_break_is_independent_of_partitioning(spark):
    rows = [
        (doc_id, random_text(str(doc_id), 20), n)
        for doc_id in (1, None)
        for n in range(300)
    ]
    docs = create_local_dataframe(
        spark, [*rows, (2, random_text(2, 20), 0)], "doc_id long, text string, row int"
    )
    deduplicated_rows = JaccardJoin().drop_near_copies(docs).collect()
    assert len(deduplicated_rows) == 3 and {
        row.doc_id for row in deduplicated_rows
    } == {1, 2, None}
    assert_same_rows(
        JaccardJoin().drop_near_copies(docs.repartition(5)), deduplicated_rows
    )


def test_connected_components_of_permuted_chain_and_star_graph(spark):
    chain = [index * 31 % 67 for index in range(67)]
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    expected = [(node, 0) for node in chain] + [
        (node, 100) for node in [*range(100, 400), 999]
    ]
    assert_same_rows(components_df, expected)
