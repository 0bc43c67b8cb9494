import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from clicktide.llm import queries
from clicktide.llm.bk_trees import (
    build_bk_trees,
    find_near_duplicate_edges,
    search,
    shard_masks,
)
from clicktide.llm.components import connected_components
from clicktide.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from clicktide.runtime import create_small_dataframe
from tests.llm.corpus import (
    fold,
    find_connected_components,
    make_docs,
    make_edge_case_rows,
    random_text,
    collect_dicts,
    split_words,
    with_clashing_columns,
)
from tests.support import (
    assert_rows,
    assert_results_equal,
    get_physical_plan,
    tables_at,
)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(count, seed):
    """Return distinct signed fingerprints, each within a small Hamming distance of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(count)
    )
    return sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})


def fingerprint_by_brute_force(text):
    words = split_words(fold(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def groups_by_brute_force(rows):
    fingerprints = [fingerprint_by_brute_force(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= 4
        ],
    )
    component_doc_ids = [
        (components[fingerprint], row[0])
        for fingerprint, row in zip(fingerprints, rows)
        if row[0] is not None
    ]
    min_doc_ids = dict(sorted(component_doc_ids, reverse=True))
    return [
        (row[0], f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for fingerprint, row in zip(fingerprints, rows)
    ]


@pytest.mark.parametrize("radius", [1, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    trees = [clustered_fingerprints(300, 1), [5], [0, -1, 1]]
    nodes = np.concatenate(trees)
    sizes = np.array([len(tree) for tree in trees])
    parents = build_bk_trees(nodes, sizes)
    edges = [
        (parent, hamming_distance(trees[0][parent], node))
        for parent, node in zip(parents, trees[0])
    ]
    assert len(set(edges)) == len(edges)
    actual = [
        pair
        for batch in search(nodes, parents, sizes, nodes, sizes, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == sorted(
        (a, b)
        for tree in trees
        for a in tree
        for b in tree
        if 0 < hamming_distance(a, b) <= radius
    )


@pytest.mark.parametrize("fingerprints, count", [(1000, 5), (10**8, 15), (10**11, 70)])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(fingerprints, count):
    masks = np.array(shard_masks(4, fingerprints))
    differences = np.bitwise_or.reduce(
        1 << np.array(list(combinations(range(64), 4))), axis=1
    )
    assert (
        len(masks) == count
        and np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    )


@pytest.mark.parametrize("options", [{}, {"tree_size": 7, "max_broadcast_bytes": 0}])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, options):
    fingerprints = clustered_fingerprints(600, 2)
    edges_df = find_near_duplicate_edges(
        create_small_dataframe(
            spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        4,
        **options,
    )
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == (not options)
    all_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    edges = edges_df.collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, all_pairs
    )
    assert len(edges) < len(all_pairs) / 2


def test_connected_components_merges_long_chains_across_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 900)
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *((nodes[400], node) for node in nodes[400:700]),
    ]
    edges += [tuple(rng.sample(nodes[700:], 2)) for _ in range(100)] * 2
    rng.shuffle(edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, parent long"),
        links_per_task=50,
    )
    assert_rows(
        actual,
        [
            (node, root)
            for node, root in find_connected_components(nodes, edges).items()
            if node != root
        ],
    )


def test_groups_match_brute_force(spark, tmp_path):
    near_duplicates = [
        (seed, f"{random_text(400, 'shared')} {random_text(seed, seed)}".upper(), "web")
        for seed in range(60)
    ]
    rows = (
        make_edge_case_rows()
        + near_duplicates
        + [
            (100, "a b c d e", "web"),
            (101, "A\tb  c\nd e ", "web"),
            (102, "a b", "web"),
        ]
    )
    with_clashing_columns(make_docs(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        queries.simhash_groups(spark, str(tmp_path)), groups_by_brute_force(rows)
    )


def test_sample_document_groups_match_brute_force(spark):
    rows = (
        spark.read.parquet(f"{tables_at('sf0.01')}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        queries.simhash_groups(spark, tables_at("sf0.01")), groups_by_brute_force(rows)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    unique_rows = [(1, random_text(900, 1)), (2, None), (4, "twice"), (None, "no id")]
    duplicate_rows = [
        (7, random_text(900, 1) + " more"),
        (1, random_text(900, 1)),
        (3, ""),
        (4, "twice"),
        (None, "TWICE"),
    ]
    docs, expected = (
        with_clashing_columns(make_docs(spark, rows))
        for rows in (duplicate_rows + unique_rows, unique_rows)
    )
    assert_results_equal(drop_near_duplicates(docs), expected)


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(find_near_duplicate_groups(make_docs(spark, []))) == []
