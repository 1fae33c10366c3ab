import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    words,
)
from tradeloom.llm import prefix_filter
from tradeloom.llm.components import add_edges, connected_components
from tradeloom.llm.lsh_forest import Forest, candidate_pairs, find_neighbours
from tradeloom.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tradeloom.llm.shingles import shingle_sets, sketches
from tradeloom.session import default_settings


def generate_dense_cluster_corpus(seed):
    """Generate large and small clusters of near-duplicates, plus a chain of successive edits.

    Similarities fall around the threshold, and the original texts are not included.
    """
    rng, texts = random.Random(seed), []
    for length, num_copies in [(150, 160), (60, 60), *[(100, 3)] * 20]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 3))
            for _ in range(num_copies)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1].split(), 1))
    texts += [
        texts[0].replace("ba", "BA").replace(" ", "\n"),
        "two words",
        "Two  WORDS",
        "words two",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "batch_rows"), [(80, "10000"), (85, "23")])
def test_groups_match_brute_force_regardless_of_batch_size(
    spark, table, percent, batch_rows
):
    texts = generate_dense_cluster_corpus(percent)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        marked_df = mark_near_duplicates(table(texts), percent)
    expected = [
        (size, root, root == i)
        for i, (size, root) in enumerate(
            brute_force.find_near_duplicates(texts, percent)
        )
    ]
    assert (
        collect_by_doc_id(marked_df, "n_shingles", "component_id", "kept") == expected
    )


def test_keeps_one_row_per_group_at_similarity_threshold(table):
    tokens = [f"w{i}" for i in range(24)]
    text, at_threshold, below_threshold = (
        " ".join(part) for part in (tokens, tokens[:21], tokens[4:])
    )
    rows = [
        (4, text),
        (4, text),
        (None, text),
        (6, at_threshold),
        (7, below_threshold),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    assert [
        row.doc_id for row in sorted(drop_near_duplicates(table(rows), 85).collect())
    ] == [4, 7, 8, 9, 10]


def test_signature_agreement_approximates_jaccard_similarity():
    tokens = [f"w{i}" for i in range(404)]
    texts = pa.array([" ".join(tokens), " ".join(tokens[:304])])
    signatures = sketches(shingle_sets(texts, 5), 5000).field("signature").to_pylist()
    first, second = (np.frombuffer(signature, "<u2") for signature in signatures)
    assert (first == second).mean() == pytest.approx(0.75, abs=0.03)
    assert (first == second).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        0.75**5, abs=0.05
    )


def test_dense_buckets_use_longer_prefixes_and_yield_one_candidate_per_node(spark):
    forest = Forest(trees=1, min_depth=1, max_depth=3, leaf_size=3)
    sparse = [(1, 1, 1), (1, 2, 2), (1, 3, 3)]
    dense = [(2, 1, 1), (2, 1, 2), (2, 2, 1), (2, 3, 1)]
    identical = (3, 3, 3)
    paths = [(0, 0, 0), *sparse, *dense, *[identical] * 600]
    rows = [(node, np.array(path, "<u2").tobytes()) for node, path in enumerate(paths)]

    neighbours_df = find_neighbours(
        spark.createDataFrame(rows, "node long, signature binary"), forest
    )

    pairs = sorted(candidate_pairs(neighbours_df).collect())
    assert pairs[:5] == [(1, 2), (1, 3), (2, 3), (4, 5), (5, 4)]
    assert [pair.node for pair in pairs[5:]] == list(range(8, 608))
    assert {row.node for row in neighbours_df.filter("crowded").collect()} == {
        0,
        *range(4, 608),
    }


def test_connected_components_of_chain_and_star_across_partitions(spark):
    nodes = random.Random(5).sample(range(10_000), 700)
    edges = [
        *zip(nodes[:99], nodes[1:100], strict=True),
        *((nodes[100], node) for node in nodes[100:]),
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long")
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in brute_force.components(edges).items()
        if node != root
    }


def test_adding_edges_incrementally_yields_components_of_full_graph(spark):
    edge_batches = [
        [(10, 11), (11, 12), (20, 21), (30, 31), (40, 41)],
        [(12, 21), (21, 31), (10, 12), (50, 51)],
        [(1, 31), (41, 51), (60, 60)],
    ]
    initial_df, *incremental_dfs = (
        spark.createDataFrame(edges, "node long, other long") for edges in edge_batches
    )
    components_df = connected_components(initial_df)
    for edges in incremental_dfs:
        components_df = add_edges(components_df, edges)
    expected_groups = {1: [10, 11, 12, 20, 21, 30, 31], 40: [41, 50, 51]}
    assert sorted(components_df.collect()) == [
        (node, root) for root, nodes in expected_groups.items() for node in nodes
    ]


def test_prefix_index_probes_only_compatible_sizes_in_other_components(spark):
    sizes = [*range(100, 400), 250]
    rows = [(7, node, size, size, -float(node)) for node, size in enumerate(sizes)]
    index = prefix_filter.PrefixIndex(
        spark.createDataFrame(
            rows, "shingle long, node long, size int, reach long, centrality double"
        )
    )
    components_df = spark.createDataFrame([], "node long, component long")

    probes_df = index.probes(components_df)

    assert sorted(probes_df.select("node", "partner_size").collect()) == [
        (150, 250),
        (300, 250),
    ]
    assert sorted(index.pairs(probes_df, components_df, 0, 1).collect()) == [
        (150, 300),
        (300, 150),
    ]
