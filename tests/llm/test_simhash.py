import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tablelens.llm.components import connected_components
from tablelens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tablelens.llm.vantage_tree import find_close_pairs, assign_top_nodes
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    collect_concurrently,
    tokenize_words,
)

BASE_TEXT = generate_text("base", 3000)
ROWS = [
    *(document(n, generate_text(n, 40)) for n in range(20)),
    *(document(n, f"{BASE_TEXT} {generate_text(n, n % 7)}") for n in range(100, 130)),
    *(document(n, generate_text(3, 40).upper()) for n in range(200, 230)),
    *EDGE_CASE_DOCUMENTS,
]


def reference_fingerprint(text):
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in tokenize_words(text)
    ]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_fingerprints():
    """Return random fingerprints, a neighbor within 3 bits of each, and a dense cluster no vantage point can split."""
    rng = random.Random(1)
    random_values = [rng.getrandbits(64) for _ in range(1200)]
    neighbors = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        for value in random_values
    ]
    dense_cluster = [1 << low | 1 << high for low, high in combinations(range(48), 2)]
    return np.unique(
        np.array(random_values + neighbors + dense_cluster, np.uint64).view(np.int64)
    )


def generate_edges():
    path = random.Random(2).sample(range(40), 40)
    return [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]


@pytest.fixture(scope="module")
def results(spark, table):
    fingerprints = table(
        "fingerprint long",
        [(value,) for value in generate_fingerprints().tolist()] * 2 + [(None,)],
    )
    return collect_concurrently(
        spark,
        pairs=lambda: find_close_pairs(fingerprints, 2, shard_size=900),
        components=lambda: connected_components(
            table("left long, right long", generate_edges())
        ),
        groups=lambda: near_duplicate_groups(table(DOCUMENT_SCHEMA, ROWS)),
        kept=lambda: drop_near_duplicates(table(DOCUMENT_SCHEMA, ROWS)),
    )


@pytest.mark.parametrize(
    "text", ["", " ", "One", "ÄB  c", "a\tb\nc", "a b c d", "a a a a b", "x y \x1c z w"]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_close_pairs_match_brute_force(results):
    values = generate_fingerprints()
    bits = values.view(np.uint64)
    left, right = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= 2, 1))
    assert sorted((pair["left"], pair["right"]) for pair in results["pairs"]) == list(
        zip(values[left], values[right])
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_close_fingerprints_share_a_top_node(table, radius):
    values = generate_fingerprints()
    assignments = assign_top_nodes(
        table("fingerprint long", [(value,) for value in values.tolist()]), radius, 100
    ).collect()
    nodes_by_value = defaultdict(set)
    for value, node in assignments:
        nodes_by_value[value].add(node)
    bits = values.view(np.uint64)
    left, right = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    assert all(
        nodes_by_value[a] & nodes_by_value[b]
        for a, b in zip(values[left], values[right])
    )
    assert len(assignments) / len({node for _, node in assignments}) < 150


def test_radius_too_large_to_split_yields_single_top_node(table):
    fingerprints = table(
        "fingerprint long", [(value,) for value in generate_fingerprints().tolist()]
    )
    assert (
        assign_top_nodes(fingerprints, 70, 100).select("node").distinct().count() == 1
    )


def test_connected_components_handle_path_and_star_graphs(results):
    edges = generate_edges()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = sorted((row["node"], row["root"]) for row in results["components"])
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_duplicate_groups_match_brute_force(results):
    nodes = [
        (float("inf") if doc_id is None else doc_id, reference_fingerprint(text))
        for doc_id, text, *_ in ROWS
    ]
    edges = [
        (a, b) for a, b in combinations(nodes, 2) if (a[1] ^ b[1]).bit_count() <= 2
    ]
    assert any(a[1] != b[1] for a, b in edges)
    roots = reference_components(nodes, edges)
    actual = [
        (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
        for row in results["groups"]
    ]
    actual = [
        tuple(float("inf") if value is None else value for value in row)
        for row in actual
    ]
    assert sorted(actual) == sorted((*node, roots[node][0]) for node in nodes)


def test_deduplication_keeps_one_original_row_per_group(results):
    representatives = {
        (row["doc_id"], row["digest"])
        for row in results["groups"]
        if row["representative"]
    }
    deduped_rows = [tuple(row.values()) for row in results["kept"]]
    assert sorted(str(row[0]) for row in deduped_rows) == sorted(
        str(doc_id) for doc_id, _ in representatives
    )
    assert set(deduped_rows) <= set(ROWS)
    assert [
        sum(row[0] == doc_id for row in deduped_rows)
        for doc_id in (3, 200, 9001, 9002, 9007, 9008)
    ] == [1, 0, 1, 0, 1, 2]
