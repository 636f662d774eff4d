"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import pytest
import xxhash

from labstrata.llm.queries import simhash_groups
from labstrata.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.builders import bag, df_from_columns
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_sentence,
    words,
)


def reference_simhash(text, shingle_size=3):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, 1))
        if tokens
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def signed(number):
    return number - (number >> 63 << 64)


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def reference_simhash_clusters(texts, shingle_size=3, max_distance=3):
    fingerprints = {
        doc_id: reference_simhash(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]


@pytest.mark.parametrize(("size", "distance"), [(3, 3), (2, 5)])
def test_groups_near_duplicates_transitively(
    spark, chance, no_broadcast, size, distance
):
    tokens = words(chance, 500)
    texts = [*EDGE_CASE_TEXTS, *(generate_sentence(chance) for _ in range(20))]
    for _ in range(40):
        tokens[chance.randrange(500)] = "edit"
        texts.append(" ".join(tokens))
    expected = reference_simhash_clusters(dict(enumerate(texts)), size, distance)
    assert (
        len({component_id for *_, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 10
    )
    result_df = near_duplicate_groups(
        create_documents_df(spark, texts), shingle_words=size, max_distance=distance
    )
    assert bag(result_df) == {
        (doc_id, signed(fingerprint), component_id): 1
        for doc_id, fingerprint, component_id in expected
    }


def test_splitting_oversized_buckets_preserves_connected_components(spark, chance):
    centre = chance.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in chance.sample(range(64), chance.randint(0, 4)))
        for _ in range(400)
    }
    expected_edges = {
        (signed(a), signed(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 3
    }
    nodes = list(map(signed, fingerprints))
    edges = bag(
        build_fingerprint_edges(
            df_from_columns(spark, node=nodes), max_distance=3, max_bucket=40
        )
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected_edges)


def test_links_only_pairs_within_max_distance_regardless_of_bit_positions(
    spark, chance
):
    pair_distances = {}
    for distance in [3, 4] * 150:
        fingerprint = chance.getrandbits(64)
        flipped = fingerprint ^ sum(
            1 << bit for bit in chance.sample(range(64), distance)
        )
        pair_distances[frozenset(map(signed, (fingerprint, flipped)))] = distance
    edges = bag(
        build_fingerprint_edges(
            df_from_columns(
                spark, node=[node for pair in pair_distances for node in pair]
            ),
            max_distance=3,
        )
    )
    assert set(map(frozenset, edges)) == {
        pair for pair, distance in pair_distances.items() if distance == 3
    }


def test_rejects_max_distance_too_large_for_bucket_size(spark):
    with pytest.raises(ValueError, match="distances"):
        build_fingerprint_edges(
            df_from_columns(spark, node=[1]), max_distance=4, max_bucket=8
        )


def test_keeps_exactly_one_row_per_group(spark, chance):
    duplicate_text, null_id_text, shared_id_text_a, shared_id_text_b = (
        generate_sentence(chance, 300) for _ in range(4)
    )
    texts = [
        duplicate_text,
        duplicate_text,
        duplicate_text.upper(),
        duplicate_text,
        null_id_text,
        null_id_text,
        shared_id_text_a,
        shared_id_text_b,
        None,
        "",
    ]
    docs_df = create_documents_df(
        spark, texts, doc_id=[2, 2, 5, None, None, None, 7, 7, 9, 8]
    )
    deduplicated = bag(drop_near_duplicates(docs_df), "doc_id", "text")
    assert deduplicated == dict.fromkeys(
        [
            (2, duplicate_text),
            (None, null_id_text),
            (7, shared_id_text_a),
            (7, shared_id_text_b),
            (8, ""),
        ],
        1,
    )
    groups = bag(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == {
        (2, 2): 2,
        (5, 2): 1,
        (None, 2): 1,
        (None, None): 2,
        (7, 7): 2,
        (9, 8): 1,
        (8, 8): 1,
    }


def test_matches_reference_on_sample_corpus(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, f"{fingerprint:016x}", component_id): 1
        for doc_id, fingerprint, component_id in reference_simhash_clusters(texts)
    }
    assert bag(simhash_groups(spark, small_dir)) == expected
