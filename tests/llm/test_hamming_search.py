"""Test Hamming nearest-neighbour search against a brute-force ranking."""

import math

import pyarrow as pa
import pytest

from labstrata.llm.hamming_search import find_nearest_codes, encode_sign_bits
from tests.builders import bag, df_from_columns


def create_codes_df(spark, rows, bits):
    def pack_code(code):
        code_bytes = code.to_bytes(8 * math.ceil(bits / 64), "little")
        return [
            int.from_bytes(code_bytes[i : i + 8], "little", signed=True)
            for i in range(0, len(code_bytes), 8)
        ]

    ids = pa.array([row_id for row_id, _ in rows], pa.int64())
    codes = pa.array(
        [None if code is None else pack_code(code) for _, code in rows],
        pa.list_(pa.int64()),
    )
    return df_from_columns(spark, id=ids, code=codes, distance=ids, segment=ids)


def assert_top_k_matches_brute_force(spark, queries, items, k, bits):
    valid_items = {row for row in items if None not in row}
    expected = {}
    for query_id, query in {row for row in queries if None not in row}:
        ranking = sorted(
            ((query ^ code).bit_count(), item_id) for item_id, code in valid_items
        )
        expected |= {
            (query_id, rank, item_id, distance): 1
            for rank, (distance, item_id) in enumerate(ranking[:k], 1)
        }
    result_df = find_nearest_codes(
        create_codes_df(spark, queries, bits),
        create_codes_df(spark, items, bits),
        k,
        bits,
    )
    assert bag(result_df) == expected


@pytest.mark.parametrize("bits", [12, 64, 100])
def test_handles_clusters_duplicates_and_outliers(spark, chance, no_broadcast, bits):
    centre = chance.getrandbits(bits)
    codes = [centre] * 100 + [centre ^ 1 << chance.randrange(bits) for _ in range(50)]
    items = list(
        enumerate(
            chance.sample(codes + [chance.getrandbits(bits) for _ in range(150)], 300)
        )
    )
    edge_cases = [(None, centre), (900, None), items[0]]
    outliers = [(1000, centre ^ (1 << bits) - 1), (1001, chance.getrandbits(bits))]
    assert_top_k_matches_brute_force(
        spark, items[::10] + edge_cases + outliers, items + edge_cases, 7, bits
    )


def test_returns_all_items_at_any_distance_when_fewer_than_k(spark):
    assert_top_k_matches_brute_force(
        spark, [(1, 0)], [(2, 0xFF), (3, 0xFF), (4, 0x0F)], 10, 8
    )


def test_empty_items_or_queries_return_no_rows(spark):
    assert_top_k_matches_brute_force(spark, [(1, 0)], [], 3, 64)
    assert_top_k_matches_brute_force(spark, [], [(1, 0)], 3, 64)


def test_sign_encoding_sets_bits_only_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, math.nan, math.inf],
        [-1.0] * 63 + [1.0] * 4,
        [],
        None,
    ]
    codes = (
        df_from_columns(spark, vector=vectors)
        .select(encode_sign_bits("vector", 66))
        .toArrow()[0]
        .to_pylist()
    )
    assert codes == [[0b100001, 0], [-(1 << 63), 0b11], None, None]
