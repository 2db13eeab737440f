from __future__ import annotations

import random
from itertools import combinations

import pytest

from corater.llm import queries, simhash
from corater.sources.tables import create_small_table
from tests.comparison import assert_rows, collect_rows
from tests.llm import brute_force

REPORT = queries.near_duplicates


def compute_expected_components(texts):
    """Yield (doc_id, fingerprint, root, component_id) for each document."""
    rows = [(doc_id, brute_force.fingerprint(text or "")) for doc_id, text in texts]
    roots = brute_force.find_connected_components(
        {fingerprint for _, fingerprint in rows}, 2
    )
    for doc_id, fingerprint in rows:
        member_ids = [
            other_id
            for other_id, other_fingerprint in rows
            if roots[other_fingerprint] == roots[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, roots[fingerprint], min(member_ids, default=None)


def test_report_matches_brute_force_fingerprints_and_components(corpus, corpus_report):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, _, component_id in compute_expected_components(
            corpus.texts
        )
    ]
    assert_rows(corpus_report, expected)


@pytest.mark.parametrize(
    "max_distance, crowded_bucket",
    [(2, simhash.CROWDED_BUCKET), (2, 2), (3, 20), (1, 2), (0, 2)],
)
def test_finds_each_hamming_pair_once_regardless_of_bucket_skew(
    spark, monkeypatch, max_distance, crowded_bucket
):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded_bucket)
    rng, fingerprints = random.Random(0), set()
    for flippable_bits in (range(64), range(9), [0, 12, 13, 25, 26, 51, 52, 62, 63]):
        base_fingerprint = rng.getrandbits(64)
        fingerprints |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(250)
        }

    signed_to_unsigned = {value - (value >> 63 << 64): value for value in fingerprints}
    pairs = combinations(sorted(signed_to_unsigned), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if (signed_to_unsigned[a] ^ signed_to_unsigned[b]).bit_count() <= max_distance
    ]
    fingerprints_df = create_small_table(
        spark, zip([*signed_to_unsigned, *signed_to_unsigned]), "fingerprint long"
    )
    assert_rows(simhash.find_hamming_pairs(fingerprints_df, max_distance), expected)


def test_deduplication_keeps_one_row_per_component(clashing_docs):
    rows = collect_rows(clashing_docs)
    deduplicated = collect_rows(simhash.drop_near_duplicates(clashing_docs))
    components = {
        row: (root, component_id)
        for row, (_, _, root, component_id) in zip(
            rows, compute_expected_components(row[:2] for row in rows)
        )
    }
    assert len(deduplicated) == len(set(components.values())) < len(set(rows))
    assert {(components[row][0], row[0]) for row in deduplicated} == set(
        components.values()
    )
    assert 9 not in {row[0] for row in deduplicated}
