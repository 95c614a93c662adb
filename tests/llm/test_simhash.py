"""Test SimHash fingerprints, Golay blocking keys and connected components against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import jobs, simhash
from tagtide.llm.golay import GolayHash
from tagtide.llm.linking import find_component_roots
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    reference_connected_components,
    reference_simhash,
    prose,
    rows_of,
)
from tests.rows import make_df


def test_golay_code_is_perfect_and_single_bit_flips_share_a_key():
    golay = GolayHash()
    words = np.arange(2**11) + (0xA5F << 11)
    indices, is_key = golay.keys(words)
    assert Counter(len(set(row)) for row in indices.tolist()) == {
        1: 1 + 23 + 253,
        6: 1771,
    }
    for bit in range(23):
        flipped_indices, is_flipped_key = golay.keys(words ^ 2**bit)
        key_mask = is_key[:, :, None] & is_flipped_key[:, None]
        assert (
            (key_mask & (indices[:, :, None] == flipped_indices[:, None]))
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize("centre", [0, -1, 0x5DEECE66D1234567, -0x3C6EF372FE94F82B])
def test_fingerprints_within_hamming_distance_three_share_a_blocking_key(centre):
    masks = [
        sum(2**bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    values = np.array(masks, np.uint64).view(np.int64) ^ centre
    batches = simhash._with_blocking_keys(
        [pa.record_batch({"fingerprint": values})], GolayHash(22)
    )
    keys, fingerprints = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    assert len(set(fingerprints[np.isin(keys, keys[fingerprints == centre])])) == len(
        values
    )


@pytest.mark.parametrize(("distance", "block_size"), [(3, 256), (2, 8)])
def test_dense_cluster_and_chain_components_match_brute_force(
    spark, distance, block_size
):
    rng = random.Random(1)
    cluster = {
        sum(2**bit for bit in rng.sample(range(0, 63, 3), 5)) for _ in range(400)
    }
    chain = {-(2**62) ^ (2**length - 1) for length in range(0, 60, distance)}
    fingerprints = sorted(cluster | chain | {rng.getrandbits(63) for _ in range(200)})
    edges_df = simhash.near_duplicate_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), distance, block_size
    )
    root_indices = reference_connected_components(fingerprints, distance)
    expected = {
        (value, fingerprints[idx])
        for value, idx in zip(fingerprints, root_indices, strict=True)
    }
    assert set(rows_of(find_component_roots(edges_df), "*")) == {
        (a, b) for a, b in expected if a != b
    }


def test_long_chains_are_resolved_across_many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(2).sample(range(-150, 150), 300)
    paths = nodes[:200], nodes[200:]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    roots_df = find_component_roots(make_df(session, "node long, parent long", edges))
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert rows_of(roots_df, "*") == Counter(expected)


def test_edge_case_rows_are_clustered_by_text_only(odd_docs):
    rows = make_edge_case_rows()
    fingerprints = [reference_simhash(row[1]) for row in rows]
    ids_by_component = defaultdict(list)
    for row, component in zip(
        rows, components := reference_connected_components(fingerprints), strict=True
    ):
        ids_by_component[component] += [row[0]] if row[0] is not None else []
    expected = [
        (
            row[0],
            (value + 2**63) % 2**64 - 2**63,
            min(ids_by_component[component], default=None),
        )
        for row, value, component in zip(rows, fingerprints, components, strict=True)
    ]
    result_df = simhash.find_near_duplicates(odd_docs)
    assert rows_of(result_df, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


@pytest.mark.parametrize("size", [1, 5])
def test_fingerprints_match_reference_for_custom_shingle_sizes(spark, size):
    texts = ["a b", "a b c d", prose(1)]
    actual = simhash.compute_fingerprints(
        make_documents(spark, enumerate(texts)), size
    ).collect()
    assert {row.fingerprint % 2**64 for row in actual} == {
        reference_simhash(t, size) for t in texts
    }


def test_rejects_unsupported_max_distance(no_docs):
    with pytest.raises(ValueError):
        simhash.find_near_duplicates(no_docs, max_distance=4)


def test_near_duplicate_job_matches_brute_force(spark, sample_dir, sample_texts):
    ids = list(sample_texts)
    fingerprints = [reference_simhash(text) for text in sample_texts.values()]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        (ids[n] for n in reference_connected_components(fingerprints)),
    )
    assert rows_of(jobs.near_copy_groups(spark, sample_dir), "*") == Counter(expected)
