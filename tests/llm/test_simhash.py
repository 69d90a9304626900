"""Fingerprints and their links against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from saldo.llm.simhash import ball, linked_fingerprints, similar_fingerprints
from tests.llm.samples import words


def plain_groups(rows: list[tuple], size: int, distance: int) -> list[tuple]:
    """Every pair of fingerprints compared, then the smallest id of each connected group."""
    bits = []
    for _, text in rows:
        own = words(text)
        shingles = [" ".join(own[i : i + size]) for i in range(max(1, len(own) - size + 1))] if own else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        bits.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = {b: b for b in bits}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                group = {k: group[a] if g == group[b] else g for k, g in group.items()}
    ids = {g: min((i for (i, _), b in zip(rows, bits, strict=True) if group[b] == g and i is not None), default=None) for g in group.values()}
    return [(i, f"{b:016x}", ids[group[b]]) for (i, _), b in zip(rows, bits, strict=True)]


@pytest.mark.parametrize(("table", "size", "distance"), [("documents", 3, 2), ("documents", 5, 3), ("odd", 3, 2), ("nothing", 3, 2)])
def test_groups_equal_comparing_all_pairs(request, table, size, distance):
    docs = request.getfixturevalue(table)
    found = similar_fingerprints(docs, size, distance).collect()
    expected = plain_groups([(r.doc_id, r.text) for r in docs.collect()], size, distance)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_connect_fingerprints_within_the_distance_and_no_others(spark, distance):
    rng = random.Random(distance)
    values = [0]
    for _ in range(60):
        start = rng.choice(values) if rng.random() < 0.8 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            start ^= 1 << bit
        values.append(start)
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"), distance).collect()
    group = {v: v for v in signed}
    for a, b in links:
        assert 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= distance
        group = {k: group[a] if g == group[b] else g for k, g in group.items()}
    for a in signed:
        for b in signed:
            assert ((a ^ b) & (1 << 64) - 1).bit_count() > distance or group[a] == group[b]


def test_links_grow_in_step_with_the_fingerprints_around_one_value(spark):
    around = spark.createDataFrame([(mask,) for mask in ball(1)], "bits long")
    # 65 fingerprints within one bit of 0 make 2,080 pairs, of which nearly all share a value.
    assert linked_fingerprints(around, 2).count() <= 65 * 4 * 8
    assert linked_fingerprints(around.where("bits != 0").limit(32), 2).count() <= 32 * 31 / 2
