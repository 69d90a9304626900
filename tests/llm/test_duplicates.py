"""Exact and near duplicates, and fingerprints, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from saldo.llm import near_duplicates as near
from saldo.llm.components import connected_components
from saldo.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from saldo.llm.fingerprints import neighbour_likeness, sample_words
from saldo.llm.near_duplicates import drop_near_duplicates, near_duplicates
from saldo.llm.words import text_buffer
from tests.llm.samples import SCHEMA, lowered, words


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_exact_groups(request, table):
    docs = request.getfixturevalue(table)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[lowered(row.text)].append(row.doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        seen = Counter()
        for doc_id in ids:
            seen[doc_id] += 1
            expected.append((str(doc_id), str(keep), len(ids), doc_id == keep and seen[doc_id] == 1, hashlib.sha256(text.encode()).hexdigest()))
    found = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted((str(r.doc_id), str(r.keep_id), *r[2:]) for r in found) == sorted(expected)


def test_dropping_duplicates_keeps_rows_as_they_are(odd, nothing):
    kept = drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [3, 4, 5, 6, 7, 8, 9, None, 10, 11, 12, 13]))
    assert set(kept.collect()) <= set(odd.collect())
    assert drop_exact_duplicates(nothing).count() == drop_near_duplicates(nothing).count() == 0


def brute_force(rows: list[tuple], size: int, percent: int) -> dict:
    """Every pair compared, then the smallest id of each connected group."""
    sets = {}
    for doc_id, text in rows:
        own = words(text)
        sets[doc_id] = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def family(size: int) -> list[tuple]:
    """Texts made up for the test: edited copies of one text, many of them too far from each
    other to be linked but through a third, and unrelated texts."""
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(300)]
    base, rows = random.choices(vocabulary, k=120), []
    for i in range(size):
        own = list(base)
        for _ in range(random.randint(0, 12)):
            own[random.randrange(len(own))] = random.choice(vocabulary)
        rows.append((i, " ".join(own)))
    return rows + [(size + i, " ".join(random.choices(vocabulary, k=random.randint(1, 90)))) for i in range(size // 2)]


def test_near_groups_equal_brute_force(spark, documents):
    for rows, size, percent in ((family(90), 3, 85), ([(r.doc_id, r.text) for r in documents.collect()], 5, 80)):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = near_duplicates(docs, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_odd_rows(odd):
    found = {r.doc_id: r for r in near_duplicates(odd).collect()}
    assert near_duplicates(odd).count() == odd.count()
    assert found[5].component_id == 1 and not found[5].kept
    assert all(found[i].n_shingles == 0 and found[i].kept for i in (2, 3, 4))
    kept = drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 1


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (101, 102)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys((100, 101, 102), 100)}


def test_samples_estimate_weighted_similarity():
    random.seed(3)
    vocabulary = [f"w{i}" * random.randint(1, 3) for i in range(400)]
    texts = [" ".join(random.choices(vocabulary, k=300)) for _ in range(40)]
    edited = [" ".join(t.split()[: random.randint(0, 300)] + random.choices(vocabulary, k=100)) for t in texts]
    one, other = (sample_words(*text_buffer(pa.array(t)), 256) for t in (texts, edited))

    def similarity(a, b):
        a, b = ({w: n * len(w) for w, n in Counter(t.split()).items()} for t in (a, b))
        return sum(min(a.get(w, 0), b.get(w, 0)) for w in a | b) / sum(max(a.get(w, 0), b.get(w, 0)) for w in a | b)

    errors = (one == other).mean(1) - [similarity(a, b) for a, b in zip(texts, edited, strict=True)]
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.12


def test_neighbours_and_edited_texts(spark, documents, odd, nothing):
    texts = sorted((r.doc_id, r.text) for r in documents.collect())
    found = {r.doc_id: r for r in neighbour_likeness(documents).collect()}
    for (doc_id, text), (following, other) in zip(texts, texts[1:] + texts[:1], strict=True):
        row, quarter = found[doc_id], len(text) // 4
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - quarter] + other[:quarter]).encode()).hexdigest()
        same = np.mean([row.fingerprint[i : i + 4] == found[following].fingerprint[i : i + 4] for i in range(0, 256, 4)])
        assert row.near_next == pytest.approx(same)
    assert neighbour_likeness(odd).count() == odd.count()
    assert neighbour_likeness(nothing).count() == 0
    alone = neighbour_likeness(spark.createDataFrame([(1, "one text", None, None, None, 1, None, None)], SCHEMA)).collect()
    assert alone[0].near_next == 1


def compared_pairs(spark, monkeypatch, size: int) -> int:
    """Pairs compared in full for `size` texts that differ from one base text in 12 words each."""
    rng, compared, confirm = random.Random(3), [], near._confirmed
    base, rows = [f"word{i}" for i in range(150)], []
    for n in range(size):
        own = list(base)
        for place in rng.sample(range(150), 12):
            own[place] = f"own{n}x{place}"
        rows.append((n, " ".join(own)))

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(near, "_confirmed", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 60)
    assert found.where("kept").count() == size
    monkeypatch.setattr(near, "_confirmed", confirm)
    return sum(compared)


def test_comparisons_grow_in_step_with_a_group_of_unlinked_copies(spark, monkeypatch):
    few, many = (compared_pairs(spark, monkeypatch, n) for n in (100, 200))
    assert many <= 3 * few


def test_flipped_bits_never_exceed_the_difference_of_two_sets():
    rng = np.random.default_rng(2)
    for shared, own in ((5, 0), (300, 20), (50, 400), (0, 3000)):
        sets = [np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (shared, own, own)]
        both = [np.concatenate([sets[0], sets[i]]) for i in (1, 2)]
        flips = near.flipped_bits(np.concatenate(both), np.repeat([0, 1], [len(b) for b in both]), 2)
        assert np.bitwise_count(flips[0] ^ flips[1]).sum() <= len(np.setxor1d(*both))
