import random

import numpy as np
import pytest

from featurelab.llm import jaccard


def brute(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        words = [w.lower() for w in words]
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if found[i] > found[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    found[i], changed = found[j], True
    return {i: (len(sets[i]), found[i]) for i in sets}


def answer(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_matches_brute_force(documents, size, percent):
    """Made-up texts: chains of small edits, one large group, odd rows."""
    draw = random.Random(size)
    rows, at = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "One"), (5, "one two"), (6, "word " * 400)], 10
    for n in (8, 12, 20, 33, 60, 150, 400):
        text = [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
        for _ in range(12 if n != 60 else 60):
            rows.append((at, " ".join(text)))
            at += 1
            copy = list(text)
            for _ in range(draw.randrange(1 + n // 25) + 1):
                copy[draw.randrange(n)] = f"x{draw.randrange(10 ** 6)}"
            text = copy if draw.random() < 0.5 else text
            rows.append((at, "  ".join(copy)))
            at += 1
    draw.shuffle(rows)
    assert answer(jaccard.near_duplicates(documents(rows), size, percent)) == brute(rows, size, percent)


def test_no_rows(documents):
    assert answer(jaccard.near_duplicates(documents([]), 5, 80)) == {}


def test_small_blocks_and_deletions_find_the_same(documents, monkeypatch):
    draw = random.Random(5)
    base = [f"w{k}" for k in range(90)]
    rows = []
    for i in range(70):
        copy = list(base)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(90)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 1000)
    assert answer(jaccard.near_duplicates(documents(rows), 3, 90)) == brute(rows, 3, 90)


def test_larger_collections_get_segments_with_deletions():
    """Whatever the split, any two sets that link share a key."""
    few, many = jaccard.allocation(2, 90, 1), jaccard.allocation(2, 90, 10 ** 10)
    assert few[1] == 0 < many[1]
    draw = np.random.default_rng(4)
    for percent in (80, 90):
        for sets in (1, 10 ** 10, 10 ** 18):
            for n in (5, 9, 12, 18, 27, 40, 61, 200):
                for _ in range(20):
                    base = draw.integers(0, 1 << 63, 2 * n).astype(np.uint64)
                    out = int(draw.integers(0, n // 5 + 1))
                    one, two = np.unique(base[:n]), np.unique(base[out:n + int(draw.integers(0, n // 5 + 1))])
                    common = len(np.intersect1d(one, two))
                    if 100 * common >= percent * (len(one) + len(two) - common) and len(one) + len(two) > 2 * common:
                        assert len(np.intersect1d(jaccard.segment_keys(one, percent, sets), jaccard.segment_keys(two, percent, sets)))


def test_keys_meet_within_and_between_parcels(documents, monkeypatch):
    """Small parcels: sets meet in one, in two of a task, and in two tasks."""
    monkeypatch.setattr(jaccard, "PARCEL_KEYS", 60)
    rows = [(i, " ".join(f"w{i % 7}x{k}" for k in range(40)) + f" end{i}") for i in range(60)]
    found = {}
    for r in jaccard.meetings(documents(rows), 3, 90, 60).collect():
        found.setdefault(r.key, set()).add(r.doc_id)
    pairs = {(i, j) for ids in found.values() for i in ids for j in ids if i < j}
    assert pairs == {(i, j) for i in range(60) for j in range(i + 1, 60) if i % 7 == j % 7}
    assert all(len(ids) > 1 for ids in found.values())


def test_rarest_keys_still_meet(spark):
    """Made-up sets: two that link share a key after the frequent ones are left out."""
    draw = np.random.default_rng(8)
    rows, linked = [], []
    for at in range(0, 400, 2):
        n = int(draw.choice([9, 20, 45, 130]))
        base = draw.integers(0, 1 << 63, n + n // 10).astype(np.uint64)
        one, two = np.unique(base[:n]), np.unique(base[n // 10:])
        linked.append((at, at + 1))
        rows += [(int(k), i) for i, s in ((at, one), (at + 1, two)) for k in jaccard.segment_keys(s, 80, 10 ** 6).view(np.int64)]
    kept = {}
    for r in jaccard.rarest(spark.createDataFrame(rows, "key long, set_id long"), 80, 10 ** 6, 200).collect():
        kept.setdefault(r.set_id, set()).add(r.key)
    assert sum(map(len, kept.values())) < len(rows)
    assert all(kept[a] & kept[b] for a, b in linked)


def test_partners_by_sketch():
    """Every two sets that link find each other, whatever the sketches' lengths."""
    draw = np.random.default_rng(9)
    base = draw.integers(0, 1 << 63, 700).astype(np.uint64)
    sets = [np.unique(base[:n]) for n in (240, 250, 270, 520, 600)] + [np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64)) for n in (240, 260, 400, 600)]
    sets.sort(key=len)
    n = np.array([len(s) for s in sets])
    found = jaccard.with_partner(n, [jaccard._sketch(s) for s in sets], 80)
    own = [bool(np.isin(s, base).all()) for s in sets]
    assert found.tolist() == own


def test_index_is_dealt_by_length_of_documents(documents):
    few = documents([(1, "a b c d e f"), (2, "a b c d e f")])
    parts = [jaccard.meetings(few, 5, 80, 2, total).rdd.getNumPartitions() for total in (4, 100 << 20)]
    assert parts[1] >= parts[0] + 100
