"""Near duplicates by MinHash against a comparison of all sets of shingles."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm import minhash

# Made up for the tests.
ODD_ROWS = [(1, None), (2, ""), (3, " \n"), (4, "Few WORDS"), (5, "few\twords"), (None, "few words"), (None, "no id"), (6, "no id")]


def shingle_sets(rows):
    """Each row's id and its set of shingles, or None without words."""
    found = []
    for i, text in rows:
        words = (text or "").lower().split()
        found.append((i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else None))
    return found


def expected_components(rows):
    """The smallest id of each row's group, by comparing every row with every other."""
    sets = shingle_sets(rows)
    group = list(range(len(sets)))
    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 85 * len(one | other):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = [min((i for (i, _), g in zip(sets, group) if g == mine and i is not None), default=None) for mine in group]
    return sorted((str(i), len(s or ()), str(first), i == first) for (i, s), first in zip(sets, smallest))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    found = list(ODD_ROWS)
    for base in range(12):
        text = draw.choices(vocabulary, k=draw.randint(20, 300))
        for _ in range(draw.randint(1, 12)):
            copy = list(text)
            for _ in range(draw.randint(0, len(text) // 40 + 1)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            found.append((100 + draw.randrange(10**6), draw.choice([" ", "\n", " \t"]).join(copy)))
            text = copy if base % 3 == 0 else text  # every third group is a chain
    return found + found[-2:]


@pytest.mark.parametrize("room, part_shingles", [(4096, 2_000_000), (4, 1_500)])
def test_components_match_a_comparison_of_all_sets(spark, monkeypatch, rows, room, part_shingles):
    monkeypatch.setattr(minhash, "ROOM", room)
    monkeypatch.setattr(minhash, "PART_SHINGLES", part_shingles)
    frame = spark.createDataFrame([(i, t, b"-", 0) for i, t in rows], "doc_id long, text string, signature binary, node int")
    got = minhash.near_duplicates(frame.repartition(3)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got) == expected_components(rows)
    assert minhash.near_duplicates(frame.filter("false")).count() == 0


def test_crowded_regions_are_cut_where_neighbours_share_least():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 3, (500, minhash.VALUES)).astype(np.uint8)
    ordered = values[np.lexsort(values.T[::-1])]
    parts = sorted(minhash._deeper(ordered, 40))
    assert [a for a, _ in parts] == [0, *(b for _, b in parts[:-1])] and parts[-1][1] == 500
    assert max(b - a for a, b in parts) <= 40
    assert sorted(minhash._deeper(np.zeros((100, minhash.VALUES), np.uint8), 9))[-1][1] == 100
