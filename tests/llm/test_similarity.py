"""Near duplicates and repeated passages against comparisons of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from ledgerline.llm import components, passages, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, radius):
    """The place of the first member of each value's group, comparing every pair."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_count_like_single_comparisons(radius):
    draw = random.Random(radius)
    values = [draw.getrandbits(64) for _ in range(30)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 9))) for v in values for _ in range(4)]
    prints = np.array(sorted(set(values)), np.uint64)
    group = list(range(len(prints)))
    for member, first in simhash.links_within(prints, radius):
        group[member] = first
    assert group == groups_of(prints.tolist(), radius)


def test_near_duplicates_match_every_pair(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000, None), (900, ""), (None, " \t"), (901, "Ä b"), (902, "a"), (903, "A"), (903, "A")]
    for i in range(60):
        text = draw.choices(words, k=draw.randint(3, 400))
        rows.append((i, " ".join(text)))
        for copy in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = "changed"
            rows.append((100 + 10 * i + copy, " ".join(text)))
    frame = spark.createDataFrame([(i, t, "theirs") for i, t in rows], "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(frame).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    group = groups_of(prints, 4)
    first = {}
    for (i, _), g in zip(rows, group):
        first[g] = min(i if i is not None else 10**9, first.get(g, 10**9))
    expected = sorted((str(i), f"{p:016x}", first[g]) for (i, _), p, g in zip(rows, prints, group))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == expected
    left = simhash.drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == set(first.values())
    assert simhash.near_duplicates(frame.filter("false")).count() == 0


def test_documents_may_name_their_columns_like_the_fingerprints(spark):
    rows = [(2, "one two three four", "x"), (1, "one two three four", "y"), (3, "something else altogether here", "z")]
    frame = spark.createDataFrame(rows, "id long, text_key string, print string")
    left = simhash.drop_near_duplicates(frame, id_column="id", text_column="text_key")
    assert left.columns == frame.columns and sorted(r.id for r in left.collect()) == [1, 3]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 540)}}


def plain_removal(rows):
    """What is left of each text, comparing all windows of thirteen words."""
    key = lambda i: 10**18 if i is None else i
    texts = [(i, (t or "").split()) for i, t in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - 12):
            window = tuple(words[at : at + 13])
            first[window] = min(key(i), first.get(window, 10**18))
    result = []
    for i, words in texts:
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < key(i) for k in range(13)}
        result.append((str(i), " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(result)


@pytest.mark.parametrize("block_bytes", [2_000, 16_000_000])
def test_repeated_passages_match_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["the"] * 100
    shared = [draw.choices(vocabulary, k=n) for n in (12, 13, 14, 20, 60)] + [["same"] * 15, ["a", "b"] * 9]
    rows = [(50, None), (51, ""), (52, "few words"), (None, " ".join(shared[4])), (53, " ".join(shared[4])), (53, " ".join(shared[4]))]
    for i in range(80):
        text = draw.choices(vocabulary, k=draw.randint(0, 60))
        for passage in draw.sample(shared, draw.randint(0, 3)):
            at = draw.randint(0, len(text))
            text[at:at] = passage
        rows.append((100 + draw.randint(0, 200), draw.choice([" ", "\n", " \t"]).join(text)))
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    got = passages.remove_repeats(frame).collect()
    assert sorted((str(r.doc_id), r.kept_text, r.n_words, r.n_removed) for r in got) == plain_removal(rows)
    assert passages.remove_repeats(frame.filter("false")).count() == 0


def test_equal_windows_share_their_symbols_wherever_they_stand():
    draw = np.random.default_rng(12)
    for n_words in (1, 2, 3, 30, 1000):
        vocabulary = draw.integers(0, 2**63, n_words).astype(np.uint64)
        for _ in range(200):
            window = draw.choice(vocabulary, passages.WINDOW)
            found = set()
            for _ in range(5):
                before, after = (draw.choice(vocabulary, draw.integers(0, 6)) for _ in range(2))
                found.add(int(passages.representatives(np.concatenate([before, window, after]))[len(before)]))
            assert len(found) == 1 and found != {2**64 - 1}
