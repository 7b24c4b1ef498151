"""Packing, token sequences and archives: bounds and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import best_fit, packing, token_sequences, tokens, warc

# Made up for the tests.
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "one two\n\nthree \n four", "don't stop 's 1234 12", "　wide space x", "<|endoftext|> is text",
    "Grüße 𝄞 日本語 テスト", "tab\tand\x0bmore", "a" * 3000, "word " * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "theirs") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "theirs")]
    return spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")


def expected_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_remembered_words_give_the_same_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 50)
    encoder = tokens.TextEncoder(tokens.read_ranks())
    draw = random.Random(1)
    parts = ["word", "Straße,", "don't", " ", "\n", "x\n", "12", "!!", " ", "é", "...", "'s"]
    texts = [t or "" for t in ODD_TEXTS] + [" ".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(500)]
    for at in range(0, len(texts), 50):
        for text, ids in zip(texts[at : at + 50], encoder.encode(texts[at : at + 50])):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(2)
    for capacity in (1, 7, 64, 100):
        lengths = np.array([draw.randint(1, capacity) for _ in range(200)])
        bins, offsets = best_fit.best_fit_decreasing(lengths, capacity)
        free = []
        for length in sorted(lengths.tolist(), reverse=True):
            fits = [(f, i) for i, f in enumerate(free) if f >= length]
            if fits:
                free[min(fits)[1]] -= length
            else:
                free.append(capacity - length)
        filled = np.bincount(bins, weights=lengths)
        assert sorted(capacity - filled) == sorted(free)
        assert best_fit.fewest_bins(lengths, capacity) <= len(free)
        for number in range(len(free)):
            order = np.argsort(offsets[bins == number])
            assert offsets[bins == number][order].tolist() == [0, *np.cumsum(lengths[bins == number][order])[:-1]]


def test_bounds_count_items_that_cannot_share_a_bin():
    assert best_fit.fewest_bins(np.array([6] * 10), 10) == 10
    assert best_fit.fewest_bins(np.array([4] * 10), 10) == 5
    assert best_fit.fewest_bins(np.array([], np.int64), 10) == 0


def test_packed_pieces_cover_each_document(tokenizer, documents):
    rows = packing.pack_pieces(packing.document_pieces(documents)).toPandas()
    for number, text in enumerate(ODD_TEXTS):
        ids = np.array(expected_ids(tokenizer, text), "<u4")
        mine = rows[rows.doc_id == number].sort_values("piece")
        assert mine.length.sum() == len(ids) and (mine.length[1:] == 2048).all()
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(mine.start, mine.length)] == mine.ids_crc32.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 2048
    assert rows.sequence_id.nunique() == best_fit.fewest_bins(rows.length.to_numpy(), 2048)


def test_exchanges_save_sequences(spark, monkeypatch):
    """Eight tasks leave gaps of their own, which packing their open sequences together closes in part."""
    draw = random.Random(3)
    lengths = [draw.choice([1100, 900, 700, 300, 50]) + draw.randint(0, 40) for _ in range(4000)]
    found = spark.createDataFrame([(n,) for n in lengths], "length long").repartition(8)
    placed = packing.pack_pieces(found).toPandas()
    assert sorted(placed.length) == sorted(lengths)
    assert placed.groupby("sequence_id").length.sum().max() <= 2048
    monkeypatch.setattr(packing, "EXCHANGES", 0)
    alone = packing.pack_pieces(found).toPandas()
    assert best_fit.fewest_bins(np.array(lengths), 2048) <= placed.sequence_id.nunique() < alone.sequence_id.nunique()


def test_pieces_stored_by_length_share_sequences(spark, monkeypatch):
    """Long and short pieces from different tasks, each packed as well as they can be alone, fill sequences together."""
    monkeypatch.setattr(packing, "SHARE", 1000)
    found = spark.range(6000, numPartitions=6).selectExpr("if(id < 3000, 1100L, 900L) length")
    placed = packing.pack_pieces(found).toPandas()
    assert sorted(placed.length) == [900] * 3000 + [1100] * 3000
    assert placed.groupby("sequence_id").length.sum().max() <= 2048
    assert placed.sequence_id.nunique() == 3000


def test_sequences_give_every_document_back(tokenizer, documents):
    found = {}
    for row in token_sequences.token_sequences(documents).collect():
        ids = np.frombuffer(row.input_ids, f"<u{row.id_bytes}")
        assert len(ids) == 2048 and row.segment_ends[-1] == row.length and not ids[row.length :].any()
        positions = token_sequences.position_ids(row.segment_ends, row.first_positions)
        assert np.flatnonzero(positions == 0).tolist() == row.position_resets
        for number, document in enumerate(row.doc_ids):
            start, end = row.segment_ends[number : number + 2]
            found.setdefault(document, {})[row.first_positions[number]] = ids[start:end].tolist()
    whole = {document: sum((parts[at] for at in sorted(parts)), []) for document, parts in found.items()}
    assert whole == {**{i: expected_ids(tokenizer, t) for i, t in enumerate(ODD_TEXTS)}, None: expected_ids(tokenizer, "no id")}


def test_archives_give_every_page_back(spark, scratch):
    page, other = "<p>WARC/1.1\r\n\r\n0\r\n</p>é" * 100, "x" * 100_000
    rows = [(1, "http://a/ b\n", page), (7, "u", page), (3, None, page), (4, "u", other), (5, "u", "short"), (6, "u", "short"), (8, "u", None), (9, "u", ""), (2, "u", other), (2, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch}/archives")
    found = warc.read_responses(spark, f"{scratch}/archives").collect()
    assert len(found) == len(rows)
    number = lambda record: record and int(record.split(":")[2])
    assert sorted(number(r.record_id) for r in found if r.record_type == "revisit") == [1, 2, 2, 3]
    for row in found:
        if row.record_type == "revisit":
            assert number(row.refers_to) == (4 if number(row.record_id) == 2 else 7)
        else:
            assert bytes(row.payload).decode() == (dict((i, t) for i, _, t in rows)[number(row.record_id)] or "")


def test_repeated_rows_of_a_segmented_page_come_back_each(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 90_000)] * 3, "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch}/archives")
    found = warc.read_responses(spark, f"{scratch}/archives").collect()
    assert [hashlib.sha1(r.payload).hexdigest() for r in found] == [hashlib.sha1(b"x" * 90_000).hexdigest()] * 3


def test_a_missing_segment_is_an_error(spark, scratch):
    records = warc.page_records("urn:page:1:d", "u", b"x" * 90_000, None)
    path = f"{scratch}/cut.warc"
    with open(path, "wb") as file:
        file.write(b"".join(record + b"\n" for record in records[:1] + records[2:]))
    with pytest.raises(Exception, match="don't add up"):
        warc.read_responses(spark, path).collect()
