"""The alignment of two tokenizers against a walk along each text."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import alignment

# Made up for the tests.
TEXTS = [
    None, "", " ", "  two  spaces ", "one two\n\nthree \n four", "don't stop 's 1234 12", "<s> <|endoftext|> are text", "a▁b",
    "Grüße 𝄞 日本語 テスト", "tab\tand\x0bmore", "a" * 300, "Überschrift überall", "one two", "one two",
]


@pytest.fixture(scope="module")
def encodings():
    """For each text the ids of both vocabularies with the bytes that each stands for."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The byte-level vocabulary writes each byte as a character: printable ones as themselves, the others from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}

    def encode(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        pieces = second.encode(text)
        in_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in pieces]
        others = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(pieces, names)]
        same = b"".join(in_bytes) == b"".join(others) == (" " + text).encode()
        return list(zip(a, in_bytes)), list(zip(pieces, others)) if same else None

    return encode


def walked(a, b):
    """Groups and links of two encodings, token by token."""
    groups, links, i, j, end_a, end_b, start = [], [], 0, 0, len(a[0][1]), len(b[0][1]), (0, 0)
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        i, j = i + step_a, j + step_b
        if step_a and step_b:
            groups.append(",".join(str(t) for t, _ in a[start[0] : i]) + "|" + ",".join(str(t) for t, _ in b[start[1] : j]))
            start = i, j
        if i == len(a):
            return groups, links
        end_a, end_b = end_a + step_a * len(a[i][1]), end_b + step_b * len(b[j][1])


@pytest.mark.parametrize("block_bytes, at_a_time", [(16_000_000, 1_000_000), (500, 40)])
def test_alignment_matches_a_walk_along_each_text(spark, monkeypatch, encodings, block_bytes, at_a_time):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment, "IDS_AT_A_TIME", at_a_time)
    draw = random.Random(2)
    words = "the unalignable Tokenizers straße 2024 don't (brackets) hyphen-ated naïve ...".split()
    rows = list(enumerate(TEXTS + [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(40)])) + [(None, "no id"), (3, "twice")]
    found, documents = [], Counter()
    for i, text in rows:
        a, b = encodings(text) if text else ([], None)
        found.append((i, len(a), len(b), *walked(a, b)) if b else (i, 0, 0, [], []))
        documents.update(set(found[-1][4]))
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = [
        (str(i), n_a, n_b, len(g), len(l), sum(documents[p] == most[p[0]] for p in l), sum(documents[p] for p in l), ";".join(g))
        for i, n_a, n_b, g, l in found
    ]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, block int, groups string")
    got = alignment.align_tokenizers(frame).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:]) for r in got) == sorted(expected)
    assert alignment.align_tokenizers(frame.filter("false")).count() == 0
