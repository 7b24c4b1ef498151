"""Texts for filling gaps: exact cuts, round trips and the index of character offsets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import infill

ALPHABET = "aaaa  éß日𝄞\n"
# Made up for the tests.
TEXTS = [None, "", "a", "日", "has <M> inside", "ends with <", "<S", "P>", "Grüße 𝄞 日本語", "x" * 9000, "é" * 9000, "ab日𝄞" * 3000]


@pytest.mark.parametrize("bound", [2, 127])
@pytest.mark.parametrize("text", ["", "a", "é" * 5000, "a" * 5000 + "𝄞" * 5000 + "a" * 5000])
def test_index_gives_every_offset(text, bound):
    index = infill.OffsetIndex(np.frombuffer(text.encode(), np.uint8), bound)
    expected = np.cumsum([0, *(len(c.encode()) for c in text)])
    assert index.offsets(np.arange(len(text) + 1)).tolist() == expected.tolist()
    assert np.abs(index.differences.astype(int)).max() <= bound


def test_few_segments_cover_even_text():
    draw = random.Random(1)
    text = "".join(draw.choices(ALPHABET, k=200_000))
    assert len(infill.OffsetIndex(np.frombuffer(text.encode(), np.uint8)).starts) < 200


@pytest.mark.parametrize("batch_bytes", [8_000_000, 100])
def test_outputs_hold_the_parts_and_give_back_the_text(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(infill, "BATCH_BYTES", batch_bytes)
    draw = random.Random(4)
    rows = list(enumerate(TEXTS * 3 + ["".join(draw.choices(ALPHABET, k=draw.randint(0, 80))) for _ in range(200)])) + [(None, "no id"), (7, "again")]
    frame = spark.createDataFrame([(i, t, "theirs", 0) for i, t in rows], "doc_id long, text string, form string, parts int")
    made = infill.fill_in_middle(frame)
    assert made.columns == [*frame.columns, "form_", "n_characters", "prefix_characters", "middle_characters", "output"]
    got = made.withColumn("restored", infill.restored_text(F.col("output"), F.col("form_"))).collect()
    assert len(got) == len(rows)
    for r in got:
        text, a, m = r.text or "", r.prefix_characters, r.middle_characters
        assert r.restored == text and r.n_characters == len(text) and r.form == "theirs"
        if r.form_ == "plain":
            assert r.output == text and a is None and m is None
        else:
            prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a : a + m], "<S>" + text[a + m :]
            assert r.output == (suffix + prefix if r.form_ == "spm" else prefix + suffix) + middle
    forms = [r.form_ for r in got]
    assert all(forms.count(f) > 10 for f in ("plain", "psm", "spm"))
    assert all(r.form_ == "plain" for r in got if not r.text or "<M>" in r.text)
    assert infill.fill_in_middle(frame.filter("false")).count() == 0
