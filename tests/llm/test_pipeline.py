"""The whole pipeline: its output holds the token ids of the documents that it keeps."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.common import table
from ledgerline.llm.packing import CAPACITY, training_pieces
from ledgerline.llm.tokens import read_ranks, text_encoder
from tests.conftest import folder


def rebuilt(rows):
    """(doc_id, text) of each document, from the token ids of its pieces."""
    documents, encoding = {}, text_encoder(read_ranks()).encoding
    for row in sorted(rows, key=lambda r: (r.document, r.piece)):
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        documents.setdefault((row.document, row.doc_id), []).append(row.ids)
    for (_, doc_id), parts in documents.items():
        ids = np.frombuffer(b"".join(parts), "<u4")
        assert ids[-1] == 0
        yield doc_id, encoding.decode(ids[:-1].tolist())


def assert_gapless(rows):
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values(), default=0) <= CAPACITY


def test_every_copy_of_a_text_can_be_rebuilt(spark):
    texts = [(1, "one text"), (1, "one text"), (2, None), (3, ""), (None, "no id"), (4, "many words " * 3000), (5, "𝄞 é\n\n  x ")]
    rows = training_pieces(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(rebuilt(rows), key=str) == sorted(((i, t or "") for i, t in texts), key=str)
    assert_gapless(rows)
    assert training_pieces(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_pipeline_ends_in_the_texts_that_it_keeps(spark, data):
    rows = corpus_pipeline.run(spark, folder(data)).collect()
    assert_gapless(rows)
    given = table(spark, folder(data), "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = list(rebuilt(rows))
    assert kept and set(kept) <= {tuple(r) for r in given.collect()}
