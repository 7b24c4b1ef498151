"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at
the same byte, the text falls apart into groups, each the same bytes in either
vocabulary.  To find them, every token points to the overlapping token that
reaches farthest to the right.  Following two pointers at once, again and
again, takes every token to the last one of its group in a few steps over whole
arrays, however long the groups are.

How often two ids stand for overlapping bytes is counted over all documents.
The encoded documents are shuffled once, into blocks.  A block sends each pair
of ids once, with its number of documents, and gets the total back, so neither
the pairs nor the documents are ever gathered in one place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import table, text_or_empty
from ledgerline.llm.tokens import read_ranks, text_encoder

#: File of the second vocabulary, in the folder that TOKENIZER_DIR names.
PIECES_FILE = "piece_bpe_32k.model"
#: Bytes of text in a block, about.
BLOCK_BYTES = 4_000_000
#: Bytes of token ids that are aligned at a time.
IDS_AT_A_TIME = 1_000_000
#: Documents that are encoded at a time.
TEXTS_AT_A_TIME = 256


def read_pieces(path: str | None = None) -> bytes:
    """The content of a piece vocabulary's file; by default the 32k one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


class TwoEncoders:
    """Encodes a space and a text with a byte-level vocabulary and with a piece vocabulary."""

    def __init__(self, ranks: bytes, pieces: bytes):
        first = text_encoder(ranks)
        self.encode_first = first.encoding.encode_ordinary
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_of = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        #: Bytes that each id of the two vocabularies stands for.
        self.widths = first.widths, np.array(list(map(len, self.bytes_of)), np.int64)
        self.kind = np.dtype("<u2" if max(map(len, self.widths)) <= 1 << 16 else "<u4")

    def _piece_bytes(self, piece: int) -> bytes:
        text = self.second.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.second.is_byte(piece) else text.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The ids in both vocabularies, in binary form; none if the piece vocabulary changes the text's bytes."""
        pieces = self.second.encode(text, num_threads=1)
        if not text or b"".join(map(self.bytes_of.__getitem__, pieces)) != b" " + text.encode("utf-8", "replace"):
            return b"", b""
        return np.array(self.encode_first(" " + text), self.kind).tobytes(), np.array(pieces, self.kind).tobytes()


@lru_cache(maxsize=2)
def two_encoders(ranks: bytes, pieces: bytes) -> TwoEncoders:
    """The encoders of two vocabulary files; a Python worker keeps them between tasks."""
    return TwoEncoders(ranks, pieces)


class Alignment(NamedTuple):
    """The tokens of two encodings of the same bytes: their groups, and the pairs that overlap, by place."""

    group_a: np.ndarray
    group_b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray


def last_of_group(points_to: np.ndarray) -> np.ndarray:
    """Where each token ends up when the pointers are followed; each step doubles the distance."""
    while True:
        farther = points_to[points_to]
        if np.array_equal(farther, points_to):
            return points_to
        points_to = farther


def align(widths_a: np.ndarray, widths_b: np.ndarray) -> Alignment:
    """Groups and links of two encodings, from the number of bytes of each token; both sum up to the same."""
    ends_a, ends_b = np.cumsum(widths_a), np.cumsum(widths_b)
    n = len(ends_a)
    # How many tokens end up to each byte.
    upto_a, upto_b = (np.cumsum(np.bincount(ends, minlength=int(widths_a.sum()) + 1)) for ends in (ends_a, ends_b))
    first, last = upto_b[ends_a - widths_a], upto_b[ends_a - 1]
    # A token of A that ends with one of B is the last of its group and points to itself.
    from_a = np.where(upto_b[ends_a] == last, n + last, np.arange(n))
    ends_at = last_of_group(np.concatenate((from_a, upto_a[ends_b - 1])))
    number = np.cumsum(ends_at[:n] == np.arange(n)) - 1
    n_links = last - first + 1
    linked_a = np.repeat(np.arange(n), n_links)
    linked_b = np.arange(len(linked_a)) - np.repeat(np.cumsum(n_links) - n_links - first, n_links)
    return Alignment(number[ends_at[:n]], number[ends_at[n:]], linked_a, linked_b)


def _spelled(n_ids: int, marks: tuple[bytes, bytes]) -> np.ndarray:
    """The decimal form of each id with either mark behind it."""
    return np.array([b"%d%s" % (i, mark) for i in range(n_ids) for mark in marks])


class Aligned:
    """Documents' ids in two vocabularies, aligned one after the other."""

    def __init__(self, rows: pd.DataFrame, encoders: TwoEncoders):
        self.a, self.b = (np.frombuffer(b"".join(rows[c]), encoders.kind).astype(np.int64) for c in ("a", "b"))
        self.n_a, self.n_b = (rows[c].map(len).to_numpy(np.int64) // encoders.kind.itemsize for c in ("a", "b"))
        self.found = align(encoders.widths[0][self.a], encoders.widths[1][self.b])
        n = np.arange(len(rows))
        self.document_a = np.repeat(n, self.n_a)
        #: The document and the pair of ids of each link.
        self.document = self.document_a[self.found.linked_a]
        self.pairs = self.a[self.found.linked_a] * len(encoders.widths[1]) + self.b[self.found.linked_b]

    def pair_counts(self) -> np.ndarray:
        """The distinct pairs and in how many documents each occurs."""
        n = len(self.n_a)
        keys = np.sort(self.pairs * n + self.document)
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
        return np.stack(np.unique(keys // n, return_counts=True))

    def groups(self, spelled: tuple[np.ndarray, np.ndarray]) -> tuple[list[str], np.ndarray]:
        """Each document's groups as text, and their number."""
        n_groups = int(self.found.group_a[-1]) + 1 if len(self.a) else 0
        upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=n_groups)) for g in self.found[:2])
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[upto_a - 1] = last_b[upto_b - 1] = 1
        # A group's ids of the first vocabulary come before those of the second.
        place_a = np.arange(len(self.a)) + np.concatenate(([0], upto_b))[self.found.group_a]
        place_b = np.arange(len(self.b)) + upto_a[self.found.group_b]
        texts = np.zeros(len(self.a) + len(self.b), max(s.dtype for s in spelled))
        texts[place_a] = spelled[0][2 * self.a + last_a]
        texts[place_b] = spelled[1][2 * self.b + last_b]
        lengths = np.concatenate(([0], np.cumsum(np.count_nonzero(texts.view(np.uint8).reshape(-1, texts.itemsize), axis=1))))
        joined = texts.tobytes().replace(b"\0", b"").decode()
        ends = lengths[np.cumsum(self.n_a + self.n_b)]
        starts = np.concatenate(([0], ends[:-1]))
        first_group = np.bincount(self.document_a[np.flatnonzero(last_a)], minlength=len(self.n_a))
        return [joined[s : max(s, e - 1)] for s, e in zip(starts.tolist(), ends.tolist())], first_group


def _parts(rows: pd.DataFrame, n_bytes: int) -> Iterator[pd.DataFrame]:
    """The rows in parts with ``n_bytes`` of ids, about."""
    so_far = rows["a"].map(len).cumsum().to_numpy() // n_bytes
    for at in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(so_far)) + 1):
        yield rows.iloc[at]


def align_tokenizers(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranks_path: str | None = None,
    pieces_path: str | None = None,
) -> DataFrame:
    """One row per document: how its tokens in a byte-level vocabulary (A) match those in a piece vocabulary (B).

    Columns: the id; ``n_a`` and ``n_b``, the tokens; ``groups``, the ids of
    each smallest run of tokens that both cut alike, as ``a1,a2|b1;a3|b2``;
    ``n_groups``; ``n_links``, the pairs of an A and a B token that share
    bytes; ``count_sum``, over those pairs the number of documents that link
    the same two ids; ``n_best``, the pairs for which no other B id has a
    larger number with the A id.

    A space is put before each text in both vocabularies.  Null and empty
    texts, and those whose bytes a vocabulary changes, have no tokens.  Repeated
    rows count as documents of their own.  An empty table gives an empty
    result; further columns are ignored.
    """
    context = documents.sparkSession.sparkContext
    ranks, pieces = context.broadcast(read_ranks(ranks_path)), context.broadcast(read_pieces(pieces_path))  # 1 MB at most
    kind = documents.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoders = two_encoders(ranks.value, pieces.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                part = batch.iloc[at : at + TEXTS_AT_A_TIME]
                ids = pd.DataFrame(list(map(encoders.encode, part["text"])), columns=["a", "b"])
                yield pd.concat([part[["id", "block"]].reset_index(drop=True), ids], axis=1)

    def count_pairs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        encoders, found = two_encoders(ranks.value, pieces.value), []
        for part in _parts(rows, at_a_time):
            found.append(Aligned(part, encoders).pair_counts())
        pairs, at = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([n for _, n in found]), len(pairs)).astype(np.int64)
        return pd.DataFrame({"block": key[0], "pair": pairs, "documents": counts})

    def describe(key: tuple, rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        encoders = two_encoders(ranks.value, pieces.value)
        spelled = tuple(_spelled(len(w), marks) for w, marks in zip(encoders.widths, ((b",", b"|"), (b",", b";"))))
        counts = counts.sort_values("pair")
        known, total, best = (counts[c].to_numpy() for c in ("pair", "total", "best"))
        results = []
        for part in _parts(rows, at_a_time):
            aligned = Aligned(part, encoders)
            groups, n_groups = aligned.groups(spelled)
            at = np.searchsorted(known, aligned.pairs)
            sums = [np.bincount(aligned.document, w, len(part)).astype(np.int64) for w in (None, best[at], total[at])]
            columns = [part["id"], aligned.n_a, aligned.n_b, n_groups, *sums, groups]
            results.append(pd.DataFrame(dict(zip(names, columns))))
        return pd.concat(results)

    at_a_time = IDS_AT_A_TIME
    n_pieces = len(two_encoders(ranks.value, pieces.value).widths[1])
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    texts = documents.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    n_blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    placed = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)))
    blocks = placed.mapInPandas(encode, f"id {kind}, block long, a binary, b binary").groupBy("block")
    pairs = blocks.applyInPandas(count_pairs, "block long, pair long, documents long")
    totals = pairs.groupBy("pair").agg(F.sum("documents").alias("total"))
    # One A id has at most as many pairs as the B vocabulary has ids.
    most = F.max("total").over(Window.partitionBy(F.floor(F.col("pair") / n_pieces)))
    rated = totals.withColumn("best", F.col("total") == most)
    counts = pairs.select("block", "pair").join(rated, "pair")
    result = blocks.cogroup(counts.groupBy("block")).applyInPandas(
        describe, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
    return result.withColumnRenamed("id", id_column)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in two vocabularies matched with each other."""
    aligned = align_tokenizers(table(spark, folder, "documents"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", groups).drop("groups")
