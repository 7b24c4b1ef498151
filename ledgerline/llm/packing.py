"""Packing documents into training sequences, with bounds that certify the result.

Tasks pack their share of the documents by best-fit decreasing.  How the
lengths are spread over the tasks depends on how the documents are stored, so a
share may be packed as well as can be and still waste space that the pieces of
another would fill.  A lower bound from the lengths of all pieces tells how
many sequences may be saved.  While there are any, the emptiest sequences of
all tasks are opened again, as many as have the space for it: their pieces are
spread evenly over new shares and packed anew.  Only lengths take part; token
ids never leave the task that made them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.best_fit import best_fit_decreasing, fewest_bins_of_counts
from ledgerline.llm.common import checkpointed, stored, table, text_or_empty
from ledgerline.llm.tokens import pieces, read_ranks, text_encoder

#: Token ids in a sequence.
CAPACITY = 2048
#: The id that ends each document.
END_ID = 0
#: Pieces that are packed at a time; bounds the memory of a task.
SHARE = 200_000
#: Exchanges at most.
EXCHANGES = 4
#: Documents that are encoded at a time.
TEXTS_AT_A_TIME = 256


def document_pieces(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    ranks_path: str | None = None,
    keep_ids: bool = False,
) -> DataFrame:
    """The pieces that documents are cut into: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and an end id.  Only one that is longer than a
    sequence is cut; all its pieces but perhaps the first are full.  Null and
    empty texts are the end id alone.  Repeated rows each give their own
    pieces.

    With ``keep_ids`` there are two more columns: ``document``, a number that
    tells the rows of ``documents`` apart, and ``ids``, the token ids as
    little-endian unsigned 32-bit integers.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # under 1 MB

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                part = batch.iloc[at : at + TEXTS_AT_A_TIME]
                rows, kept = [], []
                for row, ids in enumerate(encoder.encode(part["text"].tolist())):
                    ids = np.append(ids, encoder.kind.type(END_ID)).astype("<u4")
                    for piece, (start, length) in enumerate(pieces(len(ids), capacity)):
                        rows.append((row, piece, start, length, zlib.crc32(ids[start : start + length])))
                        if keep_ids:
                            kept.append(ids[start : start + length].tobytes())
                columns = np.array(rows, np.int64).T
                found = pd.DataFrame(dict(zip(("piece", "start", "length", "ids_crc32"), columns[1:])))
                found.insert(0, "doc_id", part["doc_id"].to_numpy()[columns[0]])
                yield found.assign(document=part["document"].to_numpy()[columns[0]], ids=kept) if keep_ids else found
        encoder.forget()

    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    if keep_ids:
        texts, schema = texts.withColumn("document", F.monotonically_increasing_id()), f"{schema}, document long, ids binary"
    return texts.mapInPandas(cut, schema)


def _pack_shares(capacity: int, round_number: int):
    """A function that packs the rows of a task in shares; ``free`` is the space that a row's sequence has left."""

    def packed(rows: pd.DataFrame, first_bin: int) -> tuple[pd.DataFrame, int]:
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        free = capacity - np.bincount(bins, weights=rows["length"]).astype(np.int64)
        return rows.assign(sequence_id=first_bin + bins, offset=offsets, free=free[bins]), first_bin + len(free)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_bin = (round_number << 56) + (TaskContext.get().partitionId() << 32)
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n >= SHARE:
                done, next_bin = packed(pd.concat(waiting, ignore_index=True), next_bin)
                yield done
                waiting, n = [], 0
        if n:
            yield packed(pd.concat(waiting, ignore_index=True), next_bin)[0]

    return run


def _counts(rows: DataFrame, column: str, capacity: int) -> np.ndarray:
    """How many rows have each value from 0 to ``capacity``."""
    counts = np.zeros(capacity + 1, np.int64)
    for value, n in rows.groupBy(column).count().collect():
        counts[value] = n
    return counts


def pack_pieces(found: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """Rows with a ``length`` placed in as few sequences as possible: adds ``sequence_id`` and ``offset``.

    Lengths must lie between 1 and ``capacity``.  The offsets within a sequence
    leave no gap.  An empty table gives an empty result.  Existing columns
    called ``sequence_id``, ``offset`` and ``free`` are replaced.
    """
    # Written first: in one go, each task would keep a Python worker that encodes beside the one that packs.
    found = checkpointed(found)
    columns = [f for f in found.schema if f.name not in ("sequence_id", "offset", "free")]
    names = [f"`{f.name}`" for f in columns]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + ", sequence_id long, offset long, free long"
    placed = checkpointed(found.select(names).mapInPandas(_pack_shares(capacity, 0), schema))
    fewest = fewest_bins_of_counts(_counts(placed, "length", capacity), capacity)
    everything = False
    for exchange in range(1, EXCHANGES + 1):
        by_space = _counts(placed.filter("offset = 0"), "free", capacity)
        excess = int(by_space.sum()) - fewest
        if not excess:
            break
        # The emptiest sequences that together have the space to save the excess.
        space = np.cumsum((by_space * np.arange(capacity + 1))[::-1])[::-1]
        least = 1 if everything else int(np.flatnonzero(space >= excess * capacity)[-1])
        pool = placed.filter(F.col("free") >= least)
        # Spread by place, which no two rows share, so that every share gets a like mix.
        shares = -(-pool.count() // SHARE)
        mixed = pool.repartition(shares, F.xxhash64(F.lit(exchange), "sequence_id", "offset")).select(names)
        again = checkpointed(mixed.mapInPandas(_pack_shares(capacity, exchange), schema))
        if again.filter("offset = 0").count() < by_space[least:].sum():
            placed = placed.filter(F.col("free") < least).unionByName(again)
        elif least == 1:
            break
        else:
            everything = True
    return placed.drop("free")


def training_pieces(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents with their place in the training sequences and their token ids.

    The ids of a sequence are those of its pieces in the order of ``offset``;
    positions start again at each piece.  Only lengths take part in the
    packing; the ids are joined to the places once, by document and piece.
    """
    found = stored(document_pieces(documents, id_column=id_column, text_column=text_column, keep_ids=True))
    return pack_pieces(found.drop("ids")).join(found.select("document", "piece", "ids"), ["document", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences: where each piece of each document lies."""
    return pack_pieces(document_pieces(table(spark, folder, "documents")))
