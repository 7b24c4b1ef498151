"""Token-id output: fixed-width sequences of packed documents in binary form.

Each row is one row of an id matrix: as many little-endian ids as a sequence
has places, padded at the end.  Beside it lie the cumulative lengths of its
segments, for attention that stays within a document, and the places at which
positions start again.  Documents longer than a sequence are cut without loss.

Every task encodes its documents and packs them in blocks of bounded size, so
nothing shuffles and memory doesn't depend on the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.best_fit import best_fit_decreasing
from ledgerline.llm.common import table, text_or_empty
from ledgerline.llm.packing import CAPACITY, END_ID, TEXTS_AT_A_TIME
from ledgerline.llm.tokens import pieces, read_ranks, text_encoder

#: Token ids that are packed at a time.
BLOCK_IDS = 8_000_000
#: Sequences that a task hands over at a time.
ROWS_AT_A_TIME = 1_000


def token_sequences(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    ranks_path: str | None = None,
) -> DataFrame:
    """All documents as packed sequences, one per row.

    Columns: ``sequence_id``; ``length``, the places in use; ``input_ids``, the
    ids as little-endian numbers of ``id_bytes`` bytes each, padded with the
    end id; ``segment_ends``, the cumulative segment lengths from 0;
    ``position_resets``, the places where positions start at 0 again: the
    starts of documents, while a later piece of a cut one goes on from
    ``first_position``; and for each segment ``doc_ids`` and
    ``first_positions``.  Each document ends with an end id; null and empty
    texts are that id alone.  An empty table gives an empty result.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # under 1 MB

    def packed(found: list[tuple], first: int) -> Iterator[pd.DataFrame]:
        """found: (document, start, ids) of each piece."""
        bins, offsets = best_fit_decreasing(np.array([len(ids) for _, _, ids in found], np.int64), capacity)
        order = np.lexsort((offsets, bins))
        by_bin = np.split(order, np.flatnonzero(np.diff(bins[order])) + 1)
        for at in range(0, len(by_bin), ROWS_AT_A_TIME):
            rows = []
            for number, members in enumerate(by_bin[at : at + ROWS_AT_A_TIME], first + at):
                segments = [found[i] for i in members.tolist()]
                ids = np.concatenate([ids for _, _, ids in segments])
                ends = np.concatenate(([0], np.cumsum([len(ids) for _, _, ids in segments])))
                padded = np.pad(ids, (0, capacity - len(ids)), constant_values=END_ID)
                starts = [start for _, start, _ in segments]
                resets = [int(end) for end, start in zip(ends, starts) if start == 0]
                rows.append((number, len(ids), ids.itemsize, padded.tobytes(), ends.tolist(), resets, [d for d, _, _ in segments], starts))
            yield pd.DataFrame(rows, columns=names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(ranks.value)
        first, waiting, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                part = batch.iloc[at : at + TEXTS_AT_A_TIME]
                for document, ids in zip(part["doc_id"].tolist(), encoder.encode(part["text"].tolist())):
                    ids = np.append(ids, encoder.kind.type(END_ID))
                    waiting += [(document, start, ids[start : start + length]) for start, length in pieces(len(ids), capacity)]
                    n += len(ids)
                if n >= BLOCK_IDS:
                    yield from packed(waiting, first)
                    first, waiting, n = first + len(waiting), [], 0
        encoder.forget()
        if waiting:
            yield from packed(waiting, first)

    kind = documents.schema[id_column].dataType.simpleString()
    schema = (
        "sequence_id long, length int, id_bytes int, input_ids binary, segment_ends array<int>, "
        f"position_resets array<int>, doc_ids array<{kind}>, first_positions array<long>"
    )
    names = ["sequence_id", "length", "id_bytes", "input_ids", "segment_ends", "position_resets", "doc_ids", "first_positions"]
    texts = documents.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    return texts.mapInPandas(run, schema)


def position_ids(segment_ends: list[int], first_positions: list[int]) -> np.ndarray:
    """The position of each id within its document, for the places in use."""
    lengths = np.diff(segment_ends)
    starts = np.asarray(segment_ends[:-1])
    return np.arange(segment_ends[-1]) + np.repeat(np.asarray(first_positions) - starts, lengths)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed token-id sequences with segment lengths and position resets."""
    return token_sequences(table(spark, folder, "documents"))
