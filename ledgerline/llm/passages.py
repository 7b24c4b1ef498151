"""Removal of passages that repeat across documents, found by recompression.

Words are named by hash.  Two rounds then name pairs: every name belongs to one
of two sides, and where one of the first side meets one of the second, the pair
gets a name of its own.  Whether two neighbours pair up depends on them alone,
so equal passages get equal symbols, but for their first and last few words,
wherever they occur.  Each window of words is represented by the smallest run of
neighbouring symbols in its interior: two of the second round with the one of
the first round before them.  Windows that are equal have equal
representatives, and neighbouring windows often share one.

Only these symbol names are compared across the corpus at first.  Windows whose
representative occurs in several documents are then compared as a whole, which
verifies the repeats and finds the first document of each.

Documents are dealt into blocks.  A block sends a name once, however many of
its documents have it, so a passage in a large part of the corpus stays small.
The texts are shuffled once, to form the blocks; all three steps read that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import table, text_or_empty

#: Consecutive words that make a repeat.
WINDOW = 13
#: Words that decide on a run of symbols: two before the start of the second-round symbols, and eight from there on.
CONTEXT = 10
#: Bytes of text in a block, about.
BLOCK_BYTES = 6_000_000
#: Stands for a null id, after all others.
NO_ID = np.iinfo(np.int64).max

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(29))


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """A name for each run of ``size`` names."""
    n = max(0, len(names) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + names[i : i + n]
    return _mixed(total)


def symbols(names: np.ndarray, rounds: int = 2) -> list[tuple[np.ndarray, np.ndarray]]:
    """The symbols after each round of naming pairs: the words where they start, and their names."""
    starts, found = np.arange(len(names)), []
    for number in range(rounds):
        second = _mixed(names + np.uint64(number + 1)) >> np.uint64(63) == 1
        paired = np.flatnonzero(~second[:-1] & second[1:])
        named = names.copy()
        named[paired] = _mixed(names[paired] * _STEP + names[paired + 1])
        kept = np.ones(len(names), bool)
        kept[paired + 1] = False
        names, starts = named[kept], starts[kept]
        found.append((starts, names))
    return found


def representatives(names: np.ndarray) -> np.ndarray:
    """For each window of words, the smallest name of a run of symbols that the window's own words decide.

    A second-round symbol has at most four words, so one starts at one of the
    four places that leave room for the run's context.
    """
    n = max(0, len(names) - WINDOW + 1)
    if not n:
        return np.zeros(0, np.uint64)
    (low_starts, low), (starts, high) = symbols(names)
    before = np.searchsorted(low_starts, starts) - 1
    inside = np.flatnonzero((starts[:-1] >= 2) & (before[:-1] >= 0))
    runs = _mixed((low[before[inside]] * _STEP + high[inside]) * _STEP + high[inside + 1])
    at_start = np.full(len(names), _LAST)
    at_start[starts[inside] - 2] = runs
    smallest = at_start[:n]
    for i in range(1, WINDOW - CONTEXT + 1):
        smallest = np.minimum(smallest, at_start[i : i + n])
    return smallest


class Block:
    """The words of a block's documents, one after the other."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].tolist()
        order = np.array([NO_ID if pd.isna(i) else int(i) for i in self.ids], np.int64)
        self.words = [text.encode("utf-8", "replace").split() for text in rows["text"]]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        total = int(self.sizes.sum())
        self.names = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(self.words)), np.uint64, total)
        of_word = np.repeat(np.arange(len(self.words)), self.sizes)
        n = max(0, total - WINDOW + 1)
        #: First words of the windows that lie within one document, and the ids of those documents.
        self.windows = np.flatnonzero(of_word[:n] == of_word[total - n :])
        self.documents = of_word[self.windows]
        self.order = order[self.documents]


def _dealt(block: int, buckets: int, keys: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket with its keys, and what belongs to them, in binary form."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    parts = [p for p in np.split(order, cuts) if len(p)]
    rows = {"bucket": [int(bucket[p[0]]) for p in parts], "block": block, "names": [keys[p].tobytes() for p in parts]}
    return pd.DataFrame(rows | {name: [values[p].tobytes() for p in parts] for name, values in columns.items()})


def _joined(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, values)), kind)


def _first_and_last(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each name once, in order, with the smallest first and largest last of its rows."""
    order = np.argsort(names, kind="stable")
    names = names[order]
    starts = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1]))) if len(names) else np.zeros(0, np.int64)
    if not len(starts):
        return names, first, last
    return names[starts], np.minimum.reduceat(first[order], starts), np.maximum.reduceat(last[order], starts)


def _places(names: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names are among the sorted ones, and where."""
    at = np.minimum(np.searchsorted(among, names), max(0, len(among) - 1))
    return (among[at] == names if len(among) else np.zeros(len(names), bool)), at


def remove_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every passage that also starts in a document with a smaller id.

    A repeat is a run of ``WINDOW`` words or more, whatever white space
    separates them.  All documents are compared as they came, so what is
    removed from one still counts for the others.  Returns one row per
    document: the id, ``kept_text`` (the words that stay, joined by one space),
    ``n_words`` and ``n_removed``.

    Ids are integers.  A null id counts as larger than all others, and rows
    with equal ids leave each other alone.  Null, empty and short texts keep
    all their words; an empty table gives an empty result, and further columns
    are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))).groupBy("block")

    def name_windows(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        found = np.stack([representatives(block.names)[block.windows], block.documents.astype(np.uint64)], axis=1)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        names, times = np.unique(found[np.append(True, (found[1:] != found[:-1]).any(axis=1))][:, 0] if len(found) else found[:, 0], return_counts=True)
        # A name that several documents of the block have is sent twice.
        return _dealt(key[0], n_blocks, np.repeat(names, np.minimum(times, 2)))

    def shared_names(rows: pd.DataFrame) -> pd.DataFrame:
        names, times = np.unique(_joined(rows["names"], np.uint64), return_counts=True)
        shared, replies = names[times > 1], []
        for sent in rows["names"]:
            mine = np.unique(np.frombuffer(bytes(sent), np.uint64))
            replies.append(mine[_places(mine, shared)[0]].tobytes())
        return pd.DataFrame({"block": rows["block"], "names": replies})

    def compare_windows(key: tuple, rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        shared = np.sort(_joined(replies["names"], np.uint64))
        if not len(rows) or not len(shared):
            return _dealt(0, n_blocks, np.zeros(0, np.uint64), first=np.zeros(0, np.int64), last=np.zeros(0, np.int64))
        block = Block(rows)
        alike = _places(representatives(block.names)[block.windows], shared)[0]
        whole = window_names(block.names, WINDOW)[block.windows[alike]]
        names, first, last = _first_and_last(whole, block.order[alike], block.order[alike])
        return _dealt(key[0], n_blocks, names, first=first, last=last)

    def first_documents(rows: pd.DataFrame) -> pd.DataFrame:
        names, first, last = _first_and_last(
            _joined(rows["names"], np.uint64), _joined(rows["first"], np.int64), _joined(rows["last"], np.int64)
        )
        names, first = names[first < last], first[first < last]
        replies = []
        for sent, latest in zip(rows["names"], rows["last"]):
            mine = np.frombuffer(bytes(sent), np.uint64)
            found, at = _places(mine, names)
            at = at[found]
            later = np.frombuffer(bytes(latest), np.int64)[found] > first[at]
            replies.append((names[at[later]].tobytes(), first[at[later]].tobytes()))
        return pd.DataFrame({"block": rows["block"], "names": [n for n, _ in replies], "first": [f for _, f in replies]})

    def cut(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        removed = np.zeros(len(block.names) + 1, np.int64)
        names = _joined(replies["names"], np.uint64)
        if len(names):
            order = np.argsort(names)
            names, first = names[order], _joined(replies["first"], np.int64)[order]
            found, at = _places(window_names(block.names, WINDOW)[block.windows], names)
            repeats = block.windows[found & (first[at] < block.order)]
            removed[repeats] += 1
            removed[repeats + WINDOW] -= 1
        stays = np.cumsum(removed[:-1]) == 0
        ends = np.cumsum(block.sizes)
        kept = [stays[end - size : end] for end, size in zip(ends.tolist(), block.sizes.tolist())]
        return pd.DataFrame(
            {
                "id": rows["id"],
                "kept_text": [b" ".join(compress(words, stay)).decode("utf-8", "replace") for words, stay in zip(block.words, kept)],
                "n_words": block.sizes,
                "n_removed": block.sizes - np.array([int(stay.sum()) for stay in kept], np.int64),
            }
        )

    named = blocks.applyInPandas(name_windows, "bucket long, block long, names binary")
    shared = named.groupBy("bucket").applyInPandas(shared_names, "block long, names binary")
    compared = blocks.cogroup(shared.groupBy("block")).applyInPandas(
        compare_windows, "bucket long, block long, names binary, first binary, last binary"
    )
    firsts = compared.groupBy("bucket").applyInPandas(first_documents, "block long, names binary, first binary")
    result = blocks.cogroup(firsts.groupBy("block")).applyInPandas(cut, f"id {kind}, kept_text string, n_words long, n_removed long")
    return result.withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across all documents removed from all but the first: what is left of each text."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
