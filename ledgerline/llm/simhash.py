"""Near-duplicate detection by SimHash with bit-sliced comparison.

A text's fingerprint has 64 bits; near copies differ in few of them.  Equal
fingerprints are compared once.  The bits are cut into two more blocks than may
differ, so two near fingerprints agree on at least two whole blocks: each
fingerprint is sent to one bucket for every pair of blocks, and only those of a
bucket are compared.

Within a bucket the fingerprints are stored as bit planes: plane b holds bit b
of all of them, as one long integer.  Comparing one fingerprint with the whole
bucket takes a few bitwise operations per plane, which count the differing bits
of all others at once, and stops as soon as all of them differ too much.  What
is near joins its group and is not compared with again by later ones, so a
bucket full of near copies takes few steps and gives one link per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed, fresh_name, table, text_or_empty
from ledgerline.llm.components import connected_components

SHINGLE_WORDS = 4
#: Bits in which linked fingerprints may differ.
RADIUS = 4
BITS = 64
#: Shingles whose bits are counted at a time.
SHINGLES_AT_A_TIME = 65_536


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words.

    A to Z count as lower case.  Shingles are runs of words joined by one
    space, repeats included; a shorter text is one shingle.  A bit is set if it
    is set in over half of the shingles' hashes.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    first_ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    n = len(first_ends)
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_A_TIME):
        spans = zip(starts[at : at + SHINGLES_AT_A_TIME].tolist(), first_ends[at : at + SHINGLES_AT_A_TIME])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text, its bits as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def bit_planes(prints: np.ndarray) -> list[int]:
    """One integer per bit; its bit i is that bit of fingerprint i."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [int.from_bytes(plane.tobytes(), "little") for plane in np.packbits(bits.T, axis=1, bitorder="little")]


def within_radius(value: int, planes: list[int], lanes: int, radius: int) -> int:
    """Those of ``lanes`` whose fingerprint differs from ``value`` in at most ``radius`` bits.

    All lanes are counted at once, in counters whose bits lie in separate
    integers.  They start so high that a lane's counter overflows at
    ``radius + 1`` differing bits.  Two planes are added at a time: a
    carry-save adder takes both into the lowest counter bit.
    """
    width = (radius + 1).bit_length()
    start = (1 << width) - radius - 1
    counter = [lanes if start >> i & 1 else 0 for i in range(width)]
    far = 0
    for bit in range(0, BITS, 2):
        a = planes[bit] ^ lanes if value >> bit & 1 else planes[bit]
        b = planes[bit + 1] ^ lanes if value >> bit + 1 & 1 else planes[bit + 1]
        one = a ^ b
        low = counter[0]
        counter[0] = low ^ one
        carry = a & b | low & one
        for i in range(1, width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        far |= carry
        if far & lanes == lanes:
            return 0
    return lanes & ~far


def set_bits(lanes: int) -> list[int]:
    """The places of the set bits of an integer."""
    data = np.frombuffer(lanes.to_bytes(lanes.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


def links_within(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs (member, first of its group) that connect all fingerprints linked within the bucket."""
    planes = bit_planes(prints)
    values = prints.tolist()
    left = (1 << len(values)) - 1
    links = []
    while left:
        first = (left & -left).bit_length() - 1
        left &= left - 1
        reached = [first]
        while reached and left:
            near = within_radius(values[reached.pop()], planes, left, radius)
            if near:
                left ^= near
                members = set_bits(near)
                reached += members
                links += [(m, first) for m in members]
    return links


def _links_by_bucket(radius: int):
    """A function that turns rows sorted by bucket into links between fingerprints."""

    def linked(buckets: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        edges = np.flatnonzero(np.diff(buckets)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(buckets)]))
        pairs = []
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            pairs += [(start + a, start + b) for a, b in links_within(prints[start:end], radius)]
        at = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": prints[at[:, 0]].view(np.int64), "b": prints[at[:, 1]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the bucket that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            buckets, prints = batch["bucket"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            if waiting and buckets[-1] == waiting[0][0][0]:
                waiting.append((buckets, prints))
                continue
            last = int(np.searchsorted(buckets, buckets[-1]))
            done = [*waiting, (buckets[:last], prints[:last])]
            yield linked(np.concatenate([b for b, _ in done]), np.concatenate([p for _, p in done]))
            waiting = [(buckets[last:], prints[last:])]
        if waiting:
            yield linked(np.concatenate([b for b, _ in waiting]), np.concatenate([p for _, p in waiting]))

    return run


def _buckets(value: Column, radius: int) -> Column:
    """One bucket per pair of bit blocks, as an array of longs."""
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [
        F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << high - low) - 1)) for low, high in zip(cuts, cuts[1:])
    ]
    return F.array(*[F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(combinations(blocks, 2))])


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within the radius, from distinct ones in column ``print``."""
    placed = prints.select("print", F.explode(_buckets(F.col("print"), radius)).alias("bucket"))
    in_order = placed.repartition("bucket").sortWithinPartitions("bucket")
    return in_order.mapInPandas(_links_by_bucket(radius), "a long, b long")


def _signed(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    return checkpointed(
        documents.select(
            F.col(id_column).alias("id"),
            fingerprints(text_or_empty(text_column), shingle_words).alias("print"),
            F.xxhash64(text_column).alias("text_key"),
        )
    )


def _classes(signed: DataFrame, radius: int) -> DataFrame:
    """Rows (``print``, ``group``): the smallest fingerprint that each one is connected with."""
    prints = checkpointed(signed.select("print").distinct())
    groups = connected_components(near_links(prints, radius))
    joined = prints.join(groups, F.col("print") == F.col("node"), "left")
    return joined.select("print", F.coalesce("component", "print").alias("group"))


def near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id reachable over fingerprints that differ
    in at most ``radius`` bits, the document's own included; null ids count
    only if a component has no other, and then it is null.  Null and empty
    texts have fingerprint zero and are linked like any other.  Repeated rows
    are in the same component; further columns are ignored.
    """
    signed = _signed(documents, id_column, text_column, shingle_words)
    classes = checkpointed(_classes(signed, radius))
    firsts = signed.groupBy("print").agg(F.min("id").alias("id")).join(classes, "print")
    smallest = firsts.groupBy("group").agg(F.min("id").alias("component_id"))
    # Written first, so that the join below reads two plain shuffles and Spark can split a hot fingerprint.
    components = checkpointed(classes.join(smallest, "group").select("print", "component_id"))
    return signed.join(components, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """The documents with one of each group of near duplicates, that with the smallest id.

    A null id loses to any other.  Rows equal in id and text count as one
    document and stay or go together.
    """
    signed = _signed(documents, id_column, text_column, shingle_words)
    classes = checkpointed(_classes(signed, radius))
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    firsts = signed.groupBy("print").agg(F.min(key).alias("first")).join(classes, "print")
    of_id, of_key = fresh_name(documents, "kept_id"), fresh_name(documents, "kept_key")
    kept = firsts.groupBy("group").agg(F.min("first").alias("first"))
    kept = checkpointed(kept.select(F.col("first.id").alias(of_id), F.col("first.text_key").alias(of_key)))
    same = F.col(f"`{id_column}`").eqNullSafe(F.col(of_id)) & (F.xxhash64(text_column) == F.col(of_key))
    return documents.join(kept, same, "left_semi")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents: each one's fingerprint and the smallest id of its group."""
    return near_duplicates(table(spark, folder, "documents"))
