"""Near-duplicate detection by MinHash with a forest of sorted signature orders.

A text's signature holds the smallest of its shingles' hashes under many hash
functions, one byte of each.  Two texts agree in a value as often as their sets
of shingles overlap.  The forest holds every signature in several orders, each
starting at another value, and sorts each order.  Texts with the longest common
prefixes are then neighbours; those that share the first values form a region.

How deep a region is compared depends on how crowded it is.  One that fits in a
task's memory is compared as it is.  A larger one is cut where neighbours share
the least, so its parts share more values, and only the parts are compared
within themselves.  What such a cut separates stays together all the same: the
parts' groups are joined and left to the next step.

The forest thus gives bundles of texts that may be near duplicates.  Only
within bundles are the full sets of shingles compared, which decides on every
link.  Large bundles are dealt into parts, and each two parts are compared in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed, table, text_or_empty
from ledgerline.llm.components import connected_components

SHINGLE_WORDS = 5
#: Percentage of all shingles of two linked texts that both have, at least.
SIMILARITY = 85
#: Sorted orders in the forest.
ORDERS = 16
#: Values by which the starts of two orders differ.
STRIDE = 6
#: Values that the texts of a region share, at least; a link at the limit is missed in all orders once in 12,000 times.
DEPTH = 5
#: Values of a signature.
VALUES = ORDERS * STRIDE
#: Percentage by which the estimate from signatures may fall below the limit: four standard deviations.
MARGIN = 15
#: Texts of a region that are compared at a time.
ROOM = 4096
#: Shingles in a part of a bundle, about.
PART_SHINGLES = 2_000_000
#: Shingles that are hashed at a time.
SHINGLES_AT_A_TIME = 16_384

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Odd numbers, one for each value of a signature.
_FACTORS = np.random.default_rng(0).integers(0, 2**63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text by name, sorted; A to Z count as lower case.

    A text with fewer words than a shingle is one shingle, one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    names = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if 0 < len(names) < shingle_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)], np.uint64)
    total = np.zeros(max(0, len(names) - shingle_words + 1), np.uint64)
    for i in range(shingle_words):
        total = (total ^ (total >> np.uint64(31))) * _STEP + names[i : i + len(total)]
    return np.unique(total)


def signature(names: np.ndarray) -> bytes:
    """One byte of the smallest hash for each hash function."""
    smallest = np.full(VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(names), SHINGLES_AT_A_TIME):
        part = names[at : at + SHINGLES_AT_A_TIME]
        smallest = np.minimum(smallest, np.array([(part * factor).min() for factor in _FACTORS]))
    return ((smallest * _STEP) >> np.uint64(56)).astype(np.uint8).tobytes()


def signatures(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """For each text ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature``."""

    @F.pandas_udf("n_shingles long, set_key binary, signature binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for names in (shingles(t, shingle_words) for t in texts):
            rows.append((len(names), xxhash.xxh3_128_digest(names.tobytes()), signature(names)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    return of(text)


def linked_groups(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs (member, first of its group) that connect all of ``n`` items that are linked.

    ``near(i, others)`` tells which of the others are linked with item i.  An
    item that has joined a group is not compared with by later ones.
    """
    left, links = np.arange(n), []
    while len(left):
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            found = near(reached.pop(), left)
            if found.any():
                members = left[found].tolist()
                reached += members
                links += [(member, first) for member in members]
                left = left[~found]
    return links


def _agree(rows: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Whether the signatures of the others agree with that of row i in enough values."""
    return np.count_nonzero(rows[others] == rows[i], axis=1) >= (SIMILARITY - MARGIN) * VALUES / 100


def overlapping(sets: list[np.ndarray], rows: np.ndarray, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links between sets whose common part is at least that percentage of their union.

    Only sets whose sizes and signatures (``rows``) allow it are compared in full.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    has = np.zeros(len(names), bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        found = 100 * np.minimum(sizes[i], sizes[others]) >= similarity * np.maximum(sizes[i], sizes[others])
        found &= _agree(rows, i, others)
        rest = others[found]
        has[codes[ends[i] - sizes[i] : ends[i]]] = True
        common = np.array([np.count_nonzero(has[codes[ends[o] - sizes[o] : ends[o]]]) for o in rest.tolist()], np.int64)
        has[codes[ends[i] - sizes[i] : ends[i]]] = False
        found[found] = 100 * common >= similarity * (sizes[i] + sizes[rest] - common)
        return found

    return linked_groups(len(sets), near)


def _in_groups(batches: Iterator[pd.DataFrame], key: str, most: int | None = None) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in frames of whole groups; a group of over ``most`` rows comes in frames of its own."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        if not len(rows):
            continue
        last = int(np.searchsorted(rows[key].to_numpy(), rows[key].iloc[-1]))
        if last:
            yield rows.iloc[:last]
        waiting = rows.iloc[last:]
        while most and len(waiting) > most:
            yield waiting.iloc[:most]
            waiting = waiting.iloc[most:]
    if waiting is not None and len(waiting):
        yield waiting


def _runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of each run of two or more equal keys."""
    edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
    wide = np.diff(edges) > 1
    return list(zip(edges[:-1][wide].tolist(), edges[1:][wide].tolist()))


def _deeper(rows: np.ndarray, room: int) -> list[tuple[int, int]]:
    """Parts of a crowded region, of at most ``room`` rows: cut where neighbours share the fewest first values."""
    parts, waiting = [], [(0, len(rows))]
    shared = np.argmax(np.column_stack([rows[1:] != rows[:-1], np.ones(len(rows) - 1, bool)]), axis=1)
    while waiting:
        start, end = waiting.pop()
        if end - start <= room:
            parts.append((start, end))
            continue
        quarter = (end - start) // 4
        cut = start + quarter + int(np.argmin(shared[start + quarter : end - quarter - 1])) + 1
        waiting += [(start, cut), (cut, end)]
    return parts


def _forest_links(room: int):
    """A function that links texts (``a``, ``b``) that may be near duplicates, from rows sorted by region.

    A region may be too large to compare as a whole, or go on in another task.
    Each group of such a region gives a row without ``b`` but with the region,
    since others of it may belong to the group.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _in_groups(batches, "region", 4 * room):
            regions, nodes = rows["region"].to_numpy(), rows["node"].to_numpy()
            values = np.frombuffer(b"".join(rows["ordered"]), np.uint8).reshape(-1, VALUES)
            links, open_regions = [], {int(regions[0]), int(regions[-1])}
            for start, end in _runs(regions):
                region = int(regions[start])
                parts = _deeper(values[start:end], room)
                for part in parts:
                    inside = values[start + part[0] : start + part[1]]
                    at = nodes[start + part[0] : start + part[1]].tolist()
                    found = linked_groups(len(inside), partial(_agree, inside))
                    links += [(at[i], at[j], None) for i, j in found]
                    if len(parts) > 1 or region in open_regions:
                        members = {i for i, _ in found}
                        links += [(node, None, region) for i, node in enumerate(at) if i not in members]
            for end, beside in ((0, 1), (-1, -2)):  # a region's only text in this task
                if len(rows) == 1 or regions[end] != regions[beside]:
                    links.append((int(nodes[end]), None, int(regions[end])))
            yield pd.DataFrame(links, columns=["a", "b", "region"], dtype="Int64")

    return run


def candidate_links(signed: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all texts that may be near duplicates, from ``node`` and ``signature``."""
    orders = [
        F.concat(F.substring("signature", 1 + at, VALUES - at), F.substring("signature", 1, at)) for at in range(0, VALUES, STRIDE)
    ]
    placed = signed.select("node", F.posexplode(F.array(*orders)).alias("order", "ordered")).select(
        F.xxhash64("order", F.substring("ordered", 1, DEPTH)).alias("region"), "ordered", "node"
    )
    # Ranges of the sorted orders: a crowded region spreads over several tasks.
    in_order = placed.repartitionByRange("region", "ordered").sortWithinPartitions("region", "ordered")
    found = checkpointed(in_order.mapInPandas(_forest_links(ROOM), "a long, b long, region long"))
    groups = found.filter("b is null")
    firsts = groups.groupBy("region").agg(F.min("a").alias("b"))
    joined = groups.select("a", "region").join(firsts, "region").select("a", "b")
    return found.filter("b is not null").select("a", "b").unionByName(joined)


def _full_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between texts whose full sets overlap enough, from rows sorted by ``task``."""
    for rows in _in_groups(batches, "task"):
        nodes, links = rows["node"].tolist(), []
        values = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(-1, VALUES)
        for start, end in _runs(rows["task"].to_numpy()):
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].iloc[start:end]]
            links += [(nodes[start + i], nodes[start + j]) for i, j in overlapping(sets, values[start:end])]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _sets(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t, shingle_words).tobytes())

    return of(text)


def _tasks() -> Column:
    """The comparisons that a text of a bundle takes part in: one for each other part, or one if there is a single part."""
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part"))
    pairs = F.transform(others, lambda other: F.xxhash64("bundle", F.least("part", other), F.greatest("part", other)))
    return F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.xxhash64("bundle")))


def _checked_links(texts: DataFrame, classes: DataFrame, shingle_words: int) -> DataFrame:
    """Links between classes of texts whose full sets overlap enough, from ``texts`` (``id``, ``text``)."""
    bundled = classes.join(connected_components(candidate_links(classes)), "node").withColumnRenamed("component", "bundle")
    sizes = bundled.groupBy("bundle").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    members = checkpointed(
        bundled.join(sizes, "bundle")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .select("node", "signature", _tasks().alias("tasks"), F.col("one.id").alias("of_id"), F.col("one.text_key").alias("of_key"))
    )
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_key"))
    found = texts.join(members, same).dropDuplicates(["of_id", "of_key"])
    dealt = found.select("node", "signature", "tasks", _sets(F.col("text"), shingle_words).alias("shingles"))
    dealt = dealt.select("node", "signature", "shingles", F.explode("tasks").alias("task"))
    return dealt.repartition("task").sortWithinPartitions("task").mapInPandas(_full_links, "a long, b long")


def near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if ``SIMILARITY`` percent of the distinct shingles
    that either has are common to both.  The component is the smallest id that
    can be reached over links, the document's own included; that document is
    kept.  Null ids count only if a component has no other, and then it is null
    and they are kept.  Null texts and those without words are linked with
    nothing and kept.  Repeated rows are in the same component and stay or go
    together.  An empty table gives an empty result; further columns are
    ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    signed = checkpointed(
        texts.select(
            "id", signatures(F.col("text"), shingle_words).alias("s"), F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("row")
        ).select("id", "s.*", "text_key", "row")
    )
    # Equal sets are compared once.
    classes = checkpointed(
        signed.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("row").alias("node"),
            F.min("id").alias("first_id"),
            F.min_by("signature", "row").alias("signature"),
            F.min_by(F.struct("id", "text_key"), "row").alias("one"),
        )
    )
    linked = connected_components(_checked_links(texts, classes, shingle_words)).withColumnRenamed("node", "of")
    grouped = classes.join(linked, F.col("node") == F.col("of"), "left").select(
        "set_key", "first_id", F.coalesce("component", "node").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("smallest_id"))
    # Written first, so that the join below reads two plain shuffles and Spark can split a hot set.
    components = checkpointed(smallest.join(grouped, "group").select("set_key", "smallest_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest_id")).otherwise(F.col("id"))
    return signed.join(components, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents by common shingles: which document stands for each."""
    return near_duplicates(table(spark, folder, "documents"))
