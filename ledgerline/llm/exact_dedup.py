"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every text and notes which filter positions more than
one row hits.  The second pass tests each row against that filter: a row with
a position that it alone hits has no copy anywhere and passes straight
through; only the others shuffle, to be compared by their full SHA-256.

Texts are equal when they are identical after each run of white space becomes
one space.  Each text is hashed once.  The filter grows with the number of
documents, from 8 MB to 64 MB, so it can be sent to every task whatever the size
of the corpus.  It separates well up to about seventy million documents; beyond
that more rows without a copy shuffle, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, checkpointed, fresh_name, stored, table, text_or_empty

#: Bits that one bitmap of Spark's bitmap functions holds.
BITMAP_BITS = 8 * 4096
#: Bits of the filter: 8 MB at least and 64 MB at most.
LEAST_BITS, MOST_BITS = 2**26, 2**29
#: Bits of the filter for each document, between these limits.
BITS_PER_DOCUMENT = 8


def text_digest(text: str) -> Column:
    """SHA-256 of the text with white space normalised, in lower-case hex."""
    return F.sha2(F.regexp_replace(text_or_empty(text), SPACE, " "), 256)


def filter_size(n_documents: int) -> int:
    """Bits of the filter for so many documents, a power of two."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_DOCUMENT * n_documents - 1).bit_length()))


def _positions(digest: Column, bits: int) -> list[Column]:
    """The two filter positions of a digest, counted from 1."""
    return [F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(bits)) + 1 for i in range(2)]


def repeated_positions(digests: DataFrame, digest: str, bits: int) -> Column:
    """First pass: the filter of all positions that two or more rows hit.

    The result is a scalar subquery that holds one bitmap per
    ``BITMAP_BITS`` positions, in order.
    """
    spark = digests.sparkSession
    hit_twice = (
        digests.select(F.explode(F.array(*_positions(F.col(digest), bits))).alias("position"))
        .groupBy("position")
        .count()
        .filter("count > 1")
    )
    bitmaps = hit_twice.groupBy(F.bitmap_bucket_number("position").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap")
    )
    buckets = spark.range(1, bits // BITMAP_BITS + 1).withColumnRenamed("id", "bucket")
    ordered = buckets.join(bitmaps, "bucket", "left").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "bitmap"))).alias("all")
    )
    return ordered.select(F.col("all.bitmap")).scalar()


def possibly_repeated(bitmaps: Column, digest: Column, bits: int) -> Column:
    """Second pass: whether all positions of the digest were hit twice or more."""

    def is_set(position: Column) -> Column:
        bitmap = F.element_at(bitmaps, F.bitmap_bucket_number(position).cast("int"))
        at = F.bitmap_bit_position(position).cast("int")
        byte = F.conv(F.hex(F.substring(bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.coalesce(F.getbit(byte.cast("long"), at % 8) == 1, F.lit(False))

    first, second = _positions(digest, bits)
    return is_set(first) & is_set(second)


def mark_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """One row per document with the copy that stays.

    Columns: the id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256``.  Null texts count as empty, and all empty
    texts are copies of each other.  The smallest id stays; a null id loses to
    any other.  Of rows that repeat the same id and text, one stays.  An empty
    table gives an empty result; further columns are ignored.
    """
    hashed = checkpointed(
        documents.select(
            F.col(id_column).alias("id"),
            text_digest(text_column).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    filter_bits = filter_bits or filter_size(hashed.count())
    bitmaps = repeated_positions(hashed, "digest", filter_bits)
    tested = hashed.withColumn("possible", possibly_repeated(bitmaps, F.col("digest"), filter_bits))
    alone = tested.filter(~F.col("possible")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    shuffled = tested.filter("possible")
    # Written first, so that the join below reads two plain shuffles and Spark can split a hot group.
    groups = checkpointed(
        shuffled.groupBy("digest")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    compared = shuffled.join(groups, "digest", "left").select(
        "id",
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        "digest",
    )
    return alone.unionByName(compared).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def drop_copies(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """The documents without copies, with all their columns.

    The same rules as for :func:`mark_copies` decide which row stays.  Rows
    that the filter clears never shuffle; of the others each task sends on at
    most one row per text.
    """
    digest = fresh_name(documents, "text_digest")
    hashed = stored(documents.withColumn(digest, text_digest(text_column)))
    filter_bits = filter_bits or filter_size(hashed.count())
    possible = possibly_repeated(repeated_positions(hashed, digest, filter_bits), F.col(digest), filter_bits)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"))
    shared = hashed.filter(possible).groupBy(digest).agg(F.min_by(row, order).alias("row")).select("row.*")
    return hashed.filter(~possible).drop(digest).unionByName(shared)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: which row of each group of equal texts stays."""
    return mark_copies(table(spark, folder, "documents"))
