"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target number of words by its weight.  A source whose
target exceeds its size first contributes whole copies of all its documents;
the rest of the target is a sample without replacement.  For that sample every
document draws random odds, which are divided by the odds of its inclusion
probability; the documents with the smallest quotients are taken until the
source's target is met.  This gives samples of a fixed size whose inclusion
probabilities may differ between documents.

The cut in the ranking is found by counting words per narrow band of the
quotient, so a source that holds most of the corpus is never sorted in one
task: only the band in which the cut lies is.  A source that gives whole copies
alone has no cut and is not ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed, fresh_name, let, table, text_or_empty, word_count, words_of

WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix as a share of all words.
TOTAL_SHARE = 1.5
#: Copies that a source contributes at most.
MOST_COPIES = 2.0
#: Bands of the ranking per source.
BANDS = 4096


def source_targets(
    sizes: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """The target of each source, from rows of (source, source_size).

    The weights go to the sources in order of their names, null last, and
    repeat.  A target stops at ``most_copies`` times the source's size; the
    excess is shared among the others by weight until none is above.  That is
    one common level of words per weight, up to which each source is filled.
    The work is over one row per source.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most_copies)
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if exactly the sources before this one are full.
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighted.withColumn("total", F.sum("source_size").over(everything) * total_share).withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(reached * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def random_draw(*keys: str, seed: int = 0) -> Column:
    """A uniform number between 0 and 1 that depends on the values of the key columns and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11).cast("double") + 0.5) / float(2**53)


def word_variety(text: Column) -> Column:
    """The share of a text's words that are new in it; null without words.

    As a preference it favours texts that repeat themselves little.
    """
    return let(words_of(text), lambda words: F.size(F.array_distinct(words)) / F.nullif(F.size(words), F.lit(0)))


def mix_sources(
    documents: DataFrame,
    *,
    size: Column,
    draw: Column,
    source_column: str = "source",
    preference: Column | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """The documents with the number of copies of each that the mix takes.

    ``size`` is a document's number of words, ``draw`` its random number (see
    :func:`random_draw`), ``preference`` a positive number that raises or
    lowers its chance within its source.  Without it the chances are equal.

    Adds ``copies``, ``words``, ``source_words`` and ``source_target``; a name
    that the documents already have gets an underscore.  Null sources form one
    source.  Documents of size 0 come in whole copies only.  Equal rows are
    drawn one by one, next to each other in the ranking.  An empty table gives
    an empty result.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.col(source_column).alias("source"),
        size.alias("size"),
        draw.alias("draw"),
        (F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))).alias("preference"),
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = checkpointed(
        source_targets(totals, weights=weights, total_share=total_share, most_copies=most_copies)
        .withColumn("whole", whole.cast("int"))
        .withColumn("needed", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )

    # Random odds over the odds of inclusion; the smallest are taken.  The plan and the cuts have a row per source:
    # sent to all tasks, they leave the documents where they are.
    inclusion = F.col("needed") / F.greatest(F.col("source_size"), F.lit(1)) * F.col("preference")
    inclusion = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), inclusion))
    quotient = F.col("draw") / (1 - F.col("draw")) / (inclusion / (1 - inclusion))
    ranked = (
        rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rank", quotient)
        .withColumn("band", F.floor(F.col("rank") / (1 + F.col("rank")) * BANDS).cast("int"))
    )
    # Less than half a word is too little for any document.
    sampled = F.col("needed") >= 0.5
    in_bands = ranked.filter(sampled).groupBy("of", "needed", "band").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("of").orderBy("band"))
    cuts = checkpointed(
        in_bands.withColumn("through", so_far)
        .filter("through > needed")
        .groupBy(F.col("of").alias("cut_of"))
        .agg(F.min("band").alias("cut"), F.min(F.col("through") - F.col("words")).alias("before"))
    )
    placed = ranked.join(F.broadcast(cuts), F.col("of").eqNullSafe(F.col("cut_of")), "left")

    some = F.col("size") > 0
    clear = placed.filter("cut is null or band <> cut").withColumn("more", some & F.coalesce(F.col("band") < F.col("cut"), sampled))
    # A document is in if the mix ends nearer to the target with it than without it.
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, 0))
    edge = placed.filter("band = cut").withColumn("upto", upto)
    edge = edge.withColumn("more", some & (F.col("before") + F.col("upto") - F.col("size") / 2 <= F.col("needed"))).drop("upto")
    return clear.unionByName(edge).select(
        "row.*",
        (F.col("whole") + F.col("more").cast("int")).alias(fresh_name(documents, "copies")),
        F.col("size").alias(fresh_name(documents, "words")),
        F.col("source_size").alias(fresh_name(documents, "source_words")),
        F.col("target").alias(fresh_name(documents, "source_target")),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to source weights: each document's words in the mix, beside its source's target.

    Within a source, texts that repeat themselves little are more likely to be in.
    """
    measured = checkpointed(
        table(spark, folder, "documents").select(
            "doc_id",
            "source",
            word_count(text_or_empty("text")).alias("size"),
            random_draw("doc_id", "text").alias("draw"),
            word_variety(text_or_empty("text")).alias("variety"),
        )
    )
    mixed = mix_sources(measured, size=F.col("size"), draw=F.col("draw"), preference=F.col("variety"))
    return mixed.select(
        "doc_id",
        "size",
        F.col("source_words").alias("source_size"),
        F.col("source_target").alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
    )
