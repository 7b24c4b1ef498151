"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data folder).  Its result is written
as Parquet and read again as the next one's documents, so a stage that fails
can be repeated alone.  All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import table, text_or_empty, word_count
from ledgerline.llm.exact_dedup import drop_copies
from ledgerline.llm.mixing import mix_sources, random_draw, word_variety
from ledgerline.llm.packing import training_pieces
from ledgerline.llm.quality_model import THRESHOLD, classify_quality
from ledgerline.llm.simhash import drop_near_duplicates
from ledgerline.plans.workspace import run_folder


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    scored = classify_quality(docs, table(spark, folder, "labels"))
    return scored.filter(F.col(scored.columns[-1]) >= THRESHOLD).select(docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    text = text_or_empty("text")
    mixed = mix_sources(docs, size=word_count(text), draw=random_draw("doc_id", "text"), preference=word_variety(text))
    copies = mixed.columns[len(docs.columns)]
    repeated = mixed.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int"))))
    return repeated.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences; each copy of a repeated document has its own number."""
    return training_pieces(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("exact dedup", remove_copies),
    ("near-duplicate removal", remove_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the data folder."""
    docs = table(spark, folder, "documents")
    path = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
