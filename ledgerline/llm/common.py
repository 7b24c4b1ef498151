"""Small helpers that the training-data operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.errors import LedgerError

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
#: The same six characters, for functions that take a set of characters.
SPACE_CHARACTERS = " \t\n\x0b\f\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it from there.

    Later stages then survive lost executors without repeating what came
    before, and see one fixed result.  The folder is the session's
    ``spark.checkpoint.dir``; only a session that runs on one machine may do
    without it and gets a folder of its own.
    """
    _set_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """The same as :func:`checkpointed`, as Parquet: for wide rows of which some later steps read few columns."""
    _set_checkpoint_folder(frame.sparkSession)
    path = f"{frame.sparkSession.sparkContext.getCheckpointDir().rstrip('/')}/{uuid.uuid4().hex}"
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _set_checkpoint_folder(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if context.master != "local" and not context.master.startswith("local["):
                raise LedgerError("set spark.checkpoint.dir to a folder shared by the cluster")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)


def fresh_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(text: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    Inside a higher-order function a plain reference to another expression may
    be computed again for every element; a lambda variable never is.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a text without words."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARACTERS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def word_count(text: Column) -> Column:
    """The number of words of a text, as a long."""
    return F.size(words_of(text)).cast("long")
