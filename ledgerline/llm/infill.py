"""Fill-in-the-middle transformation of documents, for models that learn to complete gaps.

A text is cut at two random characters.  The middle goes to the end, behind a
marker, so that a model learns to write it from what stands around it.

Texts are stored as UTF-8, where a character takes one to four bytes, so the
place of a cut in characters must be found in bytes.  All characters of a batch
of texts are numbered through.  A few line segments are fitted to their byte
offsets, each as long as no offset lies farther from it than a bound, and the
difference to the line is stored in one byte per character.  The segments then
predict the offset of any character, and the stored difference corrects it.
The cut texts are views of the batch's own bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.llm.common import fresh_name, table, text_or_empty

#: Stand before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Percentage of texts that stay as they are.
PLAIN_PERCENT = 10
#: Percentage of the others in which the suffix comes first.
SUFFIX_FIRST_PERCENT = 20
#: Largest difference between an offset and its segment.
BOUND = 127
#: Characters that the search for a segment's end reads at a time.
STEP = 4096
#: Bytes of text that one index covers, about.
BATCH_BYTES = 8_000_000


class OffsetIndex:
    """The byte offsets of a UTF-8 text's characters as line segments and small differences."""

    def __init__(self, data: np.ndarray, bound: int = BOUND):
        """``data`` holds the bytes.  The place after the last character counts as one more character."""
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            end, slope = self._segment(offsets, at, bound)
            starts.append(at)
            slopes.append(slope)
            at = end
        self.starts, self.slopes, self.first = np.array(starts), np.array(slopes), offsets[starts]
        self.differences = (offsets - self.predict(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _segment(offsets: np.ndarray, start: int, bound: int) -> tuple[int, float]:
        """Where the longest segment from ``start`` ends, and its slope.

        Each further character narrows the slopes that keep all differences
        within the bound.
        """
        least, most, at = 1.0, 4.0, start + 1
        while at < len(offsets):
            rise, run = offsets[at : at + STEP] - offsets[start], np.arange(at - start, min(at + STEP, len(offsets)) - start)
            lows = np.maximum(np.maximum.accumulate((rise - bound + 1) / run), least)
            highs = np.minimum(np.minimum.accumulate((rise + bound - 1) / run), most)
            fits = lows <= highs
            n = len(fits) if fits.all() else int(np.argmin(fits))
            if n:
                least, most = float(lows[n - 1]), float(highs[n - 1])
            at += n
            if n < len(fits):
                break
        return at, (least + most) / 2

    def predict(self, characters: np.ndarray) -> np.ndarray:
        """The offset of each character by its segment alone."""
        of = np.searchsorted(self.starts, characters, "right") - 1
        return self.first[of] + np.rint(self.slopes[of] * (characters - self.starts[of])).astype(np.int64)

    def offsets(self, characters: np.ndarray) -> np.ndarray:
        """The exact offset of each character."""
        return self.predict(characters) + self.differences[characters]


def cut_batch(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """Each text in three parts, cut before the characters ``first`` and ``second``."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    index = OffsetIndex(data)
    # Characters before each text, counted from where their bytes begin.
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[ends[:-1] - ends[0]]
    cuts = np.column_stack((ends[:-1] - ends[0], index.offsets(before + first), index.offsets(before + second)))
    places = np.append(cuts.ravel(), len(data)).astype(np.int64)
    parts = pa.LargeStringArray.from_buffers(3 * len(texts), pa.py_buffer(places), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * len(texts) + 1, 3), pa.int32()), parts.cast(pa.string()))


def three_parts(text: Column, first: Column, second: Column) -> Column:
    """Each text as an array of three, cut before the characters ``first`` and ``second``."""
    batch_bytes = BATCH_BYTES

    @F.arrow_udf(ArrayType(StringType()))
    def of(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        sizes = np.cumsum(np.asarray(pa.compute.binary_length(texts), np.int64)) // batch_bytes
        edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        firsts, seconds = np.asarray(first), np.asarray(second)
        return pa.concat_arrays([cut_batch(texts[a:b], firsts[a:b], seconds[a:b]) for a, b in zip(edges, edges[1:])])

    return of(text, first, second)


def random_numbers(key: str, seed: int = 1) -> list[Column]:
    """Four random whole numbers below 2**32 that depend on the seed and the key column alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """The documents with a transformed text.

    Adds ``form``, ``n_characters``, ``prefix_characters``,
    ``middle_characters`` and ``output``; a name that the documents already
    have gets an underscore.  The form is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``: the text as it is, without
    cuts.  Null and empty texts are plain and give an empty output, and so do
    texts that hold a marker, since the parts could not be told apart.  Cuts
    depend on the seed and the id alone, so rows with equal ids are cut at
    equal random numbers; a null id counts as empty text.  An empty table gives
    an empty result.
    """
    text, (one, two, plain, order) = text_or_empty(text_column), random_numbers(id_column, seed)
    n = F.char_length(text).cast("long")
    whole = (text == "") | text.rlike("|".join(MARKERS)) | (plain % 100 >= 100 - plain_percent)
    form = F.when(whole, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    names = [fresh_name(documents, name) for name in ("form", "n_characters", "first_cut", "second_cut", "parts")]
    measured = documents.withColumns(
        dict(zip(names, (form, n, F.least(one % (n + 1), two % (n + 1)), F.greatest(one % (n + 1), two % (n + 1)))))
    )
    form, n, first, second, parts = map(F.col, names)
    cut = measured.withColumn(names[4], three_parts(text, first, second))
    prefix_mark, suffix_mark, middle_mark = map(F.lit, MARKERS)
    before = F.concat(prefix_mark, parts[0])
    after = F.concat(suffix_mark, parts[2])
    output = (
        F.when(form == "plain", text)
        .when(form == "spm", F.concat(after, before, middle_mark, parts[1]))
        .otherwise(F.concat(before, after, middle_mark, parts[1]))
    )
    made = form != "plain"
    return cut.select(
        *[F.col(f"`{c}`") for c in documents.columns],
        form,
        n,
        F.when(made, first).alias(fresh_name(documents, "prefix_characters")),
        F.when(made, second - first).alias(fresh_name(documents, "middle_characters")),
        output.alias(fresh_name(documents, "output")),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made of."""
    parts = F.split(output, "|".join(MARKERS))
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training texts for filling gaps, by checksum, with the text that each one gives back."""
    made = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_characters").alias("n"),
        "form",
        F.col("prefix_characters").alias("prefix_chars"),
        F.col("middle_characters").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
