"""Rule-based quality filtering with a ledger of rule failures.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is a set of rules, so that trying
another policy, or leaving a rule out, only combines stored bits and never
reads the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE_CHARACTERS, let, table, text_or_empty, words_of

SYMBOLS = "#*$%&|<>"

#: Each rule fails a document when its condition holds.  A rule keeps its place, and so its bit, for good.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: The rules that each version of the filter applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The failure bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in rules)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hash.
    """
    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - 3), lambda i: F.xxhash64(h[i], h[i + 1], h[i + 2])),
    )

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        repeated = let(
            placed,
            lambda p: F.filter(
                p,
                lambda x, i: F.coalesce(F.get(p, i - 1)["window"] == x["window"], F.lit(False))
                | F.coalesce(F.get(p, i + 1)["window"] == x["window"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        new_words = let(
            starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3))))
        )
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    some = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(some)


def rule_ledger(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failures``, a bit for each rule it fails.

    Measurements: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_lines`` (lines that have a word), ``n_dup_lines`` (lines
    equal to an earlier one) and ``n_repeat_words``.  A null text counts as
    empty and has no words.  Repeated rows are judged one by one; further
    columns are ignored.
    """
    text = text_or_empty(text_column)
    in_words = let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    in_lines = let(
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != ""),
        lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")),
    )
    measured = documents.select(
        F.col(id_column),
        in_words.alias("in_words"),
        in_lines.alias("in_lines"),
        F.length(F.translate(text, SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select(
        id_column,
        F.col("in_words.n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("in_lines.n").cast("long").alias("n_lines"),
        F.col("in_lines.repeated").cast("long").alias("n_dup_lines"),
        F.col("in_words.repeated").cast("long").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def apply_policy(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """The ledger with ``kept``: whether a document passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0)


def rule_ablation(ledger: DataFrame, version: str = "v1") -> DataFrame:
    """What each rule of a policy does, from the stored failure bits.

    Columns: ``rule``, ``failed`` (documents that fail it) and ``failed_alone``
    (documents that the policy would keep without it).
    """
    mask = rule_mask(POLICIES[version])
    combined = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit")) for r in POLICIES[version]])
    )
    return (
        combined.select("failures", "count", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
        )
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over all documents: measurements, failed rules and the verdict of the current policy."""
    judged = apply_policy(rule_ledger(table(spark, folder, "documents")))
    base_failed = F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES["base"]))) != 0
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "n_lines",
        "failures",
    )
