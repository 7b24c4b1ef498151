"""Secret scanning: known forms by pattern, unknown ones by a battery of randomness tests.

The patterns find assignments such as ``password = ...``, access key ids and
long hexadecimal strings.  The battery finds keys of unknown form.  For each
long token it infers an encoding and tests whether the symbols look drawn at
random from its alphabet:

* chi-squared: are the symbols as evenly used as chance would have it?
* runs: do values switch between the lower and upper half of the alphabet as
  often as chance?  With letters of one case: between letters and digits?
* serial correlation: is each value unrelated to the one before?

Ordinary words fail the first test by far, sequences and patterns the others.
Each test gives the chance that an ordinary or patterned token of that length
looks so random; the largest of the three is the token's p-value.  A weighted Benjamini-Hochberg procedure over the tested tokens of a document,
with more weight for longer tokens, keeps the share of false finds low.  Long
words and other tokens that cannot be keys take no test and do not count.

Separators of paths and names are also symbols of some encodings.  A token that
does not look random as a whole, or fits no encoding, is therefore split at its
slashes, then at hyphens and underscores, and its long parts are tested.

All of it works within a row: nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import fresh_name, let, table, text_or_empty

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Tokens that the battery tests.
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"

#: Alphabets by encoding, the narrowest first, with the pattern of their tokens.
ENCODINGS = {
    "0123456789abcdef": r"^[0-9a-f]+$",
    "0123456789ABCDEF": r"^[0-9A-F]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": r"^[A-Z2-7]+=*$",
    "abcdefghijklmnopqrstuvwxyz0123456789": r"^[a-z0-9]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789": r"^[A-Z0-9]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": r"^[A-Za-z0-9]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_": r"^[A-Za-z0-9_-]+=*$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": r"^[A-Za-z0-9+/]+=*$",
}

#: How unevenly ordinary words use an alphabet: the excess of chi-squared per symbol.
ORDINARY_EXCESS = 2.5
#: The same for alphabets of 26 letters and then digits.
ONE_CASE_EXCESS = 1.6
#: How many standard deviations runs and serial correlation of patterned tokens lie from chance.
PATTERNED_DEVIATION = 5.5
#: Share of false finds that the procedure allows.
FALSE_DISCOVERY_RATE = 0.01
#: Token length at which the weight is 1.
TYPICAL_LENGTH = 32


def _running_totals(values: Column, chunk: int = 64) -> Column:
    """The sum up to and including each element; in chunks, so that long arrays stay cheap."""

    def totals(part: Column) -> Column:
        """A zero, then the running totals."""
        start = F.array(F.lit(0).cast("long"))
        return F.aggregate(part, start, lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def by_chunk(v: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(v), F.lit(chunk))
        return let(
            F.transform(firsts, lambda first: totals(F.slice(v, first, F.lit(chunk)))),
            lambda parts: let(
                totals(F.transform(parts, lambda part: F.element_at(part, -1))),
                lambda before: F.flatten(
                    F.transform(
                        parts, lambda part, i: F.transform(F.slice(part, F.lit(2), F.size(part)), lambda n: n + before[i])
                    )
                ),
            ),
        )

    return let(values, by_chunk)


def _matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: array of (start, end, match), in code points, end exclusive."""

    def placed(found: Column) -> Column:
        # A match ends after all matches so far and the text before each of them.
        steps = F.zip_with(
            F.slice(F.split(text, pattern), F.lit(1), F.size(found)),
            found,
            lambda gap, match: (F.length(gap) + F.length(match)).cast("long"),
        )
        return F.zip_with(
            _running_totals(steps),
            found,
            lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")),
        )

    empty = F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.size(f) == 0, empty).otherwise(placed(f)))


def _alphabet(token: Column) -> Column:
    """The letters of the narrowest encoding that fits the token; null if none does."""
    return F.coalesce(*[F.when(token.rlike(pattern), F.lit(letters)) for letters, pattern in ENCODINGS.items()])


def _can_be_key(token: Column) -> Column:
    """Whether the battery tests this token: long enough, of letters and digits, and in a known encoding."""
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    return mixed & (F.length(F.rtrim(token, F.lit("="))) >= 20) & _alphabet(token).isNotNull()


def _p_value(token: Column) -> Column:
    """How likely an ordinary or patterned token of this length looks as random as this one in all three tests."""

    def tested(x: Column) -> Column:
        letters, size, n = x["letters"], F.length(x["letters"]), F.length(x["symbols"])
        each = F.split(x["symbols"], "")
        counts = F.transform(F.array_distinct(each), lambda c: n - F.length(F.replace(x["symbols"], c, F.lit(""))))
        chi = F.aggregate(counts, F.lit(0.0), lambda s, k: s + k * k) * size / n - n
        # Chi-squared of an ordinary token: noncentral, here by its normal approximation.
        one_case = size.between(27, 36)
        excess = F.when(one_case, ONE_CASE_EXCESS).otherwise(ORDINARY_EXCESS) * n
        p = _normal_cdf((chi - (size - 1) - excess) / F.sqrt(2 * (size - 1) + 4 * excess))
        values = F.transform(each, lambda c: F.instr(letters, c) - 1 - (size - 1) / 2)
        cut = F.when(one_case, 26 - size / 2).otherwise(0)
        orderly = let(values, lambda v: F.greatest(_runs_deviation(v, n, cut), _serial_deviation(v, n, size)))
        return F.greatest(p, _normal_cdf(orderly - PATTERNED_DEVIATION))

    return let(F.struct(_alphabet(token).alias("letters"), F.rtrim(token, F.lit("=")).alias("symbols")), tested)


def _normal_cdf(z: Column) -> Column:
    """The standard normal distribution function, by its logistic approximation."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _runs_deviation(values: Column, n: Column, cut: Column) -> Column:
    """Wald-Wolfowitz: how far the number of runs on either side of ``cut`` is from chance."""
    high = F.aggregate(values, F.lit(0.0), lambda s, v: s + F.when(v > cut, 1.0).otherwise(0.0))
    switches = F.aggregate(
        F.zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), lambda a, b: F.when((a > cut) != (b > cut), 1.0).otherwise(0.0)),
        F.lit(0.0),
        lambda s, v: s + v,
    )

    def deviation(x: Column) -> Column:
        product = 2 * x["high"] * (n - x["high"])
        expected = product / n + 1
        variance = (expected - 1) * (expected - 2) / (n - 1)
        return F.when(variance > 0, F.abs(x["runs"] - expected) / F.sqrt(variance)).otherwise(F.lit(99.0))

    return let(F.struct(high.alias("high"), (switches + 1).alias("runs")), deviation)


def _serial_deviation(values: Column, n: Column, size: Column) -> Column:
    """How far the products of neighbouring values are from those of unrelated ones."""
    products = F.zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), lambda a, b: a * b)
    variance = (size * size - 1) / 12
    return F.abs(F.aggregate(products, F.lit(0.0), lambda s, v: s + v)) / (variance * F.sqrt(n - 1))


def _scored(tokens: Column) -> Column:
    """The tokens with ``p``, their weighted p-value; null for those that take no test."""

    def score(t: Column) -> Column:
        p = F.when(_can_be_key(t["match"]), _p_value(t["match"]) * TYPICAL_LENGTH / F.length(t["match"]))
        return F.struct(p.alias("p"), t["start"].alias("start"), t["end"].alias("end"), t["match"].alias("match"))

    return F.transform(tokens, score)


def _parts(scored: Column, separators: str) -> Column:
    """The long parts between separators of those tokens that cannot be declared random as a whole."""
    split = F.filter(scored, lambda t: (t["p"].isNull() | (t["p"] > FALSE_DISCOVERY_RATE)) & t["match"].rlike(f"[{separators}]"))

    def parts(t: Column) -> Column:
        return F.transform(
            _matches(t["match"], f"[^{separators}]{{20,}}"),
            lambda m: F.struct((t["start"] + m["start"]).alias("start"), (t["start"] + m["end"]).alias("end"), m["match"].alias("match")),
        )

    return F.flatten(F.transform(split, parts))


def _discoveries(scored: Column) -> Column:
    """The tokens and parts of tokens that the weighted Benjamini-Hochberg procedure declares random."""
    return let(
        F.sort_array(F.filter(scored, lambda t: t["p"].isNotNull())),
        lambda s: let(
            F.coalesce(
                F.array_max(F.transform(s, lambda t, i: F.when(t["p"] * F.size(s) <= FALSE_DISCOVERY_RATE * (i + 1), i + 1).otherwise(0))),
                F.lit(0),
            ),
            lambda last: F.slice(s, 1, last),
        ),
    )


def _spans(kind: str, order: int, matches: Column) -> Column:
    return F.transform(
        matches, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """The documents with ``pattern_spans`` and ``random_spans``.

    Both are arrays of (start, order, end, kind): code points from 0, end
    exclusive.  Kinds by pattern are ``assign`` (a value of 12 or more
    characters), ``access`` and ``hex``; finds of the battery are ``random``
    and may overlap the others.  Null and empty texts have no spans.  Existing
    columns of these two names are replaced.
    """
    text = text_or_empty(text_column)

    def by_pattern(t: Column) -> Column:
        assigned = F.filter(_matches(t, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= 12)
        return F.concat(_spans("assign", 0, assigned), _spans("access", 1, _matches(t, ACCESS)), _spans("hex", 2, _matches(t, HEX)))

    # Column by column: as one expression this would be too deep for Spark to analyse.
    whole, names, parts = (fresh_name(documents, name) for name in ("whole_tokens", "between_slashes", "between_hyphens"))
    unsplit = F.concat(F.filter(whole, lambda t: ~t["match"].contains("/")), names)
    return (
        documents.withColumn(whole, let(text, lambda t: _scored(_matches(t, TOKEN))))
        .withColumn(names, _scored(_parts(F.col(whole), "/")))
        .withColumn(parts, _scored(_parts(unsplit, "_-")))
        .withColumns(
            {
                "pattern_spans": let(text, by_pattern),
                "random_spans": _spans("random", 3, _discoveries(F.concat(whole, names, parts))),
            }
        )
        .drop(whole, names, parts)
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts by pattern, and where each pattern or random-looking token lies."""
    found = find_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(F.col("pattern_spans")), 256).alias("base_sha256"),
        _listed(F.concat("pattern_spans", "random_spans")).alias("spans"),
    )
