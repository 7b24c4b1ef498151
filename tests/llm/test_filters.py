"""Exact dedup, quality rules, secret scan, quality model and mixing on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, mixing, quality_model, quality_rules, secrets
from tests.conftest import folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts for the tests.
TEXTS = [
    (5, "one  two\tthree"),
    (3, "one two three"),
    (4, "one two three "),
    (9, None),
    (8, ""),
    (8, ""),
    (None, "one two three"),
    (7, "ein ß Wort   und\x0bnoch eins"),
    (6, "x " * 30_000),
    (2, "a b c a b c\na b c a b c\n\n \na b c a b c"),
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "en", "s", 0, "theirs") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, keep_id string")


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_are_marked_by_normalised_text(odd_documents):
    got = exact_dedup.mark_copies(odd_documents).collect()
    by_text = Counter(normal(t) for _, t in TEXTS)
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in by_text}
    assert len(got) == len(TEXTS)
    for row in got:
        text = digest[row.text_sha256]
        assert row.group_size == by_text[text]
        assert row.keep_id == min(i for i, t in TEXTS if i is not None and normal(t) == text)
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept.values()) == {1} and set(kept) == set(digest)


def test_one_row_of_each_text_stays_with_all_its_columns(odd_documents):
    left = exact_dedup.drop_copies(odd_documents)
    assert left.columns == odd_documents.columns
    rows = left.collect()
    assert sorted(r.doc_id for r in rows) == [2, 3, 4, 6, 7, 8]
    assert {r.keep_id for r in rows} == {"theirs"}


def test_a_small_filter_gives_the_same_result(spark):
    """With two thousand texts and one bitmap, most rows are possibly repeated."""
    rows = [(i, f"text {i % 1500}") for i in range(60_000)]
    found = exact_dedup.mark_copies(spark.createDataFrame(rows, "doc_id long, text string"), filter_bits=exact_dedup.BITMAP_BITS)
    assert found.filter("kept").count() == 1500
    assert found.filter("keep_id = doc_id % 1500 and group_size = 40").count() == 60_000


def test_the_filter_grows_with_the_documents():
    sizes = [exact_dedup.filter_size(n) for n in (0, 1, 8_000_000, 9_000_000, 40_000_000, 10**10)]
    assert sizes == [2**26, 2**26, 2**26, 2**27, 2**29, 2**29]
    assert all(size % exact_dedup.BITMAP_BITS == 0 for size in sizes)


def rule_measures(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times, covered, seen, repeated = Counter(windows), set(), set(), 0
    for at, window in enumerate(windows):
        covered |= {at, at + 1, at + 2} if times[window] > 1 else set()
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered)


def test_rule_measures_match_a_plain_count(odd_documents):
    got = quality_rules.rule_ledger(odd_documents).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == Counter(rule_measures(t) for _, t in TEXTS)


def test_ablation_counts_what_each_rule_fails(spark):
    texts = ["short", "word " * 100, " ".join(f"w{i}" for i in range(100)), " ".join(f"#w{i}" for i in range(100))]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert {r.doc_id for r in quality_rules.apply_policy(ledger).filter("kept").collect()} == {2}
    counts = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.rule_ablation(ledger).collect()}
    assert counts["few_words"] == (1, 1) and counts["repeated_words"] == (1, 1) and counts["many_symbols"] == (1, 1)
    assert counts["repeated_lines"] == (0, 0)


def pattern_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_secret_spans_match_plain_patterns(spark):
    # Invented credentials, made up for the test.
    draw = random.Random(4)
    key = lambda letters, n: "".join(draw.choices(letters, k=n))
    texts = [None, "", "no secrets here", "token=password:abcdefghijklmnop", "API-key: x"]
    for _ in range(40):
        parts = ["𝄞 ünï", f"Password = '{key(string.ascii_letters, draw.randint(8, 16))}'", "AKIA" + key("ABC123", 16), key("0123456789abcdef", draw.randint(14, 40))]
        texts.append(" ".join(draw.choices(parts, k=draw.randint(1, 300))))
    found = secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for row in found:
        assert sorted((s.start, s.order, s.end, s.kind) for s in row.pattern_spans) == pattern_spans(row.text or "")


def test_random_tokens_are_told_from_words(spark):
    draw = random.Random(5)
    letters = string.ascii_letters + string.digits
    keys = ["key " + "".join(draw.choices(letters, k=40)) for _ in range(100)]  # invented keys
    words = ["see " + "".join(draw.choices(["the", "ing", "re", "ation"], k=10)) + str(draw.randint(0, 99)) for _ in range(100)]
    patterns = ["abcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef0123456789ABCDEFG", "A1" * 20]
    frame = spark.createDataFrame([(t, t in keys) for t in keys + words + patterns], "text string, is_key boolean")
    found = secrets.find_secrets(frame).withColumn("found", (F.size("random_spans") > 0).cast("int"))
    share = {r.is_key: r.share for r in found.groupBy("is_key").agg(F.avg("found").alias("share")).collect()}
    assert share[True] > 0.9 and share[False] == 0


def test_long_words_and_paths_hide_no_keys(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices(["the", "ing", "re", "ation", "over"], k=9))
    letters = string.ascii_letters + string.digits
    texts = []
    for n in range(20, 41):
        for _ in range(10):
            others = [word() if draw.random() < 0.5 else f"/{word()}/{word()}" for _ in range(300)]
            key = "".join(draw.choices(letters, k=n))  # an invented key
            texts.append((n, len(" ".join(others)) + 1, " ".join([*others, key, *others])))
    found = secrets.find_secrets(spark.createDataFrame(texts, "n int, at int, text string")).select("n", "at", "random_spans").collect()
    hits = [[(s.start, s.end) for s in r.random_spans] == [(r.at, r.at + r.n)] for r in found]
    assert np.mean(hits) > 0.85
    assert np.mean([hit for hit, r in zip(hits, found) if r.n >= 30]) > 0.95


def test_keys_in_paths_are_found_in_their_place(spark):
    draw = random.Random(9)
    letters = string.ascii_letters + string.digits
    befores = ["/my-app/v1/", "https://host.example/some_service/api-v2/users/", "/srv/application/settings/v1/", "+my-app-"]
    texts = []
    for before in befores:
        for _ in range(40):
            key = "".join(draw.choices(letters, k=36))  # an invented key
            texts.append((before, key, f"𝄞 see {before}{key}/the-end of it"))
    found = spark.createDataFrame(texts, "before string, key string, text string")
    hits = {b: [] for b in befores}
    for row in secrets.find_secrets(found).collect():
        hits[row.before].append([row.text[s.start : s.end] for s in row.random_spans] == [row.key])
    assert {b: np.mean(h) > 0.9 for b, h in hits.items()} == dict.fromkeys(befores, True), {b: np.mean(h) for b, h in hits.items()}


def test_keys_are_found_in_every_alphabet(spark):
    draw = random.Random(10)
    words = "the people water number other about transaction order invoice report could first long part over time".split()
    rows = []
    for letters in [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]:
        # Invented keys, and words joined with a number.
        rows += [(letters, True, "id " + "".join(draw.choices(letters + string.digits, k=32))) for _ in range(150)]
        for _ in range(150):
            parts = [*draw.choices(words, k=6), str(draw.randint(10, 10 ** draw.randint(2, 10)))]
            draw.shuffle(parts)
            joined = "".join(parts)
            rows.append((letters, False, "id " + (joined.upper() if letters == string.ascii_uppercase else joined)))
    found = secrets.find_secrets(spark.createDataFrame(rows, "letters string, is_key boolean, text string"))
    shares = found.groupBy("letters", "is_key").agg(F.avg((F.size("random_spans") > 0).cast("int")).alias("share")).collect()
    assert all(r.share > 0.9 if r.is_key else r.share < 0.01 for r in shares), shares


def test_model_tells_held_out_documents_apart(spark):
    data = folder("sf0.01")
    scored = quality_model.scored_documents(spark, data)
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = scored.join(labels, "doc_id").filter("held_out").select("score", "quality").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0


def test_model_without_labels_scores_a_half(spark, odd_documents):
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    scored = quality_model.classify_quality(odd_documents, labels)
    assert {r.quality_score for r in scored.collect()} == {0.5}


def shared_targets(sizes, weights, total):
    full = set()
    while True:
        rest = total - sum(2 * sizes[i] for i in full)
        level = rest / sum(w for i, w in enumerate(weights) if i not in full)
        over = {i for i, w in enumerate(weights) if i not in full and level * w > 2 * sizes[i]}
        if not over:
            return [2 * sizes[i] if i in full else level * w for i, w in enumerate(weights)]
        full |= over


def test_mix_meets_the_targets(spark):
    draw = random.Random(6)
    rows = [(i, " w" * draw.randint(0, 60), draw.choice(["a", "b", "b", "b", "c", None]), "theirs") for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    sized = mixing.mix_sources(frame, size=F.size(F.split("text", " ")) - 1, draw=mixing.random_draw("doc_id", "text"))
    assert sized.columns == [*frame.columns, "copies_", "words", "source_words", "source_target"]
    by_source = {r.source: r for r in sized.groupBy("source").agg(
        F.sum(F.col("copies_") * F.col("words")).alias("taken"), F.max("source_target").alias("target"), F.max("copies_").alias("most"), F.sum("words").alias("size")
    ).collect()}
    names = ["a", "b", "c", None]
    sizes = [by_source[n].size for n in names]
    assert [by_source[n].target for n in names] == pytest.approx(shared_targets(sizes, [5, 2, 1, 5], 1.5 * sum(sizes)))
    assert all(abs(r.taken - r.target) <= 60 and r.most <= 2 for r in by_source.values())


def test_mix_picks_the_documents_of_a_plain_ranking(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(draw.choices("abcdefghijklmnop", k=draw.randint(1, 40)))) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("only"))
    chance, variety = mixing.random_draw("doc_id"), mixing.word_variety(F.col("text"))
    mixed = mixing.mix_sources(frame, size=F.size(F.split("text", " ")), draw=chance, preference=variety, total_share=0.4)
    got = {r.doc_id: r for r in mixed.withColumns({"u": chance, "v": variety}).collect()}
    assert all(r.v == len(set(r.text.split())) / len(r.text.split()) for r in got.values())
    target = 0.4 * sum(r.words for r in got.values())

    def quotient(r):
        inclusion = 0.4 * r.v
        return r.u / (1 - r.u) / (inclusion / (1 - inclusion))

    taken, picked = 0, set()
    for r in sorted(got.values(), key=quotient):
        if taken + r.words / 2 <= target:
            picked.add(r.doc_id)
        taken += r.words
    assert {i for i, r in got.items() if r.copies} == picked


def test_whole_copies_stay_in_their_tasks(spark):
    """A source that stops at two copies of everything needs no ranking, which would gather it in one task."""
    frame = spark.range(9000, numPartitions=6).selectExpr("id", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) source")
    mixed = mixing.mix_sources(frame, size=F.lit(1), draw=mixing.random_draw("id")).filter("source = 'a'")
    found = mixed.groupBy(F.spark_partition_id()).agg(F.min("copies"), F.max("copies"), F.count("*")).collect()
    assert {(least, most) for _, least, most, _ in found} == {(2, 2)} and sum(n for *_, n in found) == 3000
    assert len(found) > 1


def test_preferred_documents_are_drawn_more_often(spark):
    frame = spark.range(20_000).selectExpr("id", "if(id < 10000, 'a', 'b') source", "if(id % 2 = 0, 1.6, 0.4) liked")
    mixed = mixing.mix_sources(frame, size=F.lit(1), draw=mixing.random_draw("id"), preference=F.col("liked"), weights=(1.0,), total_share=0.5)
    taken = {r[0]: r[1] for r in mixed.groupBy("liked").agg(F.sum("copies")).collect()}
    assert sum(taken.values()) == 10_000 and 3 < taken[max(taken)] / taken[min(taken)] < 5


def test_empty_tables_give_empty_results(spark, odd_documents):
    none = odd_documents.filter("false")
    assert exact_dedup.mark_copies(none).count() == exact_dedup.drop_copies(none).count() == 0
    assert quality_rules.apply_policy(quality_rules.rule_ledger(none)).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert mixing.mix_sources(none, size=F.lit(1), draw=F.lit(0.5)).count() == 0
    assert os.environ["TEST_DATA_DIR"]
