"""Phrase mining against a plain count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_documents import odd_rows, table
from wordpairs.llm import phrases


def plain_counts(rows) -> dict[str, Counter]:
    """All runs of one to five words of each language; the empty run counts all words."""
    found = defaultdict(Counter)
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts = found["und" if lang is None else lang]
            counts[()] += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return found


def plain_collocations(rows, min_count: int, top: int) -> list[tuple]:
    result = []
    for lang, f in plain_counts(rows).items():
        several = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = {
            p[i : i + k]
            for p, a in several.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if a >= several[p[i : i + k]]
        }
        scored = []
        for p, a in several.items():
            if p not in held:
                cuts = [(1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, f[()], -score))
    return sorted(result)


def made_rows() -> list[tuple]:
    """Texts made up of a few words, so that long phrases return often; odd rows as well."""
    rng = random.Random(4)
    words = ["The", "cat", "sat", "on", "a", "MAT", "émile", "東京", "no break"]
    texts = [
        " ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", ".", "\t", "\r\n"]) for _ in range(rng.randrange(40)))
        for _ in range(120)
    ]
    texts += ["a rare phrase that stands once in many texts"] * 30 + [None, "", " \t\n", "!?", "a a a a a a a"]
    return [(text, rng.choice(["en", "fr", None, ""])) for text in texts] + [("only here " * 200, "en")]


@pytest.fixture(scope="module")
def made(spark):
    return spark.createDataFrame(made_rows(), "text string, lang string").repartition(3)


@pytest.mark.parametrize("share", [0.25, 0.01])
def test_counts_are_exact_whatever_the_sample_holds(spark, made, share):
    found = phrases.frequent_phrases(made, F.col("text"), F.col("lang"), 6, sample_share=share, table_bits=1 << 16)
    want = {(l, " ".join(p)): a for l, f in plain_counts(made_rows()).items() for p, a in f.items() if a >= 6}
    rows = found.collect()
    assert {(r.lang, r.phrase): r.n for r in rows} == want
    assert len(rows) == len(want)


def test_collocations_match_plain_version(spark, made):
    mined = phrases.frequent_phrases(made, F.col("text"), F.col("lang"), 6, table_bits=1 << 16)
    for top in (7, 2000):
        got = sorted(map(tuple, phrases.collocations(mined, top).collect()))
        assert got == plain_collocations(made_rows(), 6, top)


def test_tasks_do_not_repeat_each_phrase(spark, made, monkeypatch):
    plain = type(made).mapInArrow

    def rows_with_phrases(tasks: int) -> int:
        rows = spark.sparkContext.accumulator(0)

        def map_in_arrow(self, work, schema):
            def counting(batches):
                for batch in work(batches):
                    if "phrase" in batch.schema.names:
                        rows.add(sum(size > 1 for size in batch["size"].to_pylist()))
                    yield batch

            return plain(self, counting, schema)

        monkeypatch.setattr(type(made), "mapInArrow", map_in_arrow)
        docs = made.repartition(tasks)
        phrases.frequent_phrases(docs, F.col("text"), F.col("lang"), 6, sample_share=1.0, table_bits=1 << 16).count()
        return rows.value

    assert rows_with_phrases(8) == rows_with_phrases(1) > 0


def test_numbered_words_return_as_phrases():
    words = [f"w{i}" for i in range(70_000)]
    vocabulary = phrases.Vocabulary(["en"] * len(words) + ["fr"], [*words, "w1"])
    stretch = phrases.Stretch(b"w1 w69999 w3 w4 w5 unknown", "en", vocabulary)
    assert (stretch.known > 0).tolist() == [True] * 5 + [False]
    for size, hashes, _ in stretch.runs(5):
        packed = vocabulary.pack(stretch.known, np.array([0]), size, 2)
        lang, sizes, phrase, again = vocabulary.phrases(packed)
        assert (lang.to_pylist(), sizes.tolist(), again.tolist()) == (["en"], [size], [hashes[0]])
        assert phrase.to_pylist() == [" ".join(["w1", "w69999", "w3", "w4", "w5"][:size])]


def test_words_of_one_hash_stay_apart():
    vocabulary = phrases.Vocabulary(["en", "fr"], ["a", "b"])
    both = np.repeat(vocabulary.hashes, 2)
    found = {lang: vocabulary.find(lang, [b"a", b"b"] * 2, both) for lang in ("en", "fr", "de")}
    assert {lang: np.count_nonzero(numbers) for lang, numbers in found.items()} == {"en": 1, "fr": 1, "de": 0}


def test_phrases_of_one_hash_stay_apart():
    stretch = phrases.Stretch(b"a b c\na b a b", "en")
    alike = np.zeros(len(stretch.words), np.uint64)
    found, counts = stretch.distinct(np.arange(6), 2, alike)
    sums = Counter()
    for phrase, count in zip(found, counts.tolist()):
        sums[phrase] += count
    assert sums == {"a b": 3, "b c": 1, "c a": 1, "b a": 1}


def test_a_full_table_of_bits_only_adds_work(made):
    few = phrases.frequent_phrases(made, F.col("text"), F.col("lang"), 6, table_bits=64)
    want = {(l, " ".join(p)): a for l, f in plain_counts(made_rows()).items() for p, a in f.items() if a >= 6}
    assert {(r.lang, r.phrase): r.n for r in few.collect()} == want


def test_scores_beyond_64_bits(spark):
    billion = 10**9
    counts = [("en", 0, "", 40_000 * billion), ("en", 1, "a", 3 * billion), ("en", 1, "b", 7 * billion), ("en", 2, "a b", 2 * billion)]
    found = phrases.collocations(spark.createDataFrame(counts, "lang string, size int, phrase string, n long")).collect()
    assert [r.score for r in found] == [1000 * 2 * 40_000 // 21]


def test_merging_keeps_sums():
    def batch(names, counts):
        return pa.record_batch([pa.array(names), pa.array(counts)], names=["phrase", "n"])

    batches = [batch(["a", "b"], [1, 2]), batch(["b", "c"], [3, 4]), batch([], []).cast(batch(["a"], [1]).schema)] * 5
    for most in (1, 4, 100):
        sums = Counter()
        for part in phrases._merged(iter(batches), most):
            for row in part.to_pylist():
                sums[row["phrase"]] += row["n"]
        assert sums == {"a": 5, "b": 25, "c": 20}
    assert len(list(phrases._merged(iter(batches)))) == 1


def test_long_texts_are_cut_between_pieces():
    data = b"a b c\nd e\n" * 50 + b"x " * 40
    parts = list(phrases._stretches(data, 32))
    assert b"".join(parts) == data
    assert all(part.endswith(b"\n") for part in parts[:-1])


def test_odd_and_empty_tables(spark):
    docs = table(spark, odd_rows())
    found = phrases.frequent_phrases(docs, F.col("text"), F.col("source"), 2, table_bits=1 << 16)
    want = plain_counts([(row[1], row[6]) for row in odd_rows()])
    assert {(r.lang, r.phrase): r.n for r in found.where("size < 3").collect()} == {
        (l, " ".join(p)): a for l, f in want.items() for p, a in f.items() if a >= 2 and len(p) < 3
    }
    empty = phrases.frequent_phrases(docs.where("false"), F.col("text"), F.col("source"), 2, table_bits=1 << 16)
    assert phrases.collocations(empty).count() == 0
