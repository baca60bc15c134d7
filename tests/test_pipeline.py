"""The whole query on a small hand-made corpus, ranking rules and skew handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordpairs.operators import joins
from wordpairs.operators.ranking import rank_within, score_order, top_k, top_pairs
from wordpairs.plans.collocations import collocations, collocations_from_lines, scored_pairs

# A corpus made up for the test: word and pair counts of two decades and two scripts.
UNIGRAMS = [
    ("the", 1990, 5000), ("the", 2001, 3000), ("strong", 1991, 40), ("strong", 1999, 60),
    ("strong", 2000, 50), ("tea", 1995, 80), ("tea", 2009, 30), ("coffee", 1995, 120),
    ("Tea", 1995, 10), ("The", 1995, 300), ("zero", 1995, 0), ("של", 1995, 200),
    ("בית", 1995, 70), ("ספר", 1995, 50),
]
BIGRAMS = [
    ("strong", "tea", 1991, 12), ("strong", "tea", 1998, 18), ("strong", "tea", 2005, 30),
    ("strong", "coffee", 1995, 5), ("strong", "Tea", 1995, 2), ("The", "tea", 1995, 20),
    ("בית", "ספר", 1995, 35), ("the", "tea", 1995, 40), ("tea", "the", 1995, 7),
    ("בית", "של", 1995, 9), ("ghost", "tea", 1995, 3), ("strong", "ghost", 1995, 3),
    ("strong", "coffee", 2005, 4), ("zero", "tea", 1995, 1), ("strong", "zero", 1995, 1),
]
STOPWORDS = ["the", "of", "and", "de", "|", "של", "את"]

EXPECTED = [
    (1990, 1, "בית", "ספר", 35, 70, 50, 5930, -135.557528),
    (1990, 2, "strong", "tea", 30, 100, 80, 5930, -75.109286),
    (1990, 3, "The", "tea", 20, 300, 80, 5930, -18.268796),
    (1990, 4, "strong", "Tea", 2, 100, 10, 5930, -3.314442),
    (1990, 5, "strong", "coffee", 5, 100, 120, 5930, -1.630701),
    (2000, 1, "strong", "tea", 30, 50, 30, 3080, -135.147461),
]


@pytest.fixture(scope="module")
def corpus(spark):
    unigrams = spark.createDataFrame([("x",) + r for r in UNIGRAMS], "corpus string, word string, year int, match_count long")
    bigrams = spark.createDataFrame([("x",) + r for r in BIGRAMS], "corpus string, w1 string, w2 string, year int, match_count long")
    stop = spark.createDataFrame([(w,) for w in STOPWORDS], "word string")
    return unigrams, bigrams, stop


def test_golden_corpus(corpus):
    got = [
        (r.decade, r.rank, r.w1, r.w2, r.c12, r.c1, r.c2, r.n, round(r.llr, 6))
        for r in collocations(*corpus).orderBy("decade", "rank").collect()
    ]
    assert got == EXPECTED


def test_stop_words_stay_in_n(corpus):
    unigrams, bigrams, stop = corpus
    n = {r.decade: r.n for r in scored_pairs(unigrams, bigrams, stop).select("decade", "n").distinct().collect()}
    assert n == {1990: 5930, 2000: 3080}


def test_empty_input_gives_empty_report(spark):
    lines = spark.createDataFrame([], "file_name string, corpus string, rec_key long, landed_at timestamp, line string")
    stops = spark.createDataFrame([("english", 1, "the")], "list_name string, line_no int, line string")
    report = collocations_from_lines(lines, lines, stops)
    assert report.count() == 0
    assert report.columns == ["corpus", "decade", "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr"]


def _scored(spark, rows):
    return spark.createDataFrame(
        [("x", d, w1, w2, 1, 1, 1, 1, s) for d, w1, w2, s in rows],
        "corpus string, decade int, w1 string, w2 string, c12 long, c1 long, c2 long, n long, llr double",
    )


def test_cut_keeps_first_hundred_of_a_tie(spark):
    rows = [(1990, f"w{i:03d}", "b", -5.0) for i in range(150)]
    got = top_pairs(_scored(spark, rows), 100).orderBy("rank").collect()
    assert [r.w1 for r in got] == [f"w{i:03d}" for i in range(100)]


def test_null_scores_rank_last(spark):
    got = top_pairs(_scored(spark, [(1990, "a", "x", -5.0), (1990, "b", "x", None), (1990, "c", "x", -1.0)]), 100)
    assert {r.w1: r.rank for r in got.collect()} == {"a": 1, "b": 3, "c": 2}


def test_scores_tie_after_rounding(spark):
    got = top_pairs(_scored(spark, [(1990, "b", "x", -2.0000001), (1990, "a", "x", -2.0000004)]), 100)
    assert {r.w1: r.rank for r in got.collect()} == {"a": 1, "b": 2}


def test_rank_within_matches_window_ranks(spark):
    # Many rows in one decade and a few in others, ranked over several range partitions.
    rows = [(1990 + 10 * (i % 7 == 0), f"w{i % 53}", f"v{i}", float(-(i % 97))) for i in range(3000)]
    keyed, order = score_order(_scored(spark, rows))
    by_sort = {(r.decade, r.w1, r.w2): r.rank for r in rank_within(keyed, ["corpus", "decade"], order, partitions=7).collect()}
    by_window = {(r.decade, r.w1, r.w2): r.rank for r in top_k(keyed, ["corpus", "decade"], order, 1000).collect()}
    assert len(by_sort) == 3000
    assert all(by_sort[k] == v for k, v in by_window.items())
    assert sorted(v for (d, _, _), v in by_sort.items() if d == 2000) == list(range(1, 1 + sum(1 for r in rows if r[0] == 2000)))


def test_large_k_uses_the_sorted_ranking(spark):
    rows = [(1990, f"w{i:04d}", "x", float(-i)) for i in range(1500)]
    got = top_pairs(_scored(spark, rows), 1200).collect()
    assert len(got) == 1200
    assert {r.rank for r in got} == set(range(1, 1201))
    assert min(got, key=lambda r: r.rank).w1 == "w1499"


def test_hot_keys_are_split_without_changing_the_join(spark, monkeypatch):
    # One first word holds most pairs; a tiny slice size forces it to be split.
    pairs = spark.createDataFrame(
        [("x", 1990, "hot" if i % 3 else f"w{i}", f"p{i}", i) for i in range(600)],
        "corpus string, decade int, w1 string, w2 string, c12 long",
    )
    counts = spark.createDataFrame(
        [("x", 1990, "hot", 7)] + [("x", 1990, f"w{i}", i + 1) for i in range(0, 600, 6)],
        "corpus string, decade int, word string, c long",
    )
    plain = {(r.w1, r.w2): r.c1 for r in pairs.join(counts.withColumnRenamed("word", "w1").withColumnRenamed("c", "c1"), ["corpus", "decade", "w1"]).collect()}
    hot = joins.hot_keys(pairs, ["corpus", "decade", "w1"], rows_per_slice=50)
    assert hot.collect()[0]._slices == 8
    salted = {(r.w1, r.w2): r.c1 for r in joins.attach_c1(pairs, counts, hot=hot).collect()}
    assert salted == plain
    left = joins.attach_c1(pairs, counts, how="left", hot=hot)
    assert left.count() == pairs.count()
    assert left.where(F.col("c1").isNull()).count() == pairs.count() - len(plain)


def test_report_is_unchanged_when_many_keys_are_split(spark, monkeypatch):
    from tests.conftest import assert_same_rows, data_dir, duck_rows
    from wordpairs import jobs
    from wordpairs import reference_sql as sql

    # With slices of 3 pair rows, every frequent word of the test tables is split.
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 3)
    tables = data_dir("sf0.01")
    counts = jobs.Corpus(spark, tables).counts
    assert joins.hot_keys(counts.pair_counts, ["corpus", "decade", "w1"]).count() >= 50
    got = jobs.collocations_top100(spark, tables).collect()
    assert_same_rows([tuple(r) for r in got], duck_rows(tables, sql.COLLOCATIONS_TOP100_SQL))
