"""Analyses over time and over running texts, on small rows made up for the tests."""

from __future__ import annotations

import datetime
import re

import pytest

from wordpairs.operators import company, dating, history, spellings, words
from wordpairs.plans.errata import late_file_errata
from wordpairs.schemas import GRAM_LINES_SCHEMA

SCORED = "corpus string, decade int, w1 string, w2 string, c12 long, c1 long, c2 long, n long, llr double"


def _pair(decade, w1, w2, llr, c12=9, c1=10, c2=10):
    return ("eng", decade, w1, w2, c12, c1, c2, 1000, llr)


def test_company_is_compared_with_ten_years_before(spark):
    rows = [
        _pair(1900, "tea", "cup", -3.0), _pair(1900, "tea", "pot", -4.0),
        _pair(1910, "tea", "cup", -3.0), _pair(1910, "bag", "tea", -4.0),
        _pair(1920, "tea", "cup", -6.0), _pair(1920, "bag", "tea", -8.0),
        _pair(1940, "tea", "cup", -1.0),  # nothing to compare with in 1930
        _pair(1910, "tea", "pot", -9.0, c12=0),  # rarer than chance
        _pair(1910, "tea", "tea", None), _pair(1910, "tea", "urn", -1e-9),
    ]
    got = {(r.decade, r.word): r for r in company.company_change(spark.createDataFrame(rows, SCORED)).collect()}
    assert set(got) == {(1910, "tea"), (1910, "cup"), (1920, "tea"), (1920, "cup"), (1920, "bag")}
    tea = got[(1910, "tea")]
    assert (tea.neighbours, tea.previous, tea.shared) == (2, 2, 1)
    assert tea.similarity == pytest.approx(9 / 25)
    assert got[(1920, "tea")].similarity == pytest.approx(1.0)


def test_a_word_on_either_side_is_two_neighbours(spark):
    rows = [_pair(1900, "tea", "cup", -3.0), _pair(1910, "cup", "tea", -3.0)]
    got = company.company_change(spark.createDataFrame(rows, SCORED)).collect()
    assert {(r.word, r.shared, r.similarity) for r in got} == {("tea", 0, 0.0), ("cup", 0, 0.0)}


def test_peak_year_goes_by_exact_shares(spark):
    big = 3 * 10**17
    totals = [("eng", 1900, 3), ("eng", 1901, 6), ("eng", 1902, 0), ("eng", 1950, big), ("eng", 1951, big + 1), ("eng", 1960, 7)]
    rows = [
        ("a", "tie", 1901, 2), ("a", "tie", 1900, 1),  # equal shares: the earlier year
        ("a", "close", 1950, big - 2), ("a", "close", 1951, big - 1),  # equal as doubles, yet not equal
        ("a", "none", 1902, 5), ("a", "none", 1903, 5),  # no year with a positive total
        ("a", "sum", 1960, 3), ("a", "sum", 1960, 4), ("a", "sum", 1900, 0), ("a", "zero", 1900, 0),
    ]
    bigrams = spark.createDataFrame([("eng", *r) for r in rows], "corpus string, w1 string, w2 string, year int, match_count long")
    got = {r.w2: r for r in history.pair_lifespans(bigrams, spark.createDataFrame(totals, "corpus string, year int, n long")).collect()}
    assert set(got) == {"tie", "close", "none", "sum"}
    assert got["tie"].peak_year == 1900
    assert got["tie"].peak_per_million == pytest.approx(1e6 / 3)
    assert (big - 2) / big == (big - 1) / (big + 1)
    assert got["close"].peak_year == 1951
    assert (got["none"].peak_year, got["none"].peak_per_million, got["none"].years, got["none"].c) == (None, None, 2, 10)
    assert (got["sum"].first_year, got["sum"].years, got["sum"].c) == (1960, 1, 7)


def test_keywords_need_a_second_decade(spark):
    counts = [("eng", 1900, "tea", 9), ("eng", 1910, "tea", 1), ("eng", 1910, "bus", 8), ("heb", 1900, "x", 5)]
    totals = [("eng", 1900, 20), ("eng", 1910, 20), ("heb", 1900, 9)]
    got = words.decade_keywords(
        spark.createDataFrame(counts, "corpus string, decade int, word string, c long"),
        spark.createDataFrame(totals, "corpus string, decade int, n long"),
    ).collect()
    assert {(r.corpus, r.decade, r.rank, r.word, r.c_all, r.n_all) for r in got} == {
        ("eng", 1900, 1, "tea", 10, 40), ("eng", 1910, 1, "bus", 8, 40)
    }


def _lines(spark, rows):
    whole = [("f", "eng", None, datetime.datetime(2026, 2, day), line) for day, line in rows]
    return spark.createDataFrame(whole, GRAM_LINES_SCHEMA)


def test_errata_list_new_decades_and_nothing_without_late_files(spark):
    word_rows = [(1, "tea\t1990\t30"), (1, "cup\t1990\t20"), (1, "the\t1990\t500")]
    pair_rows = [(1, "tea cup\t1990\t9"), (1, "cup tea\t1990\t1")]
    late_words = word_rows + [(20, "tea\t2001\t5"), (20, "the\t2001\t50"), (20, "cup\t2001\t5")]
    late_pairs = pair_rows + [(20, "tea cup\t2001\t4"), (20, "cup tea\t1990\t15")]
    stops = spark.createDataFrame([("the",)], "word string")
    at = datetime.datetime(2026, 2, 10)
    assert late_file_errata(_lines(spark, word_rows), _lines(spark, pair_rows), stops, at).count() == 0
    got = late_file_errata(_lines(spark, late_words), _lines(spark, late_pairs), stops, at).collect()
    assert {(r.decade, r.w1, r.old_rank, r.new_rank, r.change) for r in got} == {
        (1990, "tea", 1, 2, "moved"), (1990, "cup", 2, 1, "moved"), (2000, "tea", None, 1, "entered")
    }


TEXTS = [
    (1, None, "a a a\nb\r\n the  a\tb"), (2, None, " "), (3, None, None), (4, "", "a b"), (5, "en", "a"), (6, "en", "the"),
    (7, None, "a a a\nb\r\n the  a\tb"),
]


def test_spellings_of_a_word_are_found_across_case_and_accents(spark):
    counts = [
        ("eng", "The", 6), ("eng", "OF", 5), ("eng", "the", 2), ("eng", "caf\u00e9", 3), ("eng", "cafe\u0301", 1), ("eng", "Cafe", 4),
        ("eng", "tea", 9), ("eng", "Tea", 0), ("heb", "Tea", 1), ("heb", "\u05d0\u05b8", 1), ("heb", "\u05d0", 1), ("eng", "the", 2),
    ]
    rows = spark.createDataFrame(counts, "corpus string, word string, match_count long")
    got = spellings.split_spellings(rows, spark.createDataFrame([("the",), ("of",)], "word string")).collect()
    assert {(r.corpus, r.form, r.word, r.c, r.share, r.escapes) for r in got} == {
        ("eng", "the", "The", 6, 0.6, True), ("eng", "the", "the", 4, 0.4, False), ("eng", "of", "OF", 5, 1.0, True),
        ("eng", "cafe", "caf\u00e9", 3, 0.375, False), ("eng", "cafe", "cafe\u0301", 1, 0.125, False), ("eng", "cafe", "Cafe", 4, 0.5, False),
        ("heb", "\u05d0", "\u05d0\u05b8", 1, 0.5, False), ("heb", "\u05d0", "\u05d0", 1, 0.5, False),
    }


def test_texts_are_dated_by_their_words(spark):
    counts = [("eng", 1900, "horse", 9), ("eng", 1900, "the", 91), ("eng", 1990, "web", 9), ("eng", 1990, "the", 91)]
    texts = [(1, "en", "the horse, the horse"), (2, "en", "the web"), (3, "en", "the"), (4, "de", "the"), (5, None, "the"), (6, "en", None), (7, "en", "?")]
    got = dating.date_texts(
        spark.createDataFrame(texts, "doc_id long, lang string, text string"),
        spark.createDataFrame(counts, "corpus string, decade int, word string, c long"),
    ).collect()
    assert {(r.doc_id, r.decade, r.known_tokens) for r in got} == {
        (1, 1900, 4), (2, 1990, 2), (3, 1900, 1), (4, None, 0), (5, None, 0), (6, None, 0), (7, None, 0)
    }
    assert {r.doc_id: r.score for r in got}[3] == pytest.approx(0.0)
