"""Score edge cases, number and field rules of the line formats, and the stop list."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wordpairs.functions.score import attracts, llr
from wordpairs.functions.text import decade_of, strip_control
from wordpairs.operators.parse import parse_bigram_lines, parse_unigram_lines, quarantine_bad_lines
from wordpairs.operators.stopwords import load_stopwords

# (c12, c1, c2, n, expected llr); None where the score is undefined.
SCORE_CASES = [
    (30, 100, 80, 5930, -75.109286),
    (30, 80, 100, 5930, -75.109286),
    (10, 100, 100, 1000, 0.0),
    (0, 100, 100, 1000, -11.134087),
    (10, 10, 10, 1000, -56.001534),
    (1, 500, 500, 1000, -678.719966),
    (20, 10, 50, 1000, None),
    (20, 50, 10, 1000, None),
    (1, 600, 600, 1000, None),
    (5, 10, 10, 10, None),
    (10, 10, 10, 10, None),
]


def _scores(spark, rows):
    df = spark.createDataFrame(rows, "c12 long, c1 long, c2 long, n long")
    out = df.select(llr(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n")).alias("llr"))
    return [r.llr for r in out.collect()]


def test_score_edge_cases(spark):
    got = _scores(spark, [c[:4] for c in SCORE_CASES])
    for case, value in zip(SCORE_CASES, got):
        expected = case[4]
        if expected is None:
            assert value is None, case
        else:
            assert round(value, 6) == pytest.approx(expected, abs=1e-6), case


def test_score_beyond_32_bits(spark):
    (value,) = _scores(spark, [(200000000, 3000000000, 500000000, 100000000000)])
    assert value == pytest.approx(-379975776.0162, rel=1e-12)


def test_minus_two_llr_is_g_squared(spark):
    rows = [(30, 100, 80, 5930), (7, 40, 90, 2000), (1, 500, 500, 1000)]
    for (c12, c1, c2, n), value in zip(rows, _scores(spark, rows)):
        cells = [c12, c1 - c12, c2 - c12, n - c1 - c2 + c12]
        rows_, cols_ = [c1, n - c1], [c2, n - c2]
        expected = [rows_[0] * cols_[0] / n, rows_[0] * cols_[1] / n, rows_[1] * cols_[0] / n, rows_[1] * cols_[1] / n]
        g2 = 2 * sum(o * math.log(o / e) for o, e in zip(cells, expected) if o > 0)
        assert -2 * value == pytest.approx(g2, rel=1e-9)


def test_attraction_is_exact_for_large_counts(spark):
    df = spark.createDataFrame(
        [(3037000500, 3037000499, 3037000501, 3037000500), (1, 2, 2, 4), (2, 2, 2, 4)],
        "c12 long, c1 long, c2 long, n long",
    )
    got = [r.a for r in df.select(attracts(*[F.col(c) for c in df.columns]).alias("a")).collect()]
    assert got == [True, False, True]


def test_decade_edges(spark):
    df = spark.createDataFrame([(1989,), (1990,), (1999,), (2000,), (-15,)], "year int")
    assert [r.d for r in df.select(decade_of(F.col("year")).alias("d")).collect()] == [1980, 1990, 1990, 2000, -10]


def _lines(spark, lines):
    # Count records made up for the test.
    rows = [("f.txt", "eng", i, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, corpus string, rec_key long, landed_at timestamp, line string")


WORD_LINES = {
    "tea\t1995\t8": True,
    "tea\t1995\t8\tx\ty": True,
    "tea\t+1995\t8": True,
    '"\t1995\t8': True,
    "tea\t1995\t-8": True,
    "tea\t1995": False,
    "tea\t1995\t": False,
    "tea\t1995\t\t\t": False,
    "ngram\tyear\tcount": False,
    "tea\t 1995\t8": False,
    "tea\t1995\t8.0": False,
    "tea\t99999999999\t8": False,
    "tea\t1995\t8\r": False,
    "tea\t1995\tn/a": False,
    "tea\t1995\t+-8": False,
    "tea\t\t8": False,
    "": False,
}

PAIR_LINES = {
    "strong tea\t1995\t2": ("strong", "tea"),
    "strong tea \t1995\t2": ("strong", "tea"),
    " tea\t1995\t2": ("", "tea"),
    "strong tea x\t1995\t2": ("strong tea", "x"),
    "strong  tea\t1995\t2": None,
    "strong black tea\t1995\t2": None,
    "strong\t1995\t2": None,
    "strong\ttea\t1995\t2": None,
}


def test_word_line_rules(spark):
    parsed = parse_unigram_lines(_lines(spark, list(WORD_LINES)))
    kept = {r.rec_key for r in parsed.collect()}
    for i, (line, ok) in enumerate(WORD_LINES.items()):
        assert (i in kept) == ok, repr(line)


def test_pair_line_rules(spark):
    parsed = {r.rec_key: (r.w1, r.w2) for r in parse_bigram_lines(_lines(spark, list(PAIR_LINES))).collect()}
    for i, (line, words) in enumerate(PAIR_LINES.items()):
        assert parsed.get(i) == words, repr(line)


def test_every_line_is_parsed_or_quarantined_once(spark):
    words, pairs = _lines(spark, list(WORD_LINES)), _lines(spark, list(PAIR_LINES))
    bad = quarantine_bad_lines(words, pairs).collect()
    n_words = parse_unigram_lines(words).count()
    n_pairs = parse_bigram_lines(pairs).count()
    assert n_words + n_pairs + len(bad) == len(WORD_LINES) + len(PAIR_LINES)
    reasons = {(r.ngram_size, r.line): r.reason for r in bad}
    assert reasons[(1, "tea\t1995")] == "too_few_fields"
    assert reasons[(1, "tea\t99999999999\t8")] == "bad_year"
    assert reasons[(1, "tea\t1995\t8.0")] == "bad_count"
    assert reasons[(2, "strong  tea\t1995\t2")] == "not_two_words"
    assert reasons[(2, "strong\ttea\t1995\t2")] == "not_two_words"


def test_fail_policy_raises_with_the_line(spark):
    with pytest.raises(Exception, match="tea\t1995\t8.0"):
        parse_unigram_lines(_lines(spark, ["tea\t1995\t8", "tea\t1995\t8.0"]), on_error="fail").collect()
    ok = parse_unigram_lines(_lines(spark, ["tea\t1995\t8", "tea\t1995"]), on_error="fail")
    assert ok.count() == 1


def test_fail_policy_survives_column_pruning(spark):
    with pytest.raises(Exception, match="malformed number"):
        parse_unigram_lines(_lines(spark, ["tea\tx\t8"]), on_error="fail").count()


def test_stop_lists_are_trimmed_and_merged(spark):
    # Stop-list lines made up for the test: CRLF endings, padding, a blank line, a
    # shared entry and a byte order mark.
    rows = [("english", 1, " the \r"), ("english", 2, "\tof\r"), ("english", 3, "\r"), ("english", 4, "of"),
            ("hebrew", 1, "﻿של\r"), ("hebrew", 2, "of"), ("hebrew", 3, " x ")]
    lines = spark.createDataFrame(rows, "list_name string, line_no int, line string")
    words = sorted(r.word for r in load_stopwords(lines).collect())
    assert words == sorted(["the", "of", "", "﻿של", " x"])


def test_strip_control_keeps_inner_characters(spark):
    df = spark.createDataFrame([("\x00\x1f a b \x7f",), ("x  ",)], "s string")
    assert [r.s for r in df.select(strip_control(F.col("s")).alias("s")).collect()] == ["a b \x7f", "x  "]


def test_scores_are_written_plainly_only_in_the_middle_range(spark):
    from wordpairs.functions.text import double_text

    texts = {
        -75.0: "-75.0", 0.0: "0.0", -379975776.0162: "-3.799757760162E8", -1e-05: "-1.0E-5", 0.001: "0.001",
        -1e7: "-1.0E7", -9999999.5: "-9999999.5", None: "NaN",
    }
    rows = spark.createDataFrame([(v,) for v in texts], "v double").select("v", double_text(F.col("v")).alias("t"))
    assert {r.v: r.t for r in rows.collect()} == texts
