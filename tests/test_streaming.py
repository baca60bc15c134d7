"""Streaming jobs across a stop and restart equal the batch jobs over the same rows."""

from __future__ import annotations

import datetime

from wordpairs.operators.counts import decade_totals
from wordpairs.operators.parse import parse_bigram_lines, parse_unigram_lines
from wordpairs.plans.collocations import collocations_from_lines
from wordpairs.session import new_work_dir
from wordpairs.streaming import jobs as streams

SCHEMA = "file_name string, corpus string, rec_key long, landed_at timestamp, line string"
T0 = datetime.datetime(2026, 2, 2, 10, 0, 0)

# Landed files made up for the test; the last file of each kind is late and holds old
# years, and one word line is malformed.
WORD_FILES = [
    [("tea\t1995\t80", "eng"), ("strong\t1991\t40", "eng"), ("the\t1990\t5000", "eng"), ("בית\t1995\t70", "heb")],
    [("strong\t1999\t60", "eng"), ("coffee\t1995\t120", "eng"), ("ספר\t1995\t50", "heb"), ("tea\tx\t1", "eng")],
    [("tea\t1921\t9", "eng"), ("strong\t1925\t30", "eng"), ("the\t1920\t900", "eng")],
]
PAIR_FILES = [
    [("strong tea\t1991\t12", "eng"), ("the tea\t1995\t40", "eng"), ("בית ספר\t1995\t35", "heb")],
    [("strong tea\t1998\t18", "eng"), ("strong coffee\t1995\t5", "eng"), ("bad line", "eng")],
    [("strong tea\t1922\t6", "eng"), ("strong tea\t1998\t1", "eng")],
]
STOP_ROWS = [("english", 1, "the"), ("hebrew", 1, "של")]


def _file_rows(files, kind):
    rows = []
    for i, lines in enumerate(files):
        landed = T0 + datetime.timedelta(hours=5 * i, minutes=7)
        for j, (line, corpus) in enumerate(lines):
            rows.append((f"{corpus}/{kind}/batch-{i}.seq", corpus, 1000 * i + j, landed, line))
    return rows


def _land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_waves(spark, job):
    root = new_work_dir(spark, "test-stream")
    words, pairs = f"{root}/words", f"{root}/pairs"
    folders = streams.StreamFolders(f"{root}/job")
    word_rows, pair_rows = _file_rows(WORD_FILES, "1gram"), _file_rows(PAIR_FILES, "2gram")
    first_words = [r for r in word_rows if r[0].endswith("-0.seq")]
    first_pairs = [r for r in pair_rows if r[0].endswith("-0.seq")]
    _land(spark, words, first_words)
    _land(spark, pairs, first_pairs)
    job(words, pairs, folders)
    for i in (1, 2):
        _land(spark, words, [r for r in word_rows if r[0].endswith(f"-{i}.seq")])
        _land(spark, pairs, [r for r in pair_rows if r[0].endswith(f"-{i}.seq")])
    result = job(words, pairs, folders)
    return result, spark.createDataFrame(word_rows, SCHEMA), spark.createDataFrame(pair_rows, SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_totals_count_each_row_once(spark):
    result, words, _ = _run_in_two_waves(spark, lambda w, p, f: streams.stream_decade_totals(spark, w, f))
    assert _rows(result) == _rows(decade_totals(parse_unigram_lines(words)))


def test_stream_typed_rows_exactly_once(spark):
    result, words, pairs = _run_in_two_waves(spark, lambda w, p, f: streams.stream_typed_rows(spark, w, p, f))
    assert result.where("ngram_size = 1").count() == parse_unigram_lines(words).count()
    assert result.where("ngram_size = 2").count() == parse_bigram_lines(pairs).count()


def test_stream_report_equals_batch_report(spark, tmp_path):
    stops_path = str(tmp_path / "stop_lines.parquet")
    spark.createDataFrame(STOP_ROWS, "list_name string, line_no int, line string").write.parquet(stops_path)
    result, words, pairs = _run_in_two_waves(
        spark, lambda w, p, f: streams.stream_collocations(spark, w, p, stops_path, f)
    )
    expected = collocations_from_lines(words, pairs, spark.read.parquet(stops_path))
    got, want = _rows(result), _rows(expected)
    assert len(got) == len(want) and got == want
    assert {r.decade for r in result.collect()} >= {1920, 1990}


def test_changelog_snapshots_and_replays(spark):
    from wordpairs.streaming.sinks import ChangelogTable

    table = ChangelogTable(new_work_dir(spark, "test-log"), ["k"], "k string, v bigint", snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7), ("d", 1)], [("a", 3)]]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v bigint")
        table.write_batch(df, batch_id)
        table.write_batch(df.limit(0), batch_id)  # a replay of a committed batch changes nothing
    assert sorted(map(tuple, table.current(spark).collect())) == [("a", 3), ("b", 7), ("c", 5), ("d", 1)]
    snapshot_id, _, _ = table._committed(spark)
    assert snapshot_id == 4
