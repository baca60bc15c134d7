"""Late files count, stopped streams restart, and unfinished or odd stage files are caught."""

from __future__ import annotations

import os
import shutil
import time

import pytest

from test_streaming import STOP_ROWS, _file_rows, _land, _rows, PAIR_FILES, WORD_FILES
from wordpairs.operators.counts import decade_totals
from wordpairs.operators.parse import parse_unigram_lines
from wordpairs.operators.words import word_relative_frequency
from wordpairs.plans import staged
from wordpairs.session import new_work_dir
from wordpairs.sources import stage_io
from wordpairs.streaming import jobs as streams

SCORED = "decade int, w1 string, w2 string, llr double"


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_files_with_old_times_are_counted(spark):
    root = new_work_dir(spark, "test-late")
    folders = streams.StreamFolders(f"{root}/job")
    rows = _file_rows(WORD_FILES, "1gram")
    _land(spark, f"{root}/words", rows[:4])
    streams.stream_decade_totals(spark, f"{root}/words", folders)
    before = set(os.listdir(_local(f"{root}/words")))
    _land(spark, f"{root}/words", rows[4:])
    past = time.time() - 10 * 24 * 3600
    for name in set(os.listdir(_local(f"{root}/words"))) - before:
        os.utime(_local(f"{root}/words/{name}"), (past, past))
    result = streams.stream_decade_totals(spark, f"{root}/words", folders)
    assert _rows(result) == _rows(decade_totals(parse_unigram_lines(spark.createDataFrame(rows, rows_schema()))))


def rows_schema() -> str:
    return "file_name string, corpus string, rec_key long, landed_at timestamp, line string"


@pytest.mark.parametrize("kind", ["totals", "pairs", "monitor", "report"])
def test_stop_before_the_query_commits_its_last_batch(spark, tmp_path, kind):
    stops = str(tmp_path / "stop_lines.parquet")
    spark.createDataFrame(STOP_ROWS, "list_name string, line_no int, line string").write.parquet(stops)
    root = new_work_dir(spark, "test-restart")
    words, pairs = f"{root}/words", f"{root}/pairs"
    _land(spark, words, _file_rows(WORD_FILES, "1gram"))
    _land(spark, pairs, _file_rows(PAIR_FILES, "2gram"))
    job = {
        "totals": lambda f: streams.stream_decade_totals(spark, words, f),
        "pairs": lambda f: streams.stream_pair_counts(spark, pairs, stops, f),
        "monitor": lambda f: streams.stream_landing_monitor(spark, words, pairs, f),
        "report": lambda f: streams.stream_collocations(spark, words, pairs, stops, f),
    }[kind]
    first, again = f"{root}/first", f"{root}/again"
    want = _rows(job(streams.StreamFolders(first)))
    shutil.copytree(_local(first), _local(again))
    (checkpoint,) = os.listdir(_local(f"{again}/checkpoints"))
    commits = _local(f"{again}/checkpoints/{checkpoint}/commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert _rows(job(streams.StreamFolders(again))) == want


def test_unfinished_stage_tables_are_refused(spark):
    table = new_work_dir(spark, "test-unfinished")
    spark.createDataFrame([("1990\t5",)], "value string").write.text(f"{table}/attempt-0123456789ab")
    with pytest.raises(FileNotFoundError, match="did not finish"):
        stage_io.read_stage(spark, table, "totals")
    with pytest.raises(FileNotFoundError, match="did not finish"):
        stage_io.read_report_files(spark, table)


def test_stage_text_keeps_carriage_returns_and_takes_only_decimals(spark):
    table = new_work_dir(spark, "test-odd-words")
    rows = [(1990, "a\rb", "c", -1.5), (1990, "d", "e\r", None)]
    stage_io.write_stage(spark.createDataFrame(rows, SCORED), table, "scored")
    assert _rows(stage_io.read_stage(spark, table, "scored")) == sorted(rows, key=repr)
    texts = ["Infinity", "inf", "5d", "5f", " 5 ", "-2.5", "1e-3", ".5", "NaN", "nan", ""]
    lines = spark.createDataFrame([(f"1990\tv\tw\t{t}",) for t in texts], "value string")
    assert sorted(r.llr for r in stage_io.parse_stage_lines(lines, "scored").collect() if r.llr is not None) == [
        -2.5, 0.001, 0.5,
    ]


def test_a_run_without_corpora_is_empty(spark):
    report = staged.read_run_report(spark, new_work_dir(spark, "test-empty"), [])
    assert report.count() == 0 and report.columns == ["corpus", "decade", "rank", "w1", "w2", "llr"]


def test_frequencies_of_very_large_counts(spark):
    counts = spark.createDataFrame([("eng", 1990, "tea", 10**13)], "corpus string, decade int, word string, c long")
    totals = spark.createDataFrame([("eng", 1990, 4 * 10**13)], "corpus string, decade int, n long")
    assert word_relative_frequency(counts, totals).first().per_million == 250_000.0
