"""Stage text round trips, report files, staged runs, resumed runs and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wordpairs import jobs
from wordpairs.plans import staged
from wordpairs.plans.collocations import collocations_from_lines
from wordpairs.session import new_work_dir
from wordpairs.sources import stage_io
from wordpairs.sources.tables import pair_lines, stop_lines, word_lines


def test_scored_stage_round_trip(spark):
    # Scored rows made up for the test: a quote, Hebrew letters, a no-break space, a long
    # token, a NULL score and scores that need all their digits.
    rows = [
        (1990, '"', "x", -1.23456789e7),
        (1990, "בית", "ספר", -135.55752812345678),
        (2000, " a", "b" * 4000, None),
        (2000, "a", "b", 2e23),
        (-10, "", "z", -0.0),
    ]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, llr double")
    folder = new_work_dir(spark, "test-stage")
    stage_io.write_stage(df.repartition(3), folder, "scored")
    back = stage_io.read_stage(spark, folder, "scored").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_totals_in_several_files_and_bad_lines(spark):
    folder = new_work_dir(spark, "test-totals")
    lines = ["1990\t5930", "2000\t3080", "1980\t7", "x", "1990\t5\t7", "2000\tn/a", "", "+1970\t-3"]
    spark.createDataFrame([(l,) for l in lines], "value string").repartition(4).write.text(folder)
    got = sorted(tuple(r) for r in stage_io.read_stage(spark, folder, "totals").collect())
    assert got == [(1970, -3), (1980, 7), (1990, 5930), (2000, 3080)]


def test_missing_path_fails(spark):
    with pytest.raises(FileNotFoundError):
        stage_io.read_stage(spark, new_work_dir(spark, "missing"), "totals")


def test_report_files_hold_whole_decades_in_rank_order(spark):
    tables = data_dir("sf0.01")
    lines = jobs.write_report_files(spark, tables, corpus="eng").collect()
    report = {(r.decade, r.w1, r.w2): r for r in jobs.collocations_top100(spark, tables).where("corpus = 'eng'").collect()}
    assert len(lines) == len(report)
    files_of_decade = {}
    for line in lines:
        files_of_decade.setdefault(line.decade, set()).add(line.file_name)
        assert line.llr == report[(line.decade, line.w1, line.w2)].llr
    assert all(len(f) == 1 for f in files_of_decade.values())
    by_file = {}
    for line in sorted(lines, key=lambda r: (r.file_name, r.line_no)):
        by_file.setdefault((line.file_name, line.decade), []).append(report[(line.decade, line.w1, line.w2)].rank)
    assert all(ranks == list(range(1, len(ranks) + 1)) for ranks in by_file.values())


@pytest.mark.parametrize("finished", [0, 1, 2, 3])
def test_resume_reuses_finished_stages(spark, finished):
    tables = data_dir("sf0.001")
    inputs = jobs.Corpus(spark, tables).inputs()
    corpora = staged.corpora_of(spark, inputs.word_lines)
    run_dir = staged.new_run_dir(spark, new_work_dir(spark, "test-runs"))
    for corpus in corpora:
        paths = {s: staged.stage_path(run_dir, corpus, s) for s in staged.STAGES}
        if finished >= 1:
            staged.stage_decade_totals(spark, inputs, corpus, paths["totals"])
        if finished >= 2:
            staged.stage_join_c1(spark, inputs, corpus, paths["pairs_c1"])
        if finished >= 3:
            staged.stage_score(spark, inputs, corpus, paths["totals"], paths["pairs_c1"], paths["scored"])
        # A stopped write: lines of the next stage in an attempt that was never committed.
        spark.createDataFrame([("1990\tleft\tover\t-1.0",)], "value string").write.text(
            f"{paths[staged.STAGES[finished]]}/attempt-stopped"
        )
    before = {c: staged.finished_stages(spark, run_dir, c) for c in corpora}
    markers = {
        (c, s): stage_io.committed_attempt(spark, staged.stage_path(run_dir, c, s)) for c in corpora for s in before[c]
    }
    report = staged.resume_run(spark, inputs, run_dir, corpora)
    for (c, s), attempt in markers.items():
        assert stage_io.committed_attempt(spark, staged.stage_path(run_dir, c, s)) == attempt
    expected = jobs.collocations_top100(spark, tables).select("corpus", "decade", "rank", "w1", "w2", "llr")
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    for corpus in corpora:
        pairs = stage_io.read_stage(spark, staged.stage_path(run_dir, corpus, "pairs_c1"), "pairs_c1")
        assert pairs.where(F.col("w1") == "left").count() == 0


def test_staged_run_needs_its_inputs(spark):
    tables = data_dir("sf0.001")
    inputs = staged.Inputs(f"{tables}/no_such_table.parquet", f"{tables}/gram2_lines.parquet", f"{tables}/stop_lines.parquet")
    with pytest.raises(FileNotFoundError):
        staged.run_stages(spark, inputs, new_work_dir(spark, "test-runs"), ["eng"])


def test_flagship_plan_shape(spark):
    tables = data_dir("sf0.001")
    report = collocations_from_lines(word_lines(spark, tables), pair_lines(spark, tables), stop_lines(spark, tables))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "partial_sum" in plan or "PartialMerge" in plan or "HashAggregate" in plan
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    tables = data_dir("sf0.001")
    plan = jobs.decade_totals(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<corpus:string,line:string>" in plan


def test_sequence_files_read_back_whole(spark):
    from wordpairs.operators.parse import parse_unigram_lines
    from wordpairs.sources.text_files import read_sequence_lines, read_text_lines

    # Count lines made up for the test, with keys past 2**31 so they are stored as longs.
    lines = ["the\t1990\t5000", "tea\t1995\t80", "strong\t1991\t40", "בית\t1995\t70", "bad line"]
    folder = new_work_dir(spark, "test-seq")
    spark.sparkContext.parallelize([(2**31 + i, l) for i, l in enumerate(lines)], 2).saveAsSequenceFile(folder)
    records = read_sequence_lines(spark, [folder], "eng")
    assert sorted(r.line for r in records.collect()) == sorted(lines)
    assert {r.rec_key for r in records.collect()} == {2**31 + i for i in range(len(lines))}
    assert parse_unigram_lines(records).count() == 4
    text_folder = new_work_dir(spark, "test-text")
    spark.createDataFrame([(l,) for l in lines], "value string").write.text(text_folder)
    assert sorted(r.line for r in read_text_lines(spark, [text_folder], "eng").collect()) == sorted(lines)


def _write_file(spark, path: str, data: bytes) -> str:
    fs, hpath = stage_io._fs_path(spark, path)
    out = fs.create(hpath, False)
    out.write(bytearray(data))
    out.close()
    return path


def test_count_files_of_both_kinds_in_one_folder(spark):
    from wordpairs.sources.text_files import read_count_files

    # Lines made up for the test: only a line feed ends a line, and a byte order mark, a
    # carriage return and a word that looks like a SequenceFile's first bytes all stay.
    folder = new_work_dir(spark, "test-mixed")
    spark.sparkContext.parallelize([(1, "tea\t1995\t80"), (2, "two\nlines\t1990\t1")], 1).saveAsSequenceFile(
        f"{folder}/counts"
    )
    _write_file(spark, f"{folder}/marked.txt", "\ufeffthe\t1990\t5\r\nof\t1990\t6\n".encode())
    _write_file(spark, f"{folder}/again.txt", "\ufeffthe\t1991\t7".encode())
    _write_file(spark, f"{folder}/plain.txt", "SEQ\t1990\t3\n\na\rb\t1990\t4\n".encode())
    _write_file(spark, f"{folder}/empty.txt", b"")
    got = read_count_files(spark, folder, "eng").collect()
    assert sorted(r.line for r in got) == sorted(
        ["tea\t1995\t80", "two\nlines\t1990\t1", "\ufeffthe\t1990\t5\r", "of\t1990\t6", "\ufeffthe\t1991\t7",
         "SEQ\t1990\t3", "", "a\rb\t1990\t4"]
    )
    assert {r.corpus for r in got} == {"eng"}
    with pytest.raises(FileNotFoundError):
        read_count_files(spark, f"{folder}/absent", "eng")


def test_stop_files_end_lines_at_all_three_endings(spark):
    from wordpairs.operators.stopwords import load_stopwords
    from wordpairs.sources.text_files import read_stop_files

    folder = new_work_dir(spark, "test-stop")
    files = [
        _write_file(spark, f"{folder}/a.txt", "\ufeffאל\r\n the \r\n\r\n\u00a0no\tx\rof".encode()),
        _write_file(spark, f"{folder}/b.txt", b"the\nand\n"),
        _write_file(spark, f"{folder}/c.txt", b""),
    ]
    words = [r.word for r in load_stopwords(read_stop_files(spark, files)).collect()]
    assert sorted(words) == sorted(["\ufeffאל", "the", "", "\u00a0no\tx", "of", "and"])
    assert sorted(r.line for r in read_stop_files(spark, files[1:]).collect()) == ["and", "the"]
    with pytest.raises(FileNotFoundError):
        read_stop_files(spark, [*files, f"{folder}/absent.txt"])


def test_staged_run_from_raw_files_equals_run_from_tables(spark):
    tables, root = data_dir("sf0.001"), new_work_dir(spark, "test-raw")
    stops = [r.line for r in stop_lines(spark, tables).collect()]
    stop_file = _write_file(spark, f"{root}/stop.txt", "\n".join(stops).encode())
    inputs = staged.Inputs(f"{root}/words", f"{root}/pairs", (stop_file,), raw_files=True)
    for folder, lines in ((inputs.word_lines, word_lines), (inputs.pair_lines, pair_lines)):
        english = lines(spark, tables).where("corpus = 'eng'")
        in_text = F.col("file_name").endswith(".txt")
        english.where(~in_text).rdd.map(lambda r: (2**31, r.line)).saveAsSequenceFile(f"{folder}/eng/sequence")
        english.where(in_text).select("line").write.text(f"{folder}/eng/text")
    _, report = staged.run_stages(spark, inputs, f"{root}/runs", ["eng"])
    expected = jobs.collocations_top100(spark, tables).where("corpus = 'eng'")
    columns = ["corpus", "decade", "rank", "w1", "w2", "llr"]
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(map(tuple, expected.select(columns).collect()), key=repr)
    with pytest.raises(FileNotFoundError):
        staged.run_stages(spark, staged.Inputs(inputs.word_lines, f"{root}/absent", (stop_file,), True), root, ["eng"])
