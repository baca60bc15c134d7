"""The collocation query as four stages with stored tables, runnable one at a time.

    stage 1  word lines                        -> totals    (decade, n)
    stage 2  word lines, pair lines, stops     -> pairs_c1  (decade, w1, w2, c12, c1)
    stage 3  totals, pairs_c1, word lines, stops -> scored  (decade, w1, w2, llr)
    stage 4  scored                            -> report    (decade TAB w1 SPACE w2 TAB llr)

A run lives in its own new, time-stamped folder with one sub-folder per corpus and stage.
Each stage table is committed by a marker (see ``sources.stage_io``), so a stopped run
can be resumed: committed stages are reused, an uncommitted attempt is ignored and the
stage is written again into a fresh attempt.
"""

from __future__ import annotations

import functools
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.operators.counts import decade_pair_counts, decade_totals, decade_word_counts
from wordpairs.operators.joins import attach_c1, attach_c2, attach_total
from wordpairs.operators.parse import parse_bigram_lines, parse_unigram_lines
from wordpairs.operators.ranking import rank_pairs_by_decade, score_order, top_k, GROUP
from wordpairs.operators.scoring import score_pairs_llr
from wordpairs.operators.stopwords import drop_stop_bigrams, drop_stop_unigrams, load_stopwords, stop_side
from wordpairs.sources.stage_io import (
    committed_attempt,
    make_dirs,
    path_exists,
    read_report_files,
    read_stage,
    write_report,
    write_stage,
)
from wordpairs.session import pin
from wordpairs.sources.tables import read_gram_lines, read_stop_lines
from wordpairs.sources.text_files import read_count_files, read_stop_files

STAGES = ("totals", "pairs_c1", "scored", "report")


@dataclass(frozen=True)
class Inputs:
    """Paths of the landed tables a run reads, or of the raw files as they are shipped.

    With ``raw_files``, the two count paths hold one folder for each corpus, named like it,
    of SequenceFiles and text files, and ``stop_lines`` names the plain stop-list files.
    """

    word_lines: str
    pair_lines: str
    stop_lines: str | tuple[str, ...]
    raw_files: bool = False

    @property
    def stop_paths(self) -> tuple[str, ...]:
        return (self.stop_lines,) if isinstance(self.stop_lines, str) else tuple(self.stop_lines)


def _require(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input path not found: {path}")


def _corpus_lines(spark: SparkSession, inputs: Inputs, path: str, corpus: str) -> DataFrame:
    if inputs.raw_files:
        return read_count_files(spark, f"{path.rstrip('/')}/{corpus}", corpus)
    return read_gram_lines(spark, path).where(F.col("corpus") == F.lit(corpus))


def _stopwords(spark: SparkSession, inputs: Inputs) -> DataFrame:
    if inputs.raw_files:
        return stop_side(load_stopwords(read_stop_files(spark, inputs.stop_paths)))
    return stop_side(load_stopwords(read_stop_lines(spark, *inputs.stop_paths)))


def _word_counts(spark: SparkSession, inputs: Inputs, corpus: str, stop: DataFrame) -> DataFrame:
    unigrams = parse_unigram_lines(_corpus_lines(spark, inputs, inputs.word_lines, corpus))
    return decade_word_counts(drop_stop_unigrams(unigrams, stop))


def stage_path(run_dir: str, corpus: str, stage: str) -> str:
    return f"{run_dir.rstrip('/')}/{corpus}/{stage}"


def stage_decade_totals(spark: SparkSession, inputs: Inputs, corpus: str, out: str) -> str:
    """Stage 1: N per decade of one corpus, stop words included, as ``decade TAB n``."""
    _require(spark, inputs.word_lines)
    unigrams = parse_unigram_lines(_corpus_lines(spark, inputs, inputs.word_lines, corpus))
    totals = decade_totals(unigrams)
    return write_stage(totals, out, "totals")


def stage_join_c1(spark: SparkSession, inputs: Inputs, corpus: str, out: str) -> str:
    """Stage 2: non-stop pair counts with the first word's count, as text."""
    _require(spark, inputs.word_lines, inputs.pair_lines, *inputs.stop_paths)
    stop = _stopwords(spark, inputs)
    bigrams = parse_bigram_lines(_corpus_lines(spark, inputs, inputs.pair_lines, corpus))
    pairs = pin(decade_pair_counts(drop_stop_bigrams(bigrams, stop)))
    words = _word_counts(spark, inputs, corpus, stop)
    return write_stage(attach_c1(pairs, words), out, "pairs_c1")


def stage_score(
    spark: SparkSession,
    inputs: Inputs,
    corpus: str,
    totals_path: str,
    pairs_c1_path: str,
    out: str,
) -> str:
    """Stage 3: the second word's count and N joined to the stage 2 pairs, scored."""
    _require(spark, totals_path, pairs_c1_path, inputs.word_lines, *inputs.stop_paths)
    tag = F.lit(corpus).alias("corpus")
    totals = read_stage(spark, totals_path, "totals").select(tag, "*")
    pairs_c1 = read_stage(spark, pairs_c1_path, "pairs_c1").select(tag, "*")
    words = _word_counts(spark, inputs, corpus, _stopwords(spark, inputs))
    scored = score_pairs_llr(attach_total(attach_c2(pairs_c1, words), totals))
    return write_stage(scored, out, "scored")


def stage_report(spark: SparkSession, scored_path: str, out: str, k: int = 100) -> str:
    """Stage 4: the first k pairs of each decade of the scored stage table, as report files."""
    _require(spark, scored_path)
    scored = read_stage(spark, scored_path, "scored").withColumn("corpus", F.lit(""))
    keyed, order = score_order(scored)
    report = top_k(keyed, GROUP, order, k)
    return write_report(report, out)


def union_all(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    """All rows of ``parts``; without any part, no rows of ``schema``."""
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def new_run_dir(spark: SparkSession, runs_root: str) -> str:
    """A new, time-stamped run folder under ``runs_root`` that did not exist before."""
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    run_dir = f"{runs_root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"
    if path_exists(spark, run_dir):
        raise FileExistsError(run_dir)
    make_dirs(spark, run_dir)
    return run_dir


def finished_stages(spark: SparkSession, run_dir: str, corpus: str) -> list[str]:
    """The stages of one corpus whose tables are committed, in stage order."""
    return [s for s in STAGES if committed_attempt(spark, stage_path(run_dir, corpus, s))]


def complete_run(spark: SparkSession, inputs: Inputs, run_dir: str, corpus: str, k: int = 100) -> None:
    """Run every stage of one corpus that is not committed yet, in order."""
    done = set(finished_stages(spark, run_dir, corpus))
    path = {s: stage_path(run_dir, corpus, s) for s in STAGES}
    if "totals" not in done:
        stage_decade_totals(spark, inputs, corpus, path["totals"])
    if "pairs_c1" not in done:
        stage_join_c1(spark, inputs, corpus, path["pairs_c1"])
    if "scored" not in done:
        stage_score(spark, inputs, corpus, path["totals"], path["pairs_c1"], path["scored"])
    if "report" not in done:
        stage_report(spark, path["scored"], path["report"], k)


def _complete_all(spark: SparkSession, inputs: Inputs, run_dir: str, corpora: list[str], k: int) -> None:
    """Complete the runs of all corpora; they share nothing, so their jobs run side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(corpora))) as pool:
        for done in [pool.submit(complete_run, spark, inputs, run_dir, c, k) for c in corpora]:
            done.result()


def read_run_report(spark: SparkSession, run_dir: str, corpora: list[str]) -> DataFrame:
    """The report rows of a run read back from its files: (corpus, decade, rank, w1, w2, llr)."""
    parts = [
        read_report_files(spark, stage_path(run_dir, c, "report")).select(
            F.lit(c).alias("corpus"), "decade", "rank", "w1", "w2", "llr"
        )
        for c in corpora
    ]
    return union_all(spark, parts, "corpus string, decade int, rank int, w1 string, w2 string, llr double")


def run_stages(
    spark: SparkSession, inputs: Inputs, runs_root: str, corpora: list[str], k: int = 100
) -> tuple[str, DataFrame]:
    """A full staged run in a new folder; returns the folder and the report read back."""
    _require(spark, inputs.word_lines, inputs.pair_lines, *inputs.stop_paths)
    run_dir = new_run_dir(spark, runs_root)
    _complete_all(spark, inputs, run_dir, corpora, k)
    return run_dir, read_run_report(spark, run_dir, corpora)


def resume_run(spark: SparkSession, inputs: Inputs, run_dir: str, corpora: list[str], k: int = 100) -> DataFrame:
    """Finish a stopped run in its own folder, reusing committed stages."""
    if not path_exists(spark, run_dir):
        raise FileNotFoundError(run_dir)
    _complete_all(spark, inputs, run_dir, corpora, k)
    return read_run_report(spark, run_dir, corpora)


def corpora_of(spark: SparkSession, word_lines_path: str) -> list[str]:
    """The corpora present in a word-lines table (a handful of names)."""
    rows = read_gram_lines(spark, word_lines_path).select("corpus").distinct().orderBy("corpus").collect()
    return [r.corpus for r in rows]
