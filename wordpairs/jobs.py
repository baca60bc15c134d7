"""Ready-made jobs over a folder of landed tables: each takes (spark, tables_dir).

``tables_dir`` holds ``gram1_lines.parquet`` (word count records), ``gram2_lines.parquet``
(pair count records) and ``stop_lines.parquet`` (stop-word list lines). Every job reads
them whole and returns a DataFrame. Many run Spark jobs when called, to store sums that
several joins read or to write their tables, which go to a new folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.operators import audit, company, dating, history, ranking, running_text, scoring, spellings, words
from wordpairs.operators.counts import (
    decade_pair_counts as _pair_counts,
    assign_decades as _assign_decades,
    decade_sums,
    totals_from_sums,
    word_counts_from_sums,
    decade_totals as _decade_totals,
    decade_word_counts as _decade_word_counts,
    yearly_totals as _yearly_totals,
)
from wordpairs.operators.joins import (
    attach_c1 as _attach_c1,
    attach_c2 as _attach_c2,
    hot_keys,
    unmatched_pairs as _unmatched_pairs,
)
from wordpairs.operators.parse import (
    parse_bigram_lines as _parse_bigram_lines,
    parse_lines_fail_policy as _parse_lines_fail_policy,
    parse_unigram_lines as _parse_unigram_lines,
    quarantine_bad_lines as _quarantine_bad_lines,
)
from wordpairs.operators.stopwords import (
    drop_stop_bigrams as _drop_stop_bigrams,
    drop_stop_unigrams as _drop_stop_unigrams,
    load_stopwords as _load_stopwords,
    stop_side,
)
from wordpairs.plans import errata, ingest, staged
from wordpairs.plans.collocations import CountTables, count_tables, scored_from_counts
from wordpairs.session import new_work_dir, pin
from wordpairs.sources import stage_io
from wordpairs.sources.tables import (
    PAIR_LINES,
    STOP_LINES,
    WORD_LINES,
    pair_lines,
    scan_ngram_lines as _scan_ngram_lines,
    stop_lines,
    table_path,
    word_lines,
)

PARTNER_WORD = "The"
# When the report that late files may change was published, in UTC.
PUBLISHED_AT = datetime.datetime(2026, 2, 25)


class Corpus:
    """The parsed inputs of one folder of tables, built lazily and shared within a job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._counts: CountTables | None = None
        self._scored: DataFrame | None = None

    @property
    def word_lines(self) -> DataFrame:
        return word_lines(self.spark, self.tables_dir)

    @property
    def pair_lines(self) -> DataFrame:
        return pair_lines(self.spark, self.tables_dir)

    @property
    def unigrams(self) -> DataFrame:
        return _parse_unigram_lines(self.word_lines)

    @property
    def bigrams(self) -> DataFrame:
        return _parse_bigram_lines(self.pair_lines)

    @property
    def stopwords(self) -> DataFrame:
        return _load_stopwords(stop_lines(self.spark, self.tables_dir))

    @property
    def pair_counts(self) -> DataFrame:
        """The pair sums alone, without reading the word lines."""
        return _pair_counts(_drop_stop_bigrams(self.bigrams, stop_side(self.stopwords)))

    @property
    def counts(self) -> CountTables:
        if self._counts is None:
            self._counts = count_tables(self.unigrams, self.bigrams, self.stopwords)
        return self._counts

    def scored(self, pinned: bool = False) -> DataFrame:
        """score_pairs_llr; ``pinned`` stores it once for jobs that read it several times."""
        if self._scored is None:
            scored = scored_from_counts(self.counts)
            self._scored = pin(scored) if pinned else scored
        return self._scored

    def inputs(self) -> staged.Inputs:
        return staged.Inputs(
            table_path(self.tables_dir, WORD_LINES),
            table_path(self.tables_dir, PAIR_LINES),
            table_path(self.tables_dir, STOP_LINES),
        )


# ------------------------------------------------------------------ scans and parsing


def scan_ngram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return _scan_ngram_lines(c.word_lines, c.pair_lines)


def parse_unigram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).unigrams


def parse_bigram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).bigrams


def parse_lines_fail_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse strictly: the first malformed number that is read fails the job.

    Only lines that are read are checked, so looking at a few rows may not fail.
    """
    c = Corpus(spark, tables_dir)
    return _parse_lines_fail_policy(c.word_lines, c.pair_lines)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected line to a quarantine table; returns the table."""
    c = Corpus(spark, tables_dir)
    folder = new_work_dir(spark, "quarantine")
    rejected = _quarantine_bad_lines(c.word_lines, c.pair_lines)
    rejected.write.parquet(folder)
    return spark.read.schema(rejected.schema).parquet(folder)


def ingest_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return audit.ingest_quality_by_file(c.word_lines, c.pair_lines)


def repeated_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return audit.repeated_record_audit(c.word_lines, c.pair_lines)


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).stopwords


def assign_decades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assign_decades(Corpus(spark, tables_dir).unigrams)


def drop_stop_unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    kept = _drop_stop_unigrams(c.unigrams, stop_side(c.stopwords))
    return kept.select("corpus", "word", "year", "match_count")


def drop_stop_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    kept = _drop_stop_bigrams(c.bigrams, stop_side(c.stopwords))
    return kept.select("corpus", "w1", "w2", "year", "match_count")


# ------------------------------------------------------------------ counts and joins


def decade_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decade_totals(Corpus(spark, tables_dir).unigrams)


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _yearly_totals(Corpus(spark, tables_dir).unigrams)


def decade_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return _decade_word_counts(_drop_stop_unigrams(c.unigrams, stop_side(c.stopwords)))


def decade_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).pair_counts


def attach_c1(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = Corpus(spark, tables_dir).counts
    return _attach_c1(counts.pair_counts, counts.word_counts)


def attach_c2(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = Corpus(spark, tables_dir).counts
    pairs = counts.pair_counts
    with_c1 = _attach_c1(pairs, counts.word_counts)
    return _attach_c2(with_c1, counts.word_counts, hot=hot_keys(pairs, ["corpus", "decade", "w2"]))


def attach_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = Corpus(spark, tables_dir).scored()
    return scored.drop("llr")


def unmatched_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = Corpus(spark, tables_dir).counts
    return _unmatched_pairs(counts.pair_counts, counts.word_counts)


# ------------------------------------------------------------------ scores and ranks


def score_pairs_llr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Corpus(spark, tables_dir).scored()


def contingency_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.contingency_tables(Corpus(spark, tables_dir).scored())


def invalid_score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.invalid_score_pairs(Corpus(spark, tables_dir).scored())


def rank_pairs_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored pair with its rank; the scores are stored, as finding the ranges reads them too."""
    return ranking.rank_pairs_by_decade(Corpus(spark, tables_dir).scored(pinned=True))


def collocations_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: the 100 strongest pairs of each corpus and decade."""
    return ranking.top_pairs(Corpus(spark, tables_dir).scored(), 100)


def top_pairs_per_decade(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return ranking.top_pairs(Corpus(spark, tables_dir).scored(), k)


def attracting_pairs_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.attracting_pairs_top(Corpus(spark, tables_dir).scored(), 100)


def frequent_pairs_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.frequent_pairs(Corpus(spark, tables_dir).scored(), 100)


def ties_at_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.ties_at_cut(Corpus(spark, tables_dir).scored(pinned=True), 100)


def llr_quantiles_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.llr_quantiles(Corpus(spark, tables_dir).scored())


def render_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = ranking.top_pairs(Corpus(spark, tables_dir).scored(), 100)
    return stage_io.report_lines(report).select("corpus", "decade", "rank", "text")


# ------------------------------------------------------------------ across decades


def collocation_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.collocation_trends(Corpus(spark, tables_dir).scored(pinned=True))


def new_collocations_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = pin(ranking.top_pairs(Corpus(spark, tables_dir).scored(), 100))
    return history.new_collocations(report)


def persistent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.persistent_collocations(ranking.top_pairs(Corpus(spark, tables_dir).scored(), 100))


def most_frequent_pair(scored: DataFrame) -> tuple[str, str]:
    """The ordered pair with the largest summed c12 over all corpora and decades."""
    row = (
        scored.groupBy("w1", "w2")
        .agg(F.sum("c12").alias("_c"))
        .orderBy(F.col("_c").desc(), "w1", "w2")
        .limit(1)
        .collect()
    )
    return (row[0].w1, row[0].w2) if row else ("", "")


def pair_history(spark: SparkSession, tables_dir: str, w1: str | None = None, w2: str | None = None) -> DataFrame:
    """One pair through the decades; by default the most frequent scored pair."""
    scored = Corpus(spark, tables_dir).scored(pinned=True)
    if w1 is None or w2 is None:
        w1, w2 = most_frequent_pair(scored)
    return history.pair_history(scored, w1, w2)


def word_partners_top(spark: SparkSession, tables_dir: str, word: str = PARTNER_WORD, k: int = 20) -> DataFrame:
    return history.word_partners_top(Corpus(spark, tables_dir).scored(pinned=True), word, k)


def pair_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return history.pair_lifespans(_drop_stop_bigrams(c.bigrams, stop_side(c.stopwords)), _yearly_totals(c.unigrams))


def word_company_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, how alike its neighbours are to those of the decade before."""
    return company.company_change(Corpus(spark, tables_dir).scored())


def late_file_errata(
    spark: SparkSession, tables_dir: str, published_at: datetime.datetime = PUBLISHED_AT
) -> DataFrame:
    """Every place of the report as published that files landed since then have changed."""
    c = Corpus(spark, tables_dir)
    return errata.late_file_errata(c.word_lines, c.pair_lines, c.stopwords, published_at)


# ------------------------------------------------------------------ running texts


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def collocations_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 strongest pairs of each language in running texts, counted here."""
    counts = running_text.text_counts(_texts(spark, tables_dir), Corpus(spark, tables_dir).stopwords)
    report = ranking.top_pairs(scored_from_counts(counts), 100)
    lang = running_text.language_of(F.col("corpus")).alias("lang")
    return report.select(lang, "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr")


def collocation_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where one of these pairs stands, with five words on either side."""
    report = pin(collocations_from_documents(spark, tables_dir).select("lang", "rank", "w1", "w2"))
    return running_text.places(_texts(spark, tables_dir), report)


def phrases_from_documents(spark: SparkSession, tables_dir: str, max_words: int = 5) -> DataFrame:
    """The 100 strongest set phrases of each language in running texts."""
    return running_text.set_phrases(_texts(spark, tables_dir), Corpus(spark, tables_dir).stopwords, max_words)


def date_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decade in which each running text was most likely written."""
    counted = _decade_word_counts(Corpus(spark, tables_dir).unigrams)
    return dating.date_texts(_texts(spark, tables_dir), pin(counted))


# ------------------------------------------------------------------ words and checks


def split_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words counted under several spellings, and stop words that escape the lists that way."""
    c = Corpus(spark, tables_dir)
    return spellings.split_spellings(c.unigrams, stop_side(c.stopwords))


def _word_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(word counts, totals) from one stored pass over the word rows."""
    c = Corpus(spark, tables_dir)
    sums = pin(decade_sums(c.unigrams, stop_side(c.stopwords)))
    return word_counts_from_sums(sums), totals_from_sums(sums)


def top_words_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    word_counts, totals = _word_tables(spark, tables_dir)
    return words.top_words(word_counts, totals, 100)


def decade_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 words of each decade that stand out against the corpus as a whole."""
    word_counts, totals = _word_tables(spark, tables_dir)
    return words.decade_keywords(word_counts, totals, 100)


def word_relative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    word_counts, totals = _word_tables(spark, tables_dir)
    return words.word_relative_frequency(word_counts, totals)


def decade_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return audit.decade_coverage(c.unigrams, c.bigrams, c.scored())


def decade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    scored = c.scored(pinned=True)
    counts = c.counts
    report = ranking.top_pairs(scored, 100)
    return audit.decade_summary(counts.totals, counts.word_counts, counts.pair_counts, scored, report)


def stop_filter_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Corpus(spark, tables_dir)
    return audit.stop_filter_reduction(c.unigrams, c.bigrams, stop_side(c.stopwords))


def join_key_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.join_key_skew_profile(Corpus(spark, tables_dir).pair_counts)


# ------------------------------------------------------------------ files and stages


def ingest_ngrams_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse once into typed Parquet tables; returns the typed rows read back."""
    c = Corpus(spark, tables_dir)
    tables = ingest.ingest_to_parquet(c.word_lines, c.pair_lines, new_work_dir(spark, "typed"))
    return ingest.typed_rows(spark, tables)


def collocations_from_typed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report computed from the typed Parquet tables that a one-time ingest writes."""
    c = Corpus(spark, tables_dir)
    tables = ingest.ingest_to_parquet(c.word_lines, c.pair_lines, new_work_dir(spark, "typed"))
    unigrams, bigrams = ingest.read_typed(spark, tables)
    return ranking.top_pairs(scored_from_counts(count_tables(unigrams, bigrams, c.stopwords)), 100)


def write_stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write totals, pairs-with-c1 and scored stage text per corpus; return scored read back."""
    c = Corpus(spark, tables_dir)
    counts = c.counts
    scored = c.scored(pinned=True)
    pairs_c1 = _attach_c1(counts.pair_counts, counts.word_counts)
    folder = new_work_dir(spark, "stages")
    corpora = staged.corpora_of(spark, table_path(tables_dir, WORD_LINES))
    parts = []
    for corpus in corpora:
        mine = F.col("corpus") == F.lit(corpus)
        stage_io.write_stage(counts.totals.where(mine), f"{folder}/totals/{corpus}", "totals")
        stage_io.write_stage(pairs_c1.where(mine), f"{folder}/pairs_c1/{corpus}", "pairs_c1")
        stage_io.write_stage(scored.where(mine), f"{folder}/scored/{corpus}", "scored")
        back = stage_io.read_stage(spark, f"{folder}/scored/{corpus}", "scored")
        parts.append(back.select(F.lit(corpus).alias("corpus"), "*"))
    return staged.union_all(spark, parts, _stage_schema("scored"))


def _stage_schema(stage: str) -> str:
    return ", ".join(["corpus string", *(f"{name} {kind}" for name, kind in stage_io.STAGE_LAYOUTS[stage])])


def _corpora(spark: SparkSession, tables_dir: str) -> list[str]:
    return staged.corpora_of(spark, table_path(tables_dir, WORD_LINES))


def staged_collocation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-stage run into a new run folder; returns the report read back from files."""
    c = Corpus(spark, tables_dir)
    _, report = staged.run_stages(spark, c.inputs(), new_work_dir(spark, "runs"), _corpora(spark, tables_dir))
    return report


def _run_one_stage(spark: SparkSession, tables_dir: str, upto: str) -> tuple[str, list[str]]:
    c = Corpus(spark, tables_dir)
    inputs = c.inputs()
    run_dir = staged.new_run_dir(spark, new_work_dir(spark, "runs"))
    corpora = _corpora(spark, tables_dir)
    for corpus in corpora:
        path = {s: staged.stage_path(run_dir, corpus, s) for s in staged.STAGES}
        if upto != "pairs_c1":  # which needs no totals
            staged.stage_decade_totals(spark, inputs, corpus, path["totals"])
        if upto == "totals":
            continue
        staged.stage_join_c1(spark, inputs, corpus, path["pairs_c1"])
        if upto == "pairs_c1":
            continue
        staged.stage_score(spark, inputs, corpus, path["totals"], path["pairs_c1"], path["scored"])
        if upto == "scored":
            continue
        staged.stage_report(spark, path["scored"], path["report"])
    return run_dir, corpora


def _read_back(spark: SparkSession, run_dir: str, corpora: list[str], stage: str) -> DataFrame:
    parts = [
        stage_io.read_stage(spark, staged.stage_path(run_dir, c, stage), stage).select(
            F.lit(c).alias("corpus"), "*"
        )
        for c in corpora
    ]
    return staged.union_all(spark, parts, _stage_schema(stage))


def stage_decade_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir, corpora = _run_one_stage(spark, tables_dir, "totals")
    return _read_back(spark, run_dir, corpora, "totals")


def stage_join_c1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir, corpora = _run_one_stage(spark, tables_dir, "pairs_c1")
    return _read_back(spark, run_dir, corpora, "pairs_c1")


def stage_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir, corpora = _run_one_stage(spark, tables_dir, "scored")
    return _read_back(spark, run_dir, corpora, "scored")


def stage_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir, corpora = _run_one_stage(spark, tables_dir, "report")
    return staged.read_run_report(spark, run_dir, corpora)


def write_report_files(spark: SparkSession, tables_dir: str, corpus: str | None = None) -> DataFrame:
    """Write the report of each corpus as text files; return the lines read back."""
    scored = Corpus(spark, tables_dir).scored()
    report = pin(ranking.top_pairs(scored, 100))
    folder = new_work_dir(spark, "reports")
    corpora = [corpus] if corpus else _corpora(spark, tables_dir)
    parts = []
    for name in corpora:
        stage_io.write_report(report.where(F.col("corpus") == F.lit(name)), f"{folder}/{name}")
        back = stage_io.read_report_files(spark, f"{folder}/{name}")
        parts.append(
            back.select(F.lit(name).alias("corpus"), "decade", "w1", "w2", "llr", "file_name", "line_no")
        )
    schema = "corpus string, decade int, w1 string, w2 string, llr double, file_name string, line_no int"
    return staged.union_all(spark, parts, schema)
