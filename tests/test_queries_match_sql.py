"""Every job with a DuckDB statement returns the same rows, on two kinds of tables.

``sf0.01`` is the regular data; ``odd`` holds nulls, repeated rows and repeated keys.
Scores are compared after rounding to 6 decimals, as the engines' logarithms can differ
in the last bits.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_rows
from wordpairs import jobs
from wordpairs import reference_sql as sql

CASES = [
    (jobs.collocations_top100, sql.COLLOCATIONS_TOP100_SQL),
    (jobs.top_pairs_per_decade, sql.top_pairs_sql(100)),
    (jobs.rank_pairs_by_decade, sql.RANK_PAIRS_BY_DECADE_SQL),
    (jobs.score_pairs_llr, sql.SCORE_PAIRS_LLR_SQL),
    (jobs.contingency_tables, sql.CONTINGENCY_TABLES_SQL),
    (jobs.invalid_score_pairs, sql.INVALID_SCORE_PAIRS_SQL),
    (jobs.attracting_pairs_top100, sql.ATTRACTING_PAIRS_TOP100_SQL),
    (jobs.frequent_pairs_per_decade, sql.FREQUENT_PAIRS_PER_DECADE_SQL),
    (jobs.ties_at_cut, sql.TIES_AT_CUT_SQL),
    (jobs.decade_totals, sql.DECADE_TOTALS_SQL),
    (jobs.yearly_totals, sql.YEARLY_TOTALS_SQL),
    (jobs.decade_word_counts, sql.DECADE_WORD_COUNTS_SQL),
    (jobs.decade_pair_counts, sql.DECADE_PAIR_COUNTS_SQL),
    (jobs.attach_c1, sql.ATTACH_C1_SQL),
    (jobs.attach_c2, sql.ATTACH_C2_SQL),
    (jobs.attach_total, sql.ATTACH_TOTAL_SQL),
    (jobs.unmatched_pairs, sql.UNMATCHED_PAIRS_SQL),
    (jobs.scan_ngram_lines, sql.SCAN_NGRAM_LINES_SQL),
    (jobs.parse_unigram_lines, sql.PARSE_UNIGRAM_LINES_SQL),
    (jobs.parse_bigram_lines, sql.PARSE_BIGRAM_LINES_SQL),
    (jobs.quarantine_bad_lines, sql.QUARANTINE_BAD_LINES_SQL),
    (jobs.ingest_quality_by_file, sql.INGEST_QUALITY_BY_FILE_SQL),
    (jobs.repeated_record_audit, sql.REPEATED_RECORD_AUDIT_SQL),
    (jobs.load_stopwords, sql.LOAD_STOPWORDS_SQL),
    (jobs.assign_decades, sql.ASSIGN_DECADES_SQL),
    (jobs.drop_stop_unigrams, sql.DROP_STOP_UNIGRAMS_SQL),
    (jobs.drop_stop_bigrams, sql.DROP_STOP_BIGRAMS_SQL),
    (jobs.stop_filter_reduction, sql.STOP_FILTER_REDUCTION_SQL),
    (jobs.join_key_skew_profile, sql.JOIN_KEY_SKEW_PROFILE_SQL),
    (jobs.decade_coverage, sql.DECADE_COVERAGE_SQL),
    (jobs.decade_summary, sql.DECADE_SUMMARY_SQL),
    (jobs.top_words_per_decade, sql.TOP_WORDS_PER_DECADE_SQL),
    (jobs.word_relative_frequency, sql.WORD_RELATIVE_FREQUENCY_SQL),
    (jobs.collocation_trends, sql.COLLOCATION_TRENDS_SQL),
    (jobs.new_collocations_by_decade, sql.NEW_COLLOCATIONS_BY_DECADE_SQL),
    (jobs.persistent_collocations, sql.PERSISTENT_COLLOCATIONS_SQL),
    (jobs.word_company_change, sql.WORD_COMPANY_CHANGE_SQL),
    (jobs.decade_keywords, sql.DECADE_KEYWORDS_SQL),
    (jobs.pair_lifespans, sql.PAIR_LIFESPANS_SQL),
    (jobs.late_file_errata, sql.LATE_FILE_ERRATA_SQL),
    (jobs.collocations_from_documents, sql.COLLOCATIONS_FROM_DOCUMENTS_SQL),
    (jobs.collocation_concordance, sql.COLLOCATION_CONCORDANCE_SQL),
    (jobs.phrases_from_documents, sql.PHRASES_FROM_DOCUMENTS_SQL),
    (jobs.date_documents, sql.DATE_DOCUMENTS_SQL),
    (jobs.word_partners_top, sql.word_partners_top_sql(jobs.PARTNER_WORD)),
    (jobs.ingest_ngrams_to_parquet, sql.TYPED_NGRAMS_SQL),
    (jobs.collocations_from_typed_tables, sql.COLLOCATIONS_TOP100_SQL),
    (jobs.write_stage_tables, sql.SCORED_STAGE_SQL),
    (jobs.staged_collocation_run, sql.REPORT_KEY_AND_SCORE_SQL),
    (jobs.stage_decade_totals_job, sql.DECADE_TOTALS_SQL),
    (jobs.stage_join_c1_job, sql.ATTACH_C1_SQL),
    (jobs.stage_score_job, sql.SCORED_STAGE_SQL),
    (jobs.stage_report_job, sql.REPORT_KEY_AND_SCORE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, statement):
    tables = data_dir(scale)
    assert_same_rows([tuple(r) for r in job(spark, tables).collect()], duck_rows(tables, statement))


def test_pair_history_matches_sql(spark):
    tables = data_dir("sf0.01")
    scored = jobs.Corpus(spark, tables).scored()
    w1, w2 = jobs.most_frequent_pair(scored)
    got = jobs.pair_history(spark, tables, w1, w2).collect()
    assert got, "the most frequent pair is scored in at least one decade"
    assert_same_rows([tuple(r) for r in got], duck_rows(tables, sql.pair_history_sql(w1, w2)))


def test_render_report_lines_reads_back(spark):
    tables = data_dir("sf0.01")
    lines = {(r.corpus, r.decade, r.rank): r.text for r in jobs.render_report_lines(spark, tables).collect()}
    report = jobs.collocations_top100(spark, tables).collect()
    assert len(lines) == len(report)
    for row in report:
        decade, pair, score = lines[(row.corpus, row.decade, row.rank)].split("\t")
        assert decade == str(row.decade)
        assert pair == f"{row.w1} {row.w2}"
        assert (score == "NaN") if row.llr is None else float(score) == row.llr


def test_llr_quantiles_within_rank_bound(spark):
    import math
    from collections import defaultdict

    tables = data_dir("sf0.01")
    values = defaultdict(list)
    for row in duck_rows(tables, sql.SCORE_PAIRS_LLR_SQL):
        if row[-1] is not None:
            values[(row[0], row[1])].append(round(row[-1], 9))
    got = jobs.llr_quantiles_by_decade(spark, tables).collect()
    assert {(r.corpus, r.decade) for r in got} == set(values)
    for r in got:
        ordered = sorted(values[(r.corpus, r.decade)])
        m = len(ordered)
        assert r.m == m
        target = max(1, math.ceil(r.q * m))
        positions = [i + 1 for i, v in enumerate(ordered) if v == round(r.llr_q, 9)]
        assert positions, (r.corpus, r.decade, r.q)
        assert min(abs(p - target) for p in positions) <= 0.01 * m + 1e-9
