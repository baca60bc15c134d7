"""DuckDB statements of what the queries return, used by the tests as an independent check.

Each constant is one complete query over the tables ``gram1_lines``, ``gram2_lines`` and
``stop_lines`` registered as views. They share the common table expressions of
``BASE_CTES``, which restate the parsing, counting and scoring rules in plain SQL.
"""

from __future__ import annotations

# Parsing, stop words, decade counts, joins and the score, as common table expressions.
BASE_CTES = r"""
WITH
g1 AS (
    SELECT corpus, file_name, rec_key, landed_at, line,
           string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM gram1_lines
),
c1_lines AS (
    SELECT corpus, file_name, rec_key, landed_at, line, f[1] AS word,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count,
           len(f) AS nf
    FROM g1
),
q1 AS (
    SELECT *, CASE WHEN nf < 3 THEN 'too_few_fields'
                   WHEN year IS NULL THEN 'bad_year'
                   WHEN match_count IS NULL THEN 'bad_count' END AS reason
    FROM c1_lines
),
unigrams AS (
    SELECT corpus, file_name, rec_key, word, year, match_count,
           CAST(year - year % 10 AS INTEGER) AS decade
    FROM q1 WHERE reason IS NULL
),
g2 AS (
    SELECT corpus, file_name, rec_key, landed_at, line,
           string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM gram2_lines
),
c2_lines AS (
    SELECT corpus, file_name, rec_key, landed_at, line,
           string_split(rtrim(f[1], ' '), ' ') AS w,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count,
           len(f) AS nf
    FROM g2
),
q2 AS (
    SELECT *, CASE WHEN nf < 3 THEN 'too_few_fields'
                   WHEN len(w) <> 2 THEN 'not_two_words'
                   WHEN year IS NULL THEN 'bad_year'
                   WHEN match_count IS NULL THEN 'bad_count' END AS reason
    FROM c2_lines
),
bigrams AS (
    SELECT corpus, file_name, rec_key, w[1] AS w1, w[2] AS w2, year, match_count,
           CAST(year - year % 10 AS INTEGER) AS decade
    FROM q2 WHERE reason IS NULL
),
stopwords AS (
    SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM stop_lines
),
unigrams_kept AS (
    SELECT * FROM unigrams u WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.word = u.word)
),
bigrams_kept AS (
    SELECT * FROM bigrams b
    WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.word = b.w1)
      AND NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.word = b.w2)
),
totals AS (
    SELECT corpus, decade, CAST(sum(match_count) AS BIGINT) AS n
    FROM unigrams GROUP BY corpus, decade
),
word_counts AS (
    SELECT corpus, decade, word, CAST(sum(match_count) AS BIGINT) AS c
    FROM unigrams_kept GROUP BY corpus, decade, word
    HAVING sum(match_count) > 0
),
pair_counts AS (
    SELECT corpus, decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12
    FROM bigrams_kept GROUP BY corpus, decade, w1, w2
),
pairs_c1 AS (
    SELECT p.corpus, p.decade, p.w1, p.w2, p.c12, a.c AS c1
    FROM pair_counts p JOIN word_counts a
      ON a.corpus = p.corpus AND a.decade = p.decade AND a.word = p.w1
),
pairs_c2 AS (
    SELECT p.*, b.c AS c2
    FROM pairs_c1 p JOIN word_counts b
      ON b.corpus = p.corpus AND b.decade = p.decade AND b.word = p.w2
),
pairs_n AS (
    SELECT p.*, t.n FROM pairs_c2 p JOIN totals t ON t.corpus = p.corpus AND t.decade = p.decade
),
probs AS (
    SELECT *,
           CASE WHEN n <> 0 THEN CAST(c2 AS DOUBLE) / CAST(n AS DOUBLE) END AS p,
           CASE WHEN c1 <> 0 THEN CAST(c12 AS DOUBLE) / CAST(c1 AS DOUBLE) END AS p1,
           CASE WHEN n - c1 <> 0 THEN CAST(c2 - c12 AS DOUBLE) / CAST(n - c1 AS DOUBLE) END AS p2
    FROM pairs_n
),
scored AS (
    SELECT corpus, decade, w1, w2, c12, c1, c2, n,
      CASE WHEN p BETWEEN 0 AND 1 AND p1 BETWEEN 0 AND 1 AND p2 BETWEEN 0 AND 1 THEN
          (CASE WHEN p = 0 OR p = 1 THEN 0.0
                ELSE CAST(c12 AS DOUBLE) * ln(p) + CAST(c1 - c12 AS DOUBLE) * ln(1.0 - p) END
         + CASE WHEN p = 0 OR p = 1 THEN 0.0
                ELSE CAST(c2 - c12 AS DOUBLE) * ln(p) + CAST((n - c1) - (c2 - c12) AS DOUBLE) * ln(1.0 - p) END)
         - CASE WHEN p1 = 0 OR p1 = 1 THEN 0.0
                ELSE CAST(c12 AS DOUBLE) * ln(p1) + CAST(c1 - c12 AS DOUBLE) * ln(1.0 - p1) END
         - CASE WHEN p2 = 0 OR p2 = 1 THEN 0.0
                ELSE CAST(c2 - c12 AS DOUBLE) * ln(p2) + CAST((n - c1) - (c2 - c12) AS DOUBLE) * ln(1.0 - p2) END
      END AS llr
    FROM probs
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY corpus, decade
               ORDER BY llr IS NULL, coalesce(round(llr, 6) + 0.0, 0.0), w1, w2) AS INTEGER) AS rank
    FROM scored
),
report AS (SELECT * FROM ranked WHERE rank <= 100)
"""

PARSE_UNIGRAM_LINES_SQL = BASE_CTES + """
SELECT corpus, file_name, rec_key, word, year, match_count FROM unigrams
"""

PARSE_BIGRAM_LINES_SQL = BASE_CTES + """
SELECT corpus, file_name, rec_key, w1, w2, year, match_count FROM bigrams
"""

QUARANTINE_BAD_LINES_SQL = BASE_CTES + """
SELECT 1 AS ngram_size, corpus, file_name, rec_key, line, reason FROM q1 WHERE reason IS NOT NULL
UNION ALL
SELECT 2 AS ngram_size, corpus, file_name, rec_key, line, reason FROM q2 WHERE reason IS NOT NULL
"""

TYPED_NGRAMS_SQL = BASE_CTES + """
SELECT corpus, 1 AS ngram_size, word AS w1, CAST(NULL AS VARCHAR) AS w2, year, match_count FROM unigrams
UNION ALL
SELECT corpus, 2 AS ngram_size, w1, w2, year, match_count FROM bigrams
"""

SCAN_NGRAM_LINES_SQL = """
SELECT 1 AS ngram_size, corpus, file_name, line FROM gram1_lines
UNION ALL
SELECT 2 AS ngram_size, corpus, file_name, line FROM gram2_lines
"""

LOAD_STOPWORDS_SQL = BASE_CTES + "SELECT word FROM stopwords"

ASSIGN_DECADES_SQL = BASE_CTES + "SELECT corpus, word, year, decade, match_count FROM unigrams"

DROP_STOP_UNIGRAMS_SQL = BASE_CTES + "SELECT corpus, word, year, match_count FROM unigrams_kept"

DROP_STOP_BIGRAMS_SQL = BASE_CTES + "SELECT corpus, w1, w2, year, match_count FROM bigrams_kept"

DECADE_TOTALS_SQL = BASE_CTES + "SELECT corpus, decade, n FROM totals"

YEARLY_TOTALS_SQL = BASE_CTES + """
SELECT corpus, year, CAST(sum(match_count) AS BIGINT) AS n FROM unigrams GROUP BY corpus, year
"""

DECADE_WORD_COUNTS_SQL = BASE_CTES + "SELECT corpus, decade, word, c FROM word_counts"

DECADE_PAIR_COUNTS_SQL = BASE_CTES + "SELECT corpus, decade, w1, w2, c12 FROM pair_counts"

ATTACH_C1_SQL = BASE_CTES + "SELECT corpus, decade, w1, w2, c12, c1 FROM pairs_c1"

ATTACH_C2_SQL = BASE_CTES + "SELECT corpus, decade, w1, w2, c12, c1, c2 FROM pairs_c2"

ATTACH_TOTAL_SQL = BASE_CTES + "SELECT corpus, decade, w1, w2, c12, c1, c2, n FROM pairs_n"

UNMATCHED_PAIRS_SQL = BASE_CTES + """
SELECT p.corpus, p.decade, p.w1, p.w2, p.c12,
       CASE WHEN a.c IS NULL AND b.c IS NULL THEN 'both' WHEN a.c IS NULL THEN 'w1' ELSE 'w2' END AS missing
FROM pair_counts p
LEFT JOIN word_counts a ON a.corpus = p.corpus AND a.decade = p.decade AND a.word = p.w1
LEFT JOIN word_counts b ON b.corpus = p.corpus AND b.decade = p.decade AND b.word = p.w2
WHERE a.c IS NULL OR b.c IS NULL
"""

SCORE_PAIRS_LLR_SQL = BASE_CTES + "SELECT corpus, decade, w1, w2, c12, c1, c2, n, llr FROM scored"

CONTINGENCY_TABLES_SQL = BASE_CTES + """
SELECT corpus, decade, w1, w2, c12 AS k11, c1 - c12 AS k12, c2 - c12 AS k21,
       n - c1 - c2 + c12 AS k22, -2.0 * llr AS g2,
       CAST(c12 AS HUGEINT) * n > CAST(c1 AS HUGEINT) * c2 AS attracted
FROM scored
"""

INVALID_SCORE_PAIRS_SQL = BASE_CTES + """
SELECT corpus, decade, w1, w2, c12, c1, c2, n,
       CASE WHEN c12 < 0 THEN 'negative_pair_count'
            WHEN c12 > c1 THEN 'pair_above_first'
            WHEN c12 > c2 THEN 'pair_above_second'
            WHEN c1 >= n THEN 'first_is_all'
            WHEN c2 - c12 > n - c1 THEN 'rest_above_rest'
            ELSE 'other' END AS reason
FROM scored WHERE llr IS NULL
"""

RANK_PAIRS_BY_DECADE_SQL = BASE_CTES + "SELECT corpus, decade, rank, w1, w2, llr FROM ranked"

COLLOCATIONS_TOP100_SQL = BASE_CTES + """
SELECT corpus, decade, rank, w1, w2, c12, c1, c2, n, llr FROM report
"""

REPORT_KEY_AND_SCORE_SQL = BASE_CTES + "SELECT corpus, decade, rank, w1, w2, llr FROM report"

ATTRACTING_PAIRS_TOP100_SQL = BASE_CTES + """
, attracting AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY corpus, decade
               ORDER BY round(llr, 6) + 0.0, w1, w2) AS INTEGER) AS rank
    FROM scored
    WHERE llr IS NOT NULL AND CAST(c12 AS HUGEINT) * n > CAST(c1 AS HUGEINT) * c2
)
SELECT corpus, decade, rank, w1, w2, c12, c1, c2, n, llr FROM attracting WHERE rank <= 100
"""

FREQUENT_PAIRS_PER_DECADE_SQL = BASE_CTES + """
, frequent AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY corpus, decade ORDER BY c12 DESC, w1, w2) AS INTEGER) AS rank
    FROM scored
)
SELECT corpus, decade, rank, w1, w2, c12, llr FROM frequent WHERE rank <= 100
"""

TIES_AT_CUT_SQL = BASE_CTES + """
, keyed AS (SELECT *, llr IS NULL AS nl, coalesce(round(llr, 6) + 0.0, 0.0) AS rl FROM ranked),
cut AS (SELECT corpus, decade, nl AS cnl, rl AS crl FROM keyed WHERE rank = 100),
more AS (SELECT DISTINCT corpus, decade FROM keyed WHERE rank = 101)
SELECT c.corpus, c.decade, CASE WHEN NOT c.cnl THEN c.crl END AS cut_llr,
       count(*) AS tied, CAST(count(*) FILTER (WHERE k.rank > 100) AS BIGINT) AS tied_outside
FROM cut c JOIN more m ON m.corpus = c.corpus AND m.decade = c.decade
JOIN keyed k ON k.corpus = c.corpus AND k.decade = c.decade AND k.nl = c.cnl AND (k.nl OR k.rl = c.crl)
GROUP BY c.corpus, c.decade, c.cnl, c.crl
"""

DECADE_COVERAGE_SQL = BASE_CTES + """
, w AS (SELECT corpus, decade, count(*) AS word_rows, CAST(sum(match_count) AS BIGINT) AS n FROM unigrams GROUP BY ALL),
p AS (SELECT corpus, decade, count(*) AS pair_rows FROM bigrams GROUP BY ALL),
s AS (SELECT corpus, decade, count(*) AS scored FROM scored GROUP BY ALL),
keys AS (SELECT corpus, decade FROM w UNION SELECT corpus, decade FROM p)
SELECT k.corpus, k.decade, coalesce(w.word_rows, 0) AS word_rows, coalesce(p.pair_rows, 0) AS pair_rows,
       w.n, coalesce(s.scored, 0) AS scored
FROM keys k
LEFT JOIN w ON w.corpus = k.corpus AND w.decade = k.decade
LEFT JOIN p ON p.corpus = k.corpus AND p.decade = k.decade
LEFT JOIN s ON s.corpus = k.corpus AND s.decade = k.decade
"""

DECADE_SUMMARY_SQL = BASE_CTES + """
, wc AS (SELECT corpus, decade, count(*) AS words FROM word_counts GROUP BY ALL),
pc AS (SELECT corpus, decade, count(*) AS pairs FROM pair_counts GROUP BY ALL),
sc AS (SELECT corpus, decade, count(*) AS scored, count(*) FILTER (WHERE llr IS NULL) AS null_scores
       FROM scored GROUP BY ALL),
rc AS (SELECT corpus, decade, count(*) AS reported FROM report GROUP BY ALL)
SELECT t.corpus, t.decade, t.n, coalesce(wc.words, 0) AS words, coalesce(pc.pairs, 0) AS pairs,
       coalesce(sc.scored, 0) AS scored, CAST(coalesce(sc.null_scores, 0) AS BIGINT) AS null_scores,
       coalesce(rc.reported, 0) AS reported
FROM totals t
LEFT JOIN wc ON wc.corpus = t.corpus AND wc.decade = t.decade
LEFT JOIN pc ON pc.corpus = t.corpus AND pc.decade = t.decade
LEFT JOIN sc ON sc.corpus = t.corpus AND sc.decade = t.decade
LEFT JOIN rc ON rc.corpus = t.corpus AND rc.decade = t.decade
"""

STOP_FILTER_REDUCTION_SQL = BASE_CTES + """
, w AS (SELECT corpus, decade, count(*) AS word_rows FROM unigrams GROUP BY ALL),
wk AS (SELECT corpus, decade, count(*) AS word_rows_kept FROM unigrams_kept GROUP BY ALL),
p AS (SELECT corpus, decade, count(*) AS pair_rows FROM bigrams GROUP BY ALL),
pk AS (SELECT corpus, decade, count(*) AS pair_rows_kept FROM bigrams_kept GROUP BY ALL),
keys AS (SELECT corpus, decade FROM w UNION SELECT corpus, decade FROM p)
SELECT k.corpus, k.decade, coalesce(w.word_rows, 0) AS word_rows,
       coalesce(wk.word_rows_kept, 0) AS word_rows_kept, coalesce(p.pair_rows, 0) AS pair_rows,
       coalesce(pk.pair_rows_kept, 0) AS pair_rows_kept
FROM keys k
LEFT JOIN w ON w.corpus = k.corpus AND w.decade = k.decade
LEFT JOIN wk ON wk.corpus = k.corpus AND wk.decade = k.decade
LEFT JOIN p ON p.corpus = k.corpus AND p.decade = k.decade
LEFT JOIN pk ON pk.corpus = k.corpus AND pk.decade = k.decade
"""

JOIN_KEY_SKEW_PROFILE_SQL = BASE_CTES + """
, per_word AS (SELECT corpus, decade, w1 AS word, count(*) AS pairs FROM pair_counts GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY pairs DESC, word) AS INTEGER) AS rank
      FROM per_word)
SELECT corpus, decade, rank, word, pairs FROM r WHERE rank <= 10
"""

INGEST_QUALITY_BY_FILE_SQL = BASE_CTES + """
, q AS (
    SELECT 1 AS ngram_size, file_name, corpus, landed_at, reason FROM q1
    UNION ALL
    SELECT 2 AS ngram_size, file_name, corpus, landed_at, reason FROM q2
)
SELECT ngram_size, file_name, min(corpus) AS corpus, count(*) AS records,
       count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS short,
       count(*) FILTER (WHERE reason = 'not_two_words') AS wrong_words,
       count(*) FILTER (WHERE reason IN ('bad_year', 'bad_count')) AS bad_number,
       max(landed_at) AS last_landed_at
FROM q GROUP BY ngram_size, file_name
"""

REPEATED_RECORD_AUDIT_SQL = """
WITH rows AS (
    SELECT 1 AS ngram_size, corpus, file_name, rec_key, landed_at, line FROM gram1_lines
    UNION ALL
    SELECT 2 AS ngram_size, corpus, file_name, rec_key, landed_at, line FROM gram2_lines
)
SELECT ngram_size, corpus, line, count(*) AS occurrences, count(DISTINCT file_name) AS files,
       count(*) - count(DISTINCT (file_name, rec_key, landed_at)) AS exact_copies
FROM rows GROUP BY ngram_size, corpus, line HAVING count(*) >= 2
"""

TOP_WORDS_PER_DECADE_SQL = BASE_CTES + """
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY c DESC, word) AS INTEGER) AS rank
        FROM word_counts)
SELECT r.corpus, r.decade, r.rank, r.word, r.c,
       CASE WHEN t.n <> 0 THEN CAST(r.c * 1000000 AS DOUBLE) / CAST(t.n AS DOUBLE) END AS per_million
FROM r JOIN totals t ON t.corpus = r.corpus AND t.decade = r.decade
WHERE r.rank <= 100
"""

WORD_RELATIVE_FREQUENCY_SQL = BASE_CTES + """
SELECT w.corpus, w.decade, w.word, w.c, t.n,
       CASE WHEN t.n <> 0 THEN CAST(w.c * 1000000 AS DOUBLE) / CAST(t.n AS DOUBLE) END AS per_million
FROM word_counts w JOIN totals t ON t.corpus = w.corpus AND t.decade = w.decade
"""

COLLOCATION_TRENDS_SQL = BASE_CTES + """
, pairs AS (SELECT DISTINCT corpus, w1, w2 FROM report)
SELECT r.corpus, r.w1, r.w2, r.decade, r.llr, r.rank, r.rank <= 100 AS in_top100
FROM ranked r JOIN pairs p ON p.corpus = r.corpus AND p.w1 = r.w1 AND p.w2 = r.w2
"""

NEW_COLLOCATIONS_BY_DECADE_SQL = BASE_CTES + """
SELECT r.corpus, r.decade, r.rank, r.w1, r.w2, r.llr
FROM report r
WHERE NOT EXISTS (
    SELECT 1 FROM report e
    WHERE e.corpus = r.corpus AND e.w1 = r.w1 AND e.w2 = r.w2 AND e.decade = r.decade - 10)
"""

PERSISTENT_COLLOCATIONS_SQL = BASE_CTES + """
SELECT corpus, w1, w2, count(DISTINCT decade) AS decades, min(decade) AS first_decade,
       max(decade) AS last_decade, min(rank) AS best_rank
FROM report GROUP BY corpus, w1, w2 HAVING count(DISTINCT decade) >= 3
"""

SCORED_STAGE_SQL = BASE_CTES + "SELECT corpus, decade, w1, w2, llr FROM scored"

def pair_history_sql(w1: str, w2: str) -> str:
    """Counts, score and rank of one ordered pair in every decade where it is scored."""
    a, b = w1.replace("'", "''"), w2.replace("'", "''")
    return BASE_CTES + f"""
SELECT s.corpus, s.decade, s.c12, s.c1, s.c2, s.n, s.llr, r.rank
FROM scored s JOIN ranked r ON r.corpus = s.corpus AND r.decade = s.decade AND r.w1 = s.w1 AND r.w2 = s.w2
WHERE s.w1 = '{a}' AND s.w2 = '{b}'
"""


def word_partners_top_sql(word: str, k: int = 20) -> str:
    """The k strongest partners of one word in each corpus and decade, in either position."""
    w = word.replace("'", "''")
    return BASE_CTES + f"""
, hits AS (
    SELECT corpus, decade, rank AS pair_rank, llr,
           CASE WHEN w1 = '{w}' THEN w2 ELSE w1 END AS partner,
           CASE WHEN w1 = '{w}' THEN 1 ELSE 2 END AS position,
           CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY rank) AS INTEGER) AS rank
    FROM ranked WHERE w1 = '{w}' OR w2 = '{w}'
)
SELECT corpus, decade, rank, partner, position, pair_rank, llr FROM hits WHERE rank <= {int(k)}
"""


def top_pairs_sql(k: int) -> str:
    """The first k ranked pairs of each corpus and decade with their counts."""
    return BASE_CTES + f"""
SELECT corpus, decade, rank, w1, w2, c12, c1, c2, n, llr FROM ranked WHERE rank <= {int(k)}
"""


def llr_sql(c12: str, c1: str, c2: str, n: str) -> str:
    """The score as one SQL expression, NULL where the counts make it undefined."""
    def ratio(a: str, b: str) -> str:
        return f"(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0))"

    def fit(k: str, m: str, x: str) -> str:
        return f"(CASE WHEN {x} IN (0, 1) THEN 0 ELSE CAST({k} AS DOUBLE) * ln({x}) + CAST({m} - ({k}) AS DOUBLE) * ln(1 - {x}) END)"

    p, p1, p2 = ratio(c2, n), ratio(c12, c1), ratio(f"({c2} - {c12})", f"({n} - {c1})")
    rest = (f"({c2} - {c12})", f"({n} - {c1})")
    return (
        f"CASE WHEN {p} BETWEEN 0 AND 1 AND {p1} BETWEEN 0 AND 1 AND {p2} BETWEEN 0 AND 1 "
        f"THEN {fit(c12, c1, p)} + {fit(*rest, p)} - {fit(c12, c1, p1)} - {fit(*rest, p2)} END"
    )


WORD_COMPANY_CHANGE_SQL = BASE_CTES + """
, pairs AS (
    SELECT corpus, decade, w1, w2, -llr AS weight FROM scored
    WHERE CAST(c12 AS HUGEINT) * n > CAST(c1 AS HUGEINT) * c2 AND round(llr, 6) < 0
),
company AS (
    SELECT corpus, decade, w1 AS word, w2 AS other, 'right' AS side, weight FROM pairs
    UNION ALL
    SELECT corpus, decade, w2 AS word, w1 AS other, 'left' AS side, weight FROM pairs
),
sizes AS (
    SELECT corpus, decade, word, count(*) AS many, sqrt(sum(weight * weight)) AS length
    FROM company GROUP BY corpus, decade, word
),
shared AS (
    SELECT a.corpus, a.decade, a.word, count(*) AS shared, sum(a.weight * b.weight) AS dot
    FROM company a JOIN company b
      ON a.corpus = b.corpus AND a.decade = b.decade + 10 AND a.word = b.word AND a.other = b.other AND a.side = b.side
    GROUP BY a.corpus, a.decade, a.word
)
SELECT a.corpus, a.decade, a.word, a.many AS neighbours, b.many AS previous, coalesce(s.shared, 0) AS shared,
       coalesce(s.dot / a.length / b.length, 0.0) AS similarity
FROM sizes a JOIN sizes b ON a.corpus = b.corpus AND a.decade = b.decade + 10 AND a.word = b.word
LEFT JOIN shared s ON a.corpus = s.corpus AND a.decade = s.decade AND a.word = s.word
"""

DECADE_KEYWORDS_SQL = BASE_CTES + f"""
, whole AS (SELECT corpus, word, CAST(sum(c) AS BIGINT) AS c_all FROM word_counts GROUP BY corpus, word),
all_words AS (SELECT corpus, CAST(sum(n) AS BIGINT) AS n_all FROM totals GROUP BY corpus),
judged AS (
    SELECT w.corpus, w.decade, w.word, w.c, a.c_all, t.n, b.n_all,
           round({llr_sql("w.c", "t.n", "a.c_all", "b.n_all")}, 6) + 0.0 AS llr
    FROM word_counts w JOIN whole a USING (corpus, word) JOIN totals t USING (corpus, decade) JOIN all_words b USING (corpus)
    WHERE CAST(w.c AS HUGEINT) * b.n_all > CAST(a.c_all AS HUGEINT) * t.n
),
placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY corpus, decade ORDER BY llr, word) AS INTEGER) AS rank
    FROM judged WHERE llr IS NOT NULL
)
SELECT corpus, decade, rank, word, c, c_all, n, n_all, llr FROM placed WHERE rank <= 100
"""

PAIR_LIFESPANS_SQL = BASE_CTES + """
, yearly AS (
    SELECT corpus, w1, w2, year, CAST(sum(match_count) AS BIGINT) AS count
    FROM bigrams_kept GROUP BY corpus, w1, w2, year HAVING sum(match_count) > 0
),
years AS (SELECT corpus, year, CAST(sum(match_count) AS BIGINT) AS n FROM unigrams GROUP BY corpus, year HAVING sum(match_count) > 0),
shares AS (
    SELECT y.*, t.n, row_number() OVER (
        PARTITION BY y.corpus, w1, w2 ORDER BY t.n IS NULL, CAST(count AS DOUBLE) / t.n DESC, y.year) AS place
    FROM yearly y LEFT JOIN years t ON t.corpus = y.corpus AND t.year = y.year
)
SELECT corpus, w1, w2, min(year) AS first_year, max(year) AS last_year, count(*) AS years, CAST(sum(count) AS BIGINT) AS c,
       max(year) FILTER (WHERE place = 1 AND n IS NOT NULL) AS peak_year,
       max(1000000 * CAST(count AS DOUBLE) / n) FILTER (WHERE place = 1) AS peak_per_million
FROM shares GROUP BY corpus, w1, w2
"""

# The tokens of every document with the one after each, and the report over them.
_TEXT_CTES = rf"""
WITH
stopwords AS (
    SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM stop_lines
),
texts AS (
    SELECT doc_id, lang, list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda t: t <> '') AS t FROM documents
),
placed AS (
    SELECT doc_id, lang, t, unnest(range(1, len(t) + 1)) AS position FROM texts
),
followed AS (
    SELECT doc_id, lang, t, position, t[position] AS w1, t[position + 1] AS w2 FROM placed
),
words AS (SELECT lang, w1 AS word, count(*) AS c FROM followed GROUP BY lang, w1),
all_words AS (SELECT lang, count(*) AS n FROM followed GROUP BY lang),
pairs AS (
    SELECT lang, w1, w2, count(*) AS c12 FROM followed
    WHERE w2 IS NOT NULL AND w1 NOT IN (FROM stopwords) AND w2 NOT IN (FROM stopwords) GROUP BY lang, w1, w2
),
judged AS (
    SELECT p.lang, p.w1, p.w2, p.c12, a.c AS c1, b.c AS c2, n.n, {llr_sql("p.c12", "a.c", "b.c", "n.n")} AS llr
    FROM pairs p
    JOIN words a ON a.lang IS NOT DISTINCT FROM p.lang AND a.word = p.w1
    JOIN words b ON b.lang IS NOT DISTINCT FROM p.lang AND b.word = p.w2
    JOIN all_words n ON n.lang IS NOT DISTINCT FROM p.lang
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY lang ORDER BY llr IS NULL, coalesce(round(llr, 6) + 0.0, 0.0), w1, w2) AS INTEGER) AS rank
    FROM judged
)
"""

COLLOCATIONS_FROM_DOCUMENTS_SQL = _TEXT_CTES + """
SELECT lang, rank, w1, w2, c12, c1, c2, n, llr FROM ranked WHERE rank <= 100
"""

COLLOCATION_CONCORDANCE_SQL = _TEXT_CTES + """
SELECT r.lang, r.rank, r.w1, r.w2, f.doc_id, CAST(f.position AS INTEGER) AS position,
       array_to_string(f.t[greatest(1, f.position - 5) : f.position - 1], ' ') AS before,
       array_to_string(f.t[f.position + 2 : f.position + 6], ' ') AS after
FROM followed f JOIN ranked r ON r.lang IS NOT DISTINCT FROM f.lang AND r.w1 = f.w1 AND r.w2 = f.w2
WHERE r.rank <= 100
"""

# Both versions of the report: the base statement runs once over the lines known at the time
# of publication and once over all lines.
LATE_FILE_ERRATA_SQL = f"""
WITH current_report AS ({BASE_CTES} SELECT * FROM report),
published_report AS (
    {BASE_CTES.replace("FROM gram1_lines", "FROM gram1_lines WHERE landed_at < TIMESTAMPTZ '2026-02-25 00:00:00+00'")
     .replace("FROM gram2_lines", "FROM gram2_lines WHERE landed_at < TIMESTAMPTZ '2026-02-25 00:00:00+00'")}
    SELECT * FROM report
)
SELECT corpus, decade, w1, w2, o.rank AS old_rank, c.rank AS new_rank,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN c.rank IS NULL THEN 'left' ELSE 'moved' END AS change
FROM published_report o FULL JOIN current_report c USING (corpus, decade, w1, w2)
WHERE o.rank IS DISTINCT FROM c.rank
"""

PHRASES_FROM_DOCUMENTS_SQL = _TEXT_CTES + """,
free AS (
    SELECT doc_id, lang, t, position, coalesce(min(position) FILTER (w1 IN (FROM stopwords)) OVER (
        PARTITION BY doc_id ORDER BY position DESC), len(t) + 1) AS stop FROM followed
),
runs AS (SELECT lang, t[position : position + n - 1] AS run, n AS tokens FROM free, range(2, 6) AS s(n) WHERE position + n <= stop),
repeated AS (
    SELECT lang, array_to_string(run, ' ') AS phrase, CAST(tokens AS INTEGER) AS tokens, count(*) AS c
    FROM runs GROUP BY lang, run, tokens HAVING count(*) > 1
),
judged_phrases AS (
    SELECT s.lang, s.phrase, s.tokens, s.c, count(b.c) AS longer, log2(s.tokens) * (s.c - coalesce(avg(b.c), 0)) AS score
    FROM repeated s LEFT JOIN (
        SELECT DISTINCT b.lang, b.phrase AS whole, b.c, array_to_string(string_split(b.phrase, ' ')[i : i + n - 1], ' ') AS part
        FROM repeated b, range(1, 5) AS p(i), range(2, 5) AS q(n) WHERE n < b.tokens AND i + n - 1 <= b.tokens
    ) b ON b.lang IS NOT DISTINCT FROM s.lang AND b.part = s.phrase
    GROUP BY s.lang, s.phrase, s.tokens, s.c
)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY round(score, 6) DESC, phrase) AS INTEGER) AS rank,
       phrase, tokens, c, longer, score
FROM judged_phrases QUALIFY rank <= 100
"""

DATE_DOCUMENTS_SQL = BASE_CTES + r""",
c AS (SELECT corpus, decade, word, sum(match_count) AS c FROM unigrams GROUP BY ALL HAVING sum(match_count) > 0),
n AS (SELECT corpus, decade, sum(c) AS n FROM c GROUP BY ALL),
c_all AS (SELECT corpus, word, sum(c) AS c_all FROM c GROUP BY ALL),
n_all AS (SELECT corpus, sum(n) AS n_all FROM n GROUP BY ALL),
tokens AS (
    SELECT doc_id, CASE lang WHEN 'en' THEN 'eng' WHEN 'he' THEN 'heb' END AS corpus,
           unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+')) AS word
    FROM documents
),
known AS (SELECT doc_id, corpus, word, c_all, count(*) AS uses FROM tokens JOIN c_all USING (corpus, word) GROUP BY ALL),
by_decade AS (
    SELECT k.doc_id, n.decade, sum(uses) AS known_tokens,
           sum(uses * ln((1 + (coalesce(c.c, 0) / n.n) / (k.c_all / n_all.n_all)) / 2)) / sum(uses) AS score
    FROM known k JOIN n USING (corpus) JOIN n_all USING (corpus)
    LEFT JOIN c ON c.corpus = k.corpus AND c.decade = n.decade AND c.word = k.word
    GROUP BY k.doc_id, n.decade
),
best AS (
    SELECT * FROM by_decade QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, decade) = 1
)
SELECT d.doc_id, b.decade, b.score, coalesce(b.known_tokens, 0) AS known_tokens FROM documents d LEFT JOIN best b USING (doc_id)
"""
