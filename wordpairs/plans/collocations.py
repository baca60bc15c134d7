"""The collocation query as one lazy plan: raw lines to the top pairs of every decade.

    word lines ─ parse ─ flag stop words ─ sum N and c by decade ──┬───────┬──────┐ (broadcast N)
    pair lines ─ parse ─ drop stop words ─ sum c12 by decade ─ join c1 ─ join c2 ─ join N ─ score ─ top k

Stop words are kept out of the word and pair sums and kept in N. All sums are partial
before the shuffle. The two stored sums are computed side by side, and the word counts
feed both lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wordpairs.operators.counts import (
    decade_pair_counts,
    decade_sums,
    totals_from_sums,
    word_counts_from_sums,
)
from wordpairs.operators.joins import attach_c1, attach_c2, attach_total, hot_keys
from wordpairs.operators.parse import parse_bigram_lines, parse_unigram_lines
from wordpairs.operators.ranking import top_pairs
from wordpairs.operators.scoring import score_pairs_llr
from wordpairs.session import pin_all
from wordpairs.operators.stopwords import drop_stop_bigrams, load_stopwords, stop_side


@dataclass
class CountTables:
    """The decade-level relations every score is built from.

    ``hot`` names the words whose joins are split, where the counts tell; otherwise they are
    found from the pairs.
    """

    totals: DataFrame
    word_counts: DataFrame
    pair_counts: DataFrame
    hot: DataFrame | None = None


def count_tables(unigrams: DataFrame, bigrams: DataFrame, stopwords: DataFrame) -> CountTables:
    """N, c and c12 from typed word and pair rows and a stop set.

    The word rows are read once for both N and the word counts; the two sums are
    stored side by side, so every later join reads stored, already-aggregated rows.
    """
    stop = stop_side(stopwords)
    sums, pair_counts = pin_all(
        decade_sums(unigrams, stop),
        decade_pair_counts(drop_stop_bigrams(bigrams, stop)),
    )
    return CountTables(
        totals=totals_from_sums(sums),
        word_counts=word_counts_from_sums(sums),
        pair_counts=pair_counts,
    )


def scored_from_counts(counts: CountTables) -> DataFrame:
    """Every pair with both word counts and a total, scored.

    Unless given, both hot-key tables come from the stored pair counts, which hold every pair
    that reaches either join, so neither lookup recomputes the pair aggregate.
    """
    pairs = counts.pair_counts

    def hot(word: str) -> DataFrame:
        return hot_keys(pairs, ["corpus", "decade", word]) if counts.hot is None else counts.hot

    with_c1 = attach_c1(pairs, counts.word_counts, hot=hot("w1"))
    with_c2 = attach_c2(with_c1, counts.word_counts, hot=hot("w2"))
    return score_pairs_llr(attach_total(with_c2, counts.totals))


def scored_pairs(unigrams: DataFrame, bigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """score_pairs_llr from typed rows: (corpus, decade, w1, w2, c12, c1, c2, n, llr)."""
    return scored_from_counts(count_tables(unigrams, bigrams, stopwords))


def collocations(
    unigrams: DataFrame, bigrams: DataFrame, stopwords: DataFrame, k: int = 100
) -> DataFrame:
    """The k strongest pairs of each corpus and decade from typed rows and a stop set."""
    return top_pairs(scored_pairs(unigrams, bigrams, stopwords), k)


def collocations_from_lines(
    word_lines: DataFrame, pair_lines: DataFrame, stop_lines: DataFrame, k: int = 100
) -> DataFrame:
    """The report from raw count lines and raw stop-list lines, malformed lines dropped."""
    return collocations(
        parse_unigram_lines(word_lines),
        parse_bigram_lines(pair_lines),
        load_stopwords(stop_lines),
        k,
    )
