"""Every query with a SQL statement of its result, compared row for row with DuckDB."""

from __future__ import annotations

import pytest

from smichut.plans import hebrew, latin, pages, partners, raw_lines, sweep, trends
from tests.compare import assert_same_rows

CASES = [
    (hebrew.hebrew_decade_collocations, hebrew.HEBREW_DECADE_COLLOCATIONS_SQL),
    (hebrew.hebrew_count_stage, hebrew.HEBREW_COUNTS_SQL),
    (hebrew.hebrew_score_stage, hebrew.HEBREW_SCORES_SQL),
    (hebrew.hebrew_select_stage, hebrew.HEBREW_SELECT_SQL),
    (hebrew.hebrew_century_collocations, hebrew.HEBREW_CENTURY_COLLOCATIONS_SQL),
    (hebrew.saved_stage_reload, hebrew.HEBREW_SCORES_SQL),
    (hebrew.count_levels, hebrew.COUNT_LEVELS_SQL),
    (hebrew.decade_bounds, hebrew.DECADE_BOUNDS_SQL),
    (hebrew.decade_summary, hebrew.DECADE_SUMMARY_SQL),
    (hebrew.frequent_pairs, hebrew.FREQUENT_PAIRS_SQL),
    (hebrew.word_decade_counts, hebrew.WORD_DECADE_COUNTS_SQL),
    (hebrew.word_partners, hebrew.WORD_PARTNERS_SQL),
    (hebrew.word_left_partners, hebrew.WORD_LEFT_PARTNERS_SQL),
    (hebrew.npmi_histogram, hebrew.NPMI_HISTOGRAM_SQL),
    (hebrew.reversed_pair_scores, hebrew.REVERSED_PAIR_SCORES_SQL),
    (hebrew.rising_collocations, hebrew.RISING_COLLOCATIONS_SQL),
    (hebrew.collocation_persistence, hebrew.COLLOCATION_PERSISTENCE_SQL),
    (hebrew.new_collocations_by_decade, hebrew.NEW_COLLOCATIONS_BY_DECADE_SQL),
    (latin.latin_count_stage, latin.LATIN_COUNTS_SQL),
    (latin.latin_score_stage, latin.LATIN_SCORES_SQL),
    (latin.latin_decade_collocations, latin.LATIN_DECADE_COLLOCATIONS_SQL),
    (latin.latin_rejects, latin.LATIN_REJECTS_SQL),
    (latin.absolute_threshold_pairs, latin.ABSOLUTE_THRESHOLD_PAIRS_SQL),
    (latin.relative_threshold_pairs, latin.RELATIVE_THRESHOLD_PAIRS_SQL),
    (latin.qualifying_pairs, latin.QUALIFYING_PAIRS_SQL),
    (latin.ranked_pairs, latin.RANKED_PAIRS_SQL),
    (latin.period_collocations, latin.PERIOD_COLLOCATIONS_SQL),
    (latin.whole_corpus_collocations, latin.WHOLE_CORPUS_COLLOCATIONS_SQL),
    (latin.word_form_variants, latin.WORD_FORM_VARIANTS_SQL),
    (raw_lines.ingest_lines, raw_lines.INGEST_LINES_SQL),
    (raw_lines.ingest_rejects, raw_lines.INGEST_REJECTS_SQL),
    (raw_lines.ingest_quality_by_shard, raw_lines.INGEST_QUALITY_BY_SHARD_SQL),
    (raw_lines.rejected_words, raw_lines.REJECTED_WORDS_SQL),
    (raw_lines.stop_word_hits, raw_lines.STOP_WORD_HITS_SQL),
    (raw_lines.effective_stop_words, raw_lines.EFFECTIVE_STOP_WORDS_SQL),
    (raw_lines.duplicate_lines, raw_lines.DUPLICATE_LINES_SQL),
    (raw_lines.shard_completeness, raw_lines.SHARD_COMPLETENESS_SQL),
    (raw_lines.late_arrivals, raw_lines.LATE_ARRIVALS_SQL),
    (pages.page_bigrams, pages.PAGE_BIGRAMS_SQL),
    (pages.page_year_rejects, pages.PAGE_YEAR_REJECTS_SQL),
    (pages.page_collocations, pages.PAGE_COLLOCATIONS_SQL),
    (pages.page_collocations_by_language, pages.PAGE_COLLOCATIONS_BY_LANGUAGE_SQL),
    (sweep.threshold_sweep, sweep.THRESHOLD_SWEEP_SQL),
    (trends.collocation_trajectories, trends.COLLOCATION_TRAJECTORIES_SQL),
    (trends.window_collocations, trends.WINDOW_COLLOCATIONS_SQL),
    (trends.stop_word_candidates, trends.STOP_WORD_CANDIDATES_SQL),
    (pages.page_concordance, pages.PAGE_CONCORDANCE_SQL),
    (pages.language_pair_overlap, pages.LANGUAGE_PAIR_OVERLAP_SQL),
    (pages.gapped_collocations, pages.GAPPED_COLLOCATIONS_SQL),
    (pages.page_spelling_variants, pages.PAGE_SPELLING_VARIANTS_SQL),
    (pages.volume_dating, pages.VOLUME_DATING_SQL),
    (sweep.min_count_sweep, sweep.MIN_COUNT_SWEEP_SQL),
    (partners.similar_words, partners.SIMILAR_WORDS_SQL),
    (partners.changed_partners, partners.CHANGED_PARTNERS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_its_sql(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small)


ODD_CASES = [c for c in CASES if c[0] in (
    hebrew.hebrew_decade_collocations,
    hebrew.hebrew_score_stage,
    latin.latin_decade_collocations,
    latin.latin_rejects,
    latin.word_form_variants,
    raw_lines.ingest_quality_by_shard,
    raw_lines.duplicate_lines,
    raw_lines.shard_completeness,
    pages.page_bigrams,
    pages.page_year_rejects,
    pages.page_collocations,
    pages.page_concordance,
    pages.language_pair_overlap,
    pages.gapped_collocations,
    pages.page_spelling_variants,
    pages.volume_dating,
    sweep.min_count_sweep,
    partners.similar_words,
    partners.changed_partners,
)]


@pytest.mark.parametrize("query, sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_odd_rows_match_their_sql(spark, odd_dir, query, sql):
    """Nulls, repeated rows and repeated keys."""
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)
