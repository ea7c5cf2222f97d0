"""Check that each query returns the same columns, types and rows as its reference SQL run in DuckDB."""

import pytest

from bankweave.learning import rating_effects
from bankweave.plans import (
    complaint_history,
    complaint_reports,
    delivery,
    link_audit,
    linking,
    names,
    quality,
    ratings,
    relinking,
    wide,
)
from bankweave.recipes import joining, shaping, values
from bankweave.streaming import monitoring, queue_tables
from tests.comparing import assert_same_table

REFERENCE_SQL = {
    complaint_history.complaint_restatements: complaint_history.RESTATEMENTS_SQL,
    complaint_history.complaints_upsert: complaint_history.LATEST_METRICS_SQL,
    complaint_reports.complaint_spikes: complaint_reports.SPIKES_SQL,
    complaint_reports.complaint_trend: complaint_reports.TREND_SQL,
    complaint_reports.quarterly_complaint_ranking: complaint_reports.RANKING_SQL,
    complaint_reports.segment_quarter_rollup: complaint_reports.SEGMENT_ROLLUP_SQL,
    delivery.delivery_incremental_refresh: delivery.DELIVERY_BY_RUN_SQL,
    delivery.delivery_loss_funnel: delivery.LOSS_FUNNEL_SQL,
    delivery.join_key_multiplicity: delivery.KEY_MULTIPLICITY_SQL,
    delivery.layered_delivery: delivery.DELIVERY_SQL,
    joining.bank_table_net_changes: joining.NET_CHANGES_SQL,
    joining.changes_with_original_values: joining.ORIGINAL_VALUES_SQL,
    joining.complaints_with_bank_of_number: joining.BANK_BY_CNPJ_SQL,
    joining.complaints_with_registry_fields: joining.WITH_REGISTRY_FIELDS_SQL,
    joining.ratings_linked_to_banks: joining.LINKED_RATINGS_SQL,
    joining.registry_beside_trusted_banks: joining.REGISTRY_TRUSTED_JOIN_SQL,
    joining.registry_with_rating_counts: joining.RATING_COUNTS_SQL,
    joining.surest_employer_per_bank: joining.BEST_EMPLOYER_MATCH_SQL,
    joining.current_figures_side_by_side: joining.PIVOTED_METRICS_SQL,
    link_audit.ambiguous_matches: link_audit.AMBIGUOUS_MATCHES_SQL,
    link_audit.fuzzy_threshold_sweep: link_audit.THRESHOLD_SWEEP_SQL,
    link_audit.match_review_sample: link_audit.REVIEW_SAMPLE_SQL,
    link_audit.name_pair_scores: link_audit.PAIR_SCORES_SQL,
    link_audit.number_name_conflicts: link_audit.NUMBER_NAME_CONFLICTS_SQL,
    link_audit.registry_near_duplicates: link_audit.NEAR_DUPLICATES_SQL,
    link_audit.threshold_precision_recall: link_audit.PRECISION_RECALL_SQL,
    link_audit.unmatched_name_candidates: link_audit.NEAR_MISSES_SQL,
    linking.fuzzy_link_complaints: linking.LINKED_COMPLAINTS_SQL,
    linking.link_cascade: linking.LINK_CASCADE_SQL,
    monitoring.stream_consumer_progress: monitoring.PARTITION_PROGRESS_SQL,
    names.name_cleaning_variants: names.CLEANING_VARIANTS_SQL,
    quality.complaint_formulas: quality.STANDARD_FORMULAS_SQL,
    quality.complaints_validate: quality.RULE_VIOLATIONS_SQL,
    quality.raw_column_profile: quality.COLUMN_PROFILE_SQL,
    queue_tables.stream_latest_complaints: queue_tables.LATEST_SENT_FIGURES_SQL,
    queue_tables.stream_queue_dedup: queue_tables.DISTINCT_MESSAGES_SQL,
    rating_effects.ratings_complaints_correlation: rating_effects.RATING_CORRELATIONS_SQL,
    ratings.ratings_diff: ratings.RATINGS_DIFF_SQL,
    ratings.ratings_field_changes: ratings.FIELD_CHANGES_SQL,
    relinking.relink_after_lookup_changes: relinking.CHANGED_LINKS_SQL,
    shaping.all_known_banks: shaping.ALL_KNOWN_BANKS_SQL,
    shaping.bank_numbers_as_text: shaping.CNPJ_AS_STRING_SQL,
    shaping.complaint_identities: shaping.COMPLAINT_IDENTITIES_SQL,
    shaping.complaints_under_registry_names: shaping.RENAMED_COMPLAINTS_SQL,
    shaping.distinct_complaint_lines: shaping.DISTINCT_LINES_SQL,
    shaping.lines_per_complaint_file: shaping.LINES_PER_FILE_SQL,
    shaping.matching_name_pairs: shaping.MATCHING_PAIRS_SQL,
    shaping.named_complaints: shaping.COMPLAINTS_WITH_NAME_SQL,
    shaping.numbered_complaints: shaping.COMPLAINTS_WITH_CNPJ_SQL,
    shaping.overall_rating_gap: shaping.RATING_GAP_SQL,
    shaping.queue_without_headers: shaping.QUEUE_WITHOUT_HEADERS_SQL,
    shaping.registry_with_group_flag: shaping.GROUP_FLAG_SQL,
    shaping.reported_measures: shaping.REPORTED_MEASURES_SQL,
    values.brand_name_similarity: values.BRAND_SIMILARITY_SQL,
    values.complaint_numbers: values.COMPLAINT_NUMBERS_SQL,
    values.kind_of_reporter: values.REPORTER_TYPE_SQL,
    values.names_without_legal_form: values.SHORT_NAMES_SQL,
    values.queue_lines_with_id: values.LINES_WITH_ID_SQL,
    values.queue_message_names: values.MESSAGE_NAMES_SQL,
    values.trimmed_reported_names: values.TRIMMED_NAMES_SQL,
    values.unmarked_registry_names: values.NAMES_WITHOUT_MARKER_SQL,
    wide.bank_employer_json_export: wide.RATED_BANKS_SQL,
    wide.complaints_widen_quarters: wide.PIVOTED_QUARTERS_SQL,
    wide.quarter_coverage_gaps: wide.COVERAGE_GAPS_SQL,
    wide.wide_report: wide.WIDE_REPORT_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, dataset):
    assert_same_table(dataset.run(query), dataset.sql(REFERENCE_SQL[query]))
