"""Library queries against their DuckDB reference SQL at scale 0.01."""

import os

import pytest

from compare import diff_summary, duck_connection, duck_rows, spark_rows
from keepsake.jobs import archives, backups, catalog, chains, drills, erasure, orders, records, repairs, schedule, stock, streams

CASES = {
    "restore_point_in_time": (orders.restore_point_in_time, orders.ORDERS_AT_CUTOFF_SQL),
    "snapshot_differential": (orders.snapshot_differential, orders.ORDERS_DIFFERENTIAL_SQL),
    "table_update_where": (orders.table_update_where, orders.OPEN_ORDERS_REASSIGNED_SQL),
    "restore_new_log_chain": (chains.restore_new_log_chain, chains.ORDERS_AFTER_SECOND_RESTORE_SQL),
    "segment_replay_equivalence": (archives.segment_replay_equivalence, archives.HOURLY_STATE_SUMS_SQL),
    "backup_schedule_run": (schedule.backup_schedule_run, schedule.SCHEDULED_SETS_SQL),
    "backup_erase_customer": (erasure.backup_erase_customer, erasure.ERASED_ROWS_SQL),
    "snapshot_format_media": (backups.snapshot_format_media, backups.MEDIA_AFTER_FORMAT_SQL),
    "accident_undo_in_place": (repairs.accident_undo_in_place, repairs.ACCIDENT_UNDONE_SQL),
    "server_loss_exposure": (repairs.server_loss_exposure, repairs.UNRECEIVED_CHANGES_SQL),
    "restore_reference_check": (repairs.restore_reference_check, repairs.DANGLING_REFERENCES_SQL),
    "missed_full_backups": (catalog.missed_full_backups, catalog.NIGHTS_WITHOUT_BACKUP_SQL),
    "recover_deleted_rows": (orders.recover_deleted_rows, orders.ORDERS_DELETED_SINCE_SQL),
    "changelog_archive": (orders.changelog_archive, orders.ARCHIVED_INTERVAL_SQL),
    "changelog_dedupe": (orders.changelog_dedupe, orders.DISTINCT_FEED_ROWS_SQL),
    "changelog_net_changes": (orders.changelog_net_changes, orders.NET_CHANGES_SQL),
    "hot_key_report": (orders.hot_key_report, orders.MOST_CHANGED_ORDERS_SQL),
    "largest_commits": (orders.largest_commits, orders.LARGEST_COMMITS_SQL),
    "commit_stats_hourly": (orders.commit_stats_hourly, orders.COMMITS_PER_HOUR_SQL),
    "hourly_log_backup_run": (orders.hourly_log_backup_run, orders.HOURLY_SEGMENT_BOUNDS_SQL),
    "backup_history": (catalog.backup_history, catalog.LATEST_BACKUPS_SQL),
    "restore_request_batch": (catalog.restore_request_batch, catalog.RESTORE_CHAINS_SQL),
    "backup_retention_plan": (catalog.backup_retention_plan, catalog.RETENTION_PLAN_SQL),
    "backup_duration_outliers": (catalog.backup_duration_outliers, catalog.SLOW_BACKUPS_SQL),
    "log_coverage_intervals": (catalog.log_coverage_intervals, catalog.LOG_COVERAGE_SQL),
    "tail_overlap_report": (catalog.tail_overlap_report, catalog.TAIL_OVERLAPS_SQL),
    "late_arrival_report": (orders.late_arrival_report, orders.LATE_CHANGES_PER_DAY_SQL),
    "differential_growth_daily": (orders.differential_growth_daily, orders.DIFFERENTIAL_GROWTH_SQL),
    "row_version_history": (orders.row_version_history, orders.ORDER_VERSIONS_SQL),
    "changelog_validate": (orders.changelog_validate, orders.QUARANTINED_CHANGES_SQL),
    "changelog_commit_check": (orders.changelog_commit_check, orders.BROKEN_COMMIT_RULES_SQL),
    "order_as_of_lookup": (orders.order_as_of_lookup, orders.ORDER_HOURLY_STATE_SQL),
    "backup_media_usage": (catalog.backup_media_usage, catalog.MEDIA_USAGE_SQL),
    "capture_setting_audit": (catalog.capture_setting_audit, catalog.CAPTURE_SETTING_MISMATCH_SQL),
    "catalog_dataset_name_mismatch": (catalog.catalog_dataset_name_mismatch, catalog.UNREGISTERED_NAMES_SQL),
    "changelog_gap_check": (catalog.changelog_gap_check, catalog.LOG_CHAIN_GAPS_SQL),
    "rpo_breach_report": (catalog.rpo_breach_report, catalog.LONGEST_BACKUP_GAPS_SQL),
    "restore_chain_select": (catalog.restore_chain_select, catalog.DATASET_CHAINS_SQL),
    "restore_cost_estimate": (catalog.restore_cost_estimate, catalog.RESTORE_COST_SQL),
    "restore_coverage_check": (catalog.restore_coverage_check, catalog.RESTORE_COVERAGE_SQL),
    "dataset_last_good_backup": (catalog.dataset_last_good_backup, catalog.LAST_GOOD_BACKUPS_SQL),
    "dataset_status": (catalog.dataset_status, catalog.DATASET_STATUS_SQL),
    "keyless_duplicate_rows": (stock.keyless_duplicate_rows, stock.REPEATED_MOVES_SQL),
    "stock_moves_as_of": (stock.stock_moves_as_of, stock.ON_HAND_AT_CUTOFF_SQL),
    "stock_balance_daily": (stock.stock_balance_daily, stock.DAILY_BALANCES_SQL),
    "changelog_archive_stream": (streams.changelog_archive_stream, orders.ALL_VALID_CHANGES_SQL),
    "log_backup_interval_stream": (streams.log_backup_interval_stream, streams.HOURLY_ARRIVALS_SQL),
    "change_rate_stream": (streams.change_rate_stream, orders.CHANGES_PER_TEN_MINUTES_SQL),
    "late_change_stream": (streams.late_change_stream, orders.LATE_CHANGES_PER_HOUR_SQL),
    "replica_apply_stream": (streams.replica_apply_stream, orders.ORDERS_FINAL_STATE_SQL),
    "catalog_status_stream": (streams.catalog_status_stream, catalog.LAST_GOOD_BACKUPS_SQL),
    "disaster_recovery_drill": (drills.disaster_recovery_drill, drills.DRILL_RESULT_SQL),
    "live_row_count_timeline": (orders.live_row_count_timeline, orders.LIVE_ORDERS_PER_DAY_SQL),
    "changelog_history_check": (orders.changelog_history_check, orders.UNFITTING_CHANGES_SQL),
    "undo_to_point_diff": (orders.undo_to_point_diff, orders.UNDO_TO_POINT_SQL),
    "restore_compare": (orders.restore_compare, orders.STATE_COMPARISON_SQL),
    "restore_differential": (orders.restore_differential, orders.STATE_AT_DIFFERENTIAL_SQL),
    "segment_apply_upsert": (orders.segment_apply_upsert, orders.STATE_AFTER_SEGMENT_SQL),
    "primary_key_check": (records.primary_key_check, records.REPEATED_OR_NULL_IDS_SQL),
    "string_length_check": (records.string_length_check, records.OVERLONG_DATA_SQL),
    "backup_size_trend": (catalog.backup_size_trend, catalog.BACKUP_BYTES_PER_DAY_SQL),
    "backup_failure_daily": (catalog.backup_failure_daily, catalog.FAILURES_PER_DAY_SQL),
    "media_orphan_check": (catalog.media_orphan_check, catalog.ORPHAN_MEDIA_SQL),
    "changelog_archive_tail": (orders.changelog_archive_tail, orders.UNARCHIVED_CHANGES_SQL),
    "commit_revert": (orders.commit_revert, orders.LARGEST_DELETE_UNDONE_SQL),
    "backup_catalog_register": (orders.backup_catalog_register, orders.REGISTERED_SEGMENTS_SQL),
    "differential_base_check": (catalog.differential_base_check, catalog.DIFFERENTIALS_WITHOUT_BASE_SQL),
    "duplicate_segment_check": (catalog.duplicate_segment_check, catalog.REPEATED_SEGMENTS_SQL),
    "table_create_if_absent": (records.table_create_if_absent, records.RECORDS_SQL),
    "table_insert": (records.table_insert, records.RECORDS_AFTER_INSERT_SQL),
    "table_delete_where": (records.table_delete_where, records.RECORDS_DELETED_SQL),
    "identity_assign": (records.identity_assign_job, records.NUMBERED_RECORDS_SQL),
    "column_default": (records.column_default_job, records.RECORDS_WITH_DEFAULTS_SQL),
    "recovery_table_load": (records.recovery_table_load, records.ACCEPTED_RECORDS_SQL),
    "restore_side_by_side": (backups.restore_side_by_side, backups.COPIED_TABLES_SQL),
    "backup_test_drill": (backups.backup_test_drill, backups.TESTED_TABLES_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scales")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    got = spark_rows(job(spark, sf001))
    want = duck_rows(duck, sql)
    assert got == want, diff_summary(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The same laws on small tables full of NULLs, repeated rows and repeated keys."""
    job, sql = CASES[name]
    got = spark_rows(job(spark, odd_dir))
    want = duck_rows(duck_connection(odd_dir), sql)
    assert got == want, diff_summary(got, want)
