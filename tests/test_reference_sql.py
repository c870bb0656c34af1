"""Every batch job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from delaycast.plans import batch
from delaycast.plans import reference_sql as ref
from tests.compare import assert_same, duck

CASES = [
    ("normalize_durations", batch.normalize_durations, ref.NORMALIZE_DURATIONS_SQL),
    ("assign_event_time", batch.assign_event_time, ref.ASSIGN_EVENT_TIME_SQL),
    ("drop_header_rows", batch.drop_header_rows, ref.DROP_HEADER_ROWS_SQL),
    ("clean_delay_incidents", batch.clean_delay_incidents, ref.CLEAN_DELAY_INCIDENTS_SQL),
    ("clean_reason_incidents", batch.clean_reason_incidents, ref.CLEAN_REASON_INCIDENTS_SQL),
    ("scan_incidents", batch.scan_incidents, ref.SCAN_INCIDENTS_SQL),
    ("typed_incidents", batch.typed_incidents, ref.TYPED_INCIDENTS_SQL),
    ("dedupe_incident_rows", batch.dedupe_incident_rows, ref.DEDUPE_INCIDENT_ROWS_SQL),
    ("quarantine_bad_incidents", batch.quarantine_bad_incidents, ref.QUARANTINE_BAD_INCIDENTS_SQL),
    ("area_spelling_variants", batch.area_spelling_variants, ref.AREA_SPELLING_VARIANTS_SQL),
    ("duration_rule_audit", batch.duration_rule_audit, ref.DURATION_RULE_AUDIT_SQL),
    ("publish_delay_feed", batch.publish_delay_feed, ref.PUBLISH_DELAY_FEED_SQL),
    ("publish_reason_feed", batch.publish_reason_feed, ref.PUBLISH_REASON_FEED_SQL),
    ("publish_feeds_from_files", batch.publish_feeds_from_files, ref.PUBLISH_FEEDS_FROM_FILES_SQL),
    ("decode_delay_feed", batch.decode_delay_feed, ref.DECODE_DELAY_FEED_SQL),
    ("decode_reason_feed", batch.decode_reason_feed, ref.DECODE_REASON_FEED_SQL),
    ("assign_time_slots", batch.assign_time_slots, ref.ASSIGN_TIME_SLOTS_SQL),
    ("mean_delay_day", batch.mean_delay_day, ref.MEAN_DELAY_DAY_SQL),
    ("mean_delay_week", batch.mean_delay_week, ref.MEAN_DELAY_WEEK_SQL),
    ("mean_delay_month", batch.mean_delay_month, ref.MEAN_DELAY_MONTH_SQL),
    ("mean_delay_horizons", batch.mean_delay_horizons, ref.MEAN_DELAY_HORIZONS_SQL),
    ("export_mean_delay", batch.export_mean_delay, ref.EXPORT_MEAN_DELAY_SQL),
    ("mean_delay_last_24h", batch.mean_delay_last_24h, ref.MEAN_DELAY_LAST_24H_SQL),
    ("mean_delay_by_company", batch.mean_delay_by_company, ref.MEAN_DELAY_BY_COMPANY_SQL),
    ("delay_cube", batch.delay_cube, ref.DELAY_CUBE_SQL),
    ("mean_delay_local_day", batch.mean_delay_local_day, ref.MEAN_DELAY_LOCAL_DAY_SQL),
    ("window_count", batch.window_count, ref.WINDOW_COUNT_SQL),
    ("top_reasons_day", batch.top_reasons_day, ref.TOP_REASONS_DAY_SQL),
    ("top_reasons_week", batch.top_reasons_week, ref.TOP_REASONS_WEEK_SQL),
    ("top_reasons_horizons", batch.top_reasons_horizons, ref.TOP_REASONS_HORIZONS_SQL),
    ("export_top_reasons", batch.export_top_reasons, ref.EXPORT_TOP_REASONS_SQL),
    ("top_reasons_by_area", batch.top_reasons_by_area, ref.TOP_REASONS_BY_AREA_SQL),
    ("reason_trend_by_area", batch.reason_trend_by_area, ref.REASON_TREND_BY_AREA_SQL),
    ("reason_share_by_slot", batch.reason_share_by_slot, ref.REASON_SHARE_BY_SLOT_SQL),
    ("late_report_entries", batch.late_report_entries, ref.LATE_REPORT_ENTRIES_SQL),
    ("incidents_per_school", batch.incidents_per_school, ref.INCIDENTS_PER_SCHOOL_SQL),
    ("worst_routes", batch.worst_routes, ref.WORST_ROUTES_SQL),
    ("delay_report", batch.delay_report, ref.DELAY_REPORT_SQL),
    ("reason_report", batch.reason_report, ref.REASON_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_late_events_dropped_equals_reference_sql(spark, sf001):
    from delaycast.plans import analysis

    assert_same(analysis.late_events_dropped(spark, sf001), duck(sf001), ref.LATE_EVENTS_DROPPED_SQL)


def test_added_export_summaries_equal_reference_sql(spark, sf001):
    from delaycast.plans import analysis

    con = duck(sf001)
    assert_same(analysis.students_on_delayed_buses(spark, sf001), con, ref.STUDENTS_ON_DELAYED_BUSES_SQL)
    assert_same(analysis.breakdown_share_by_company(spark, sf001), con, ref.BREAKDOWN_SHARE_BY_COMPANY_SQL)


def test_more_analysis_jobs_equal_reference_sql(spark, sf001, scratch_dir):
    from delaycast.plans import analysis

    con = duck(sf001)
    assert_same(analysis.bus_incident_sessions(spark, sf001), con, ref.BUS_INCIDENT_SESSIONS_SQL)
    assert_same(analysis.upsert_incident_table(spark, sf001), con, ref.UPSERT_INCIDENT_TABLE_SQL)
    assert_same(analysis.export_report_text(spark, sf001), con, ref.EXPORT_REPORT_TEXT_SQL)
    assert_same(analysis.school_route_components(spark, sf001), con, ref.SCHOOL_ROUTE_COMPONENTS_SQL)
    assert_same(analysis.forecast_daily_incidents(spark, sf001), con, ref.FORECAST_DAILY_INCIDENTS_SQL)


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql_on_odd_tables(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
