"""Every job that has DuckDB SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from helpers import assert_same, duck

from strata.plans import campaign, contacts, releases, usage

CASES = {
    "daily_campaign_metrics": (campaign.daily_campaign_metrics, campaign.DAILY_CAMPAIGN_METRICS_SQL),
    "rolling_campaign_metrics": (campaign.rolling_campaign_metrics, campaign.ROLLING_CAMPAIGN_METRICS_SQL),
    "rolling_metrics_by_campaign": (campaign.rolling_metrics_by_campaign, campaign.ROLLING_METRICS_BY_CAMPAIGN_SQL),
    "campaign_ctr_by_device": (campaign.campaign_ctr_by_device, campaign.CAMPAIGN_CTR_BY_DEVICE_SQL),
    "campaign_funnel": (campaign.campaign_funnel, campaign.CAMPAIGN_FUNNEL_SQL),
    "optout_suppression_list": (campaign.optout_suppression_list, campaign.OPTOUT_SUPPRESSION_LIST_SQL),
    "late_arrival_report": (campaign.late_arrival_report, campaign.LATE_ARRIVAL_REPORT_SQL),
    "monthly_engagement_trend": (campaign.monthly_engagement_trend, campaign.MONTHLY_ENGAGEMENT_TREND_SQL),
    "forecast_campaign_metrics": (campaign.forecast_campaign_metrics, campaign.FORECAST_CAMPAIGN_METRICS_SQL),
    "sessionize_clicks": (campaign.sessionize_clicks, campaign.SESSIONIZE_CLICKS_SQL),
    "clean_contacts": (contacts.clean_contacts, contacts.CLEAN_CONTACTS_SQL),
    "duplicate_contacts": (contacts.duplicate_contacts, contacts.DUPLICATE_CONTACTS_SQL),
    "purchase_revenue_monthly": (contacts.purchase_revenue_monthly, contacts.PURCHASE_REVENUE_MONTHLY_SQL),
    "gold_customers": (contacts.gold_customers, contacts.GOLD_CUSTOMERS_SQL),
    "customer_segment_summary": (contacts.customer_segment_summary, contacts.CUSTOMER_SEGMENT_SUMMARY_SQL),
    "audit_keys": (contacts.audit_estate_keys, contacts.AUDIT_KEYS_SQL),
    "apply_contact_changes": (contacts.apply_contact_changes, contacts.APPLY_CONTACT_CHANGES_SQL),
    "contact_scd2_history": (contacts.contact_scd2_history, contacts.CONTACT_SCD2_HISTORY_SQL),
    "contact_quality_checks": (contacts.contact_quality_checks, contacts.CONTACT_QUALITY_CHECKS_SQL),
    "check_event_expectations": (contacts.check_event_expectations, contacts.CHECK_EVENT_EXPECTATIONS_SQL),
    "demo_install_funnel": (usage.demo_install_funnel, usage.DEMO_INSTALL_FUNNEL_SQL),
    "usage_rollup": (usage.usage_rollup, usage.USAGE_ROLLUP_SQL),
    "usage_sessions": (usage.usage_sessions, usage.USAGE_SESSIONS_SQL),
    "usage_monthly_trend": (usage.usage_monthly_trend, usage.USAGE_MONTHLY_TREND_SQL),
    "usage_install_forecast": (usage.usage_install_forecast, usage.USAGE_INSTALL_FORECAST_SQL),
    "install_retention_cohorts": (usage.install_retention_cohorts, usage.INSTALL_RETENTION_COHORTS_SQL),
    "approx_top_demos": (usage.approx_top_demos, usage.APPROX_TOP_DEMOS_SQL),
    "job_health": (releases.job_health, releases.JOB_HEALTH_SQL),
    "flaky_jobs": (releases.flaky_jobs, releases.FLAKY_JOBS_SQL),
    "daily_job_success_rolling": (releases.daily_job_success_rolling, releases.DAILY_JOB_SUCCESS_ROLLING_SQL),
    "stale_jobs": (releases.stale_jobs, releases.STALE_JOBS_SQL),
    "fold_status": (releases.fold_status, releases.FOLD_STATUS_SQL),
    "commit_to_green": (releases.commit_to_green, releases.COMMIT_TO_GREEN_SQL),
    "fix_attempt_outcomes": (releases.fix_attempt_outcomes, releases.FIX_ATTEMPT_OUTCOMES_SQL),
    "job_health_totals": (releases.job_health_totals, releases.JOB_HEALTH_TOTALS_SQL),
    "contact_rule_failures": (contacts.contact_rule_failures, contacts.CONTACT_RULE_FAILURES_SQL),
    "refund_rate_by_channel": (contacts.refund_rate_by_channel, contacts.REFUND_RATE_BY_CHANNEL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_small_scale(spark, medium, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium), duck(medium, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), duck(odd, sql))


ZONE_SENSITIVE = [
    "daily_campaign_metrics", "monthly_engagement_trend", "usage_monthly_trend", "daily_job_success_rolling",
    "late_arrival_report", "purchase_revenue_monthly", "gold_customers", "commit_to_green",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_the_session_time_zone(spark, medium, name):
    job, sql = CASES[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, medium), duck(medium, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
