"""DuckDB statements that state what queries return, gathered from the plan modules.

Each statement reads the landed tables registered as views under their names. The tests run a
statement and the matching Spark query over the same tables and compare the rows.
"""

from __future__ import annotations

from tutorstar.plans import audits, facts, lifecycle, people_errors, reports


def _as_of(dimension_sql: str) -> str:
    return ("SELECT * FROM (" + dimension_sql + ") WHERE effective_start_ts <= TIMESTAMP '2026-02-15 12:00:00' "
            "AND effective_end_ts > TIMESTAMP '2026-02-15 12:00:00'")


def statements() -> dict[str, str]:
    return {
        "repair_session_rows": facts.REPAIR_SESSION_ROWS_SQL,
        "load_session_history": facts.HISTORY_FACTS_SQL,
        "load_session_batch": facts.LATEST_DROP_FACTS_SQL,
        "backfill_session_facts": facts.BACKFILL_FACTS_SQL,
        "backfill_session_errors": "SELECT * EXCLUDE (ingest_date) FROM (" + facts.ALL_ERRORS_SQL + ")",
        "quarantine_session_errors": "SELECT * EXCLUDE (ingest_date) FROM (" + facts.ALL_ERRORS_SQL
                                     + ") WHERE ingest_date = (SELECT MAX(ingest_date) FROM raw_sessions)",
        "max_tutor_text_per_student": facts.MAX_TUTOR_TEXT_SQL,
        "months_touched_by_drop": facts.MONTHS_TOUCHED_SQL,
        "load_reconciliation": facts.LOAD_RECONCILIATION_SQL,
        "late_arrival_report": facts.LATE_ARRIVAL_SQL,
        "impute_missing_subject": facts.IMPUTED_SUBJECT_SQL,
        "impute_missing_tutor": facts.IMPUTED_TUTOR_SQL,
        "init_student_dimension": reports.STUDENT_INIT_SQL,
        "init_tutor_dimension": reports.TUTOR_INIT_SQL,
        "expire_student_versions": reports.STUDENT_STEP_SQL["expire"],
        "insert_student_versions": reports.STUDENT_STEP_SQL["insert"],
        "apply_student_changes": reports.STUDENT_STEP_SQL["apply"],
        "expire_tutor_versions": reports.TUTOR_STEP_SQL["expire"],
        "insert_tutor_versions": reports.TUTOR_STEP_SQL["insert"],
        "apply_tutor_changes": reports.TUTOR_STEP_SQL["apply"],
        "rebuild_student_dimension_history": reports.STUDENT_DIMENSION_SQL,
        "rebuild_tutor_dimension_history": reports.TUTOR_DIMENSION_SQL,
        "student_dimension_as_of": _as_of(reports.STUDENT_DIMENSION_SQL),
        "tutor_dimension_as_of": _as_of(reports.TUTOR_DIMENSION_SQL),
        "monthly_revenue_report": reports.MONTHLY_REVENUE_SQL,
        "billable_revenue_by_month": reports.BILLABLE_REVENUE_SQL,
        "active_students_report": reports.ACTIVE_STUDENTS_SQL,
        "unmatched_fact_keys": reports.UNMATCHED_FACT_KEYS_SQL,
        "contractor_utilization": reports.CONTRACTOR_UTILIZATION_SQL,
        "subject_demand": reports.SUBJECT_DEMAND_SQL,
        "contractor_name_collisions": reports.CONTRACTOR_NAME_COLLISIONS_SQL,
        "student_retention_cohorts": reports.STUDENT_RETENTION_SQL,
        "revenue_at_session_rates": reports.REVENUE_AT_SESSION_RATES_SQL,
        "latest_session_per_student": lifecycle.LATEST_SESSION_SQL,
        "period_start_session": lifecycle.PERIOD_START_SQL,
        "student_activity_periods": lifecycle.ACTIVITY_PERIODS_SQL,
        "student_survival": lifecycle.STUDENT_SURVIVAL_SQL,
        "people_change_errors": people_errors.PEOPLE_CHANGE_ERRORS_SQL,
        "tutor_load": lifecycle.TUTOR_LOAD_SQL,
        "available_tutors": lifecycle.AVAILABLE_TUTORS_SQL,
        "students_awaiting_first_session": lifecycle.AWAITING_FIRST_SESSION_SQL,
        "student_session_context": lifecycle.SESSION_CONTEXT_SQL,
        "sessions_due": lifecycle.SESSIONS_DUE_SQL,
        "churn_flags": lifecycle.CHURN_FLAGS_SQL,
        "return_candidates": lifecycle.RETURN_CANDIDATES_SQL,
        "contract_rate_tier_audit": lifecycle.RATE_TIER_AUDIT_SQL,
        "seasonal_signups": lifecycle.SEASONAL_SIGNUPS_SQL,
        "raw_partition_inventory": audits.RAW_PARTITION_INVENTORY_SQL,
        "drop_change_counts": audits.DROP_CHANGE_COUNTS_SQL,
        "book_state_counts": audits.BOOK_STATE_COUNTS_SQL,
        "reconcile_books_with_facts": audits.RECONCILE_BOOKS_SQL,
        "next_load_clock": audits.NEXT_LOAD_CLOCK_SQL,
    }
