import pytest

from carebeam.plans import bronze, dashboard, gold, ledger, medallion, reports, silver, visits, warehouse
from tests.sql_agreement import assert_same

CASES = [
    ("gold_model", gold.gold_model, gold.GOLD_MODEL_SQL),
    ("warehouse_publish", warehouse.warehouse_publish, warehouse.WAREHOUSE_PUBLISH_SQL),
    ("table_contract_audit", warehouse.table_contract_audit, warehouse.TABLE_CONTRACT_AUDIT_SQL),
    ("medallion_run", medallion.medallion_run, medallion.MEDALLION_RUN_SQL),
    ("patient_age", dashboard.patient_age, dashboard.PATIENT_AGE_SQL),
    ("age_histogram", dashboard.age_histogram, dashboard.AGE_HISTOGRAM_SQL),
    ("null_token_normalize", bronze.null_token_normalize, bronze.NULL_TOKEN_NORMALIZE_SQL),
    ("null_profile", bronze.feed_null_profile, bronze.NULL_PROFILE_SQL),
    ("stage_counts", ledger.stage_counts, ledger.STAGE_COUNTS_SQL),
    ("table_counts", warehouse.table_counts, warehouse.TABLE_COUNTS_SQL),
    ("primary_key_violations", warehouse.primary_key_violations, warehouse.PRIMARY_KEY_VIOLATIONS_SQL),
    ("foreign_key_orphans", warehouse.foreign_key_orphans, warehouse.FOREIGN_KEY_ORPHANS_SQL),
    ("filtered_visits", dashboard.filtered_visits, dashboard.FILTERED_VISITS_SQL),
    ("weekday_hour_counts", dashboard.weekday_hour_counts, dashboard.WEEKDAY_HOUR_COUNTS_SQL),
    ("weekday_hour_matrix", dashboard.weekday_hour_matrix, dashboard.WEEKDAY_HOUR_MATRIX_SQL),
    ("doctor_workload", dashboard.doctor_workload, dashboard.DOCTOR_WORKLOAD_SQL),
    ("weekly_appointments", dashboard.weekly_appointments, dashboard.WEEKLY_APPOINTMENTS_SQL),
    ("standardize_gender", silver.gender_codes, silver.STANDARDIZE_GENDER_SQL),
    ("standardize_follow_up", silver.follow_up_codes, silver.STANDARDIZE_FOLLOW_UP_SQL),
    ("trim_text_fields", silver.trimmed_text_values, silver.TRIM_TEXT_FIELDS_SQL),
    ("parse_mixed_dates", silver.parsed_date_values, silver.PARSE_MIXED_DATES_SQL),
    ("unparsed_dates", silver.unparsed_dates, silver.UNPARSED_DATES_SQL),
    ("dedup_visits", silver.dedup_visits, silver.DEDUP_VISITS_SQL),
    ("dim_patients", gold.dim_patients_job, gold.DIM_PATIENTS_SQL),
    ("patient_key_digest", gold.patient_key_digest_job, gold.PATIENT_KEY_DIGEST_SQL),
    ("dim_doctors", gold.dim_doctors_job, gold.DIM_DOCTORS_SQL),
    ("fact_appointments", gold.fact_appointments_job, gold.FACT_APPOINTMENTS_SQL),
    ("appointment_numbering", gold.appointment_numbering_job, gold.APPOINTMENT_NUMBERING_SQL),
    ("patient_key_conflicts", gold.patient_key_conflicts_job, gold.PATIENT_KEY_CONFLICTS_SQL),
    ("doctor_attribute_conflicts", gold.doctor_attribute_conflicts_job, gold.DOCTOR_ATTRIBUTE_CONFLICTS_SQL),
    ("summary_stats", gold.summary_stats_job, gold.SUMMARY_STATS_SQL),
    ("feed_file_manifest", ledger.feed_file_manifest, ledger.FEED_FILE_MANIFEST_SQL),
    ("duplicate_delivery_report", ledger.duplicate_delivery_report, ledger.DUPLICATE_DELIVERY_REPORT_SQL),
    ("late_arrival_report", ledger.late_arrival_report, ledger.LATE_ARRIVAL_REPORT_SQL),
    ("follow_up_by_specialty", reports.follow_up_by_specialty, reports.FOLLOW_UP_BY_SPECIALTY_SQL),
    ("patient_visit_frequency", reports.patient_visit_frequency, reports.PATIENT_VISIT_FREQUENCY_SQL),
    ("top_patients_by_visits", reports.top_patients_by_visits, reports.TOP_PATIENTS_BY_VISITS_SQL),
    ("monthly_appointments", reports.monthly_appointments, reports.MONTHLY_APPOINTMENTS_SQL),
    ("appointments_by_doctor", reports.appointments_by_doctor, reports.APPOINTMENTS_BY_DOCTOR_SQL),
    ("specialty_distribution", reports.specialty_distribution, reports.SPECIALTY_DISTRIBUTION_SQL),
    ("kpi_totals", reports.kpi_totals, reports.KPI_TOTALS_SQL),
    ("doctor_options", reports.doctor_options, reports.DOCTOR_OPTIONS_SQL),
    ("date_bounds", reports.date_bounds, reports.DATE_BOUNDS_SQL),
    ("specialty_share", reports.specialty_share, reports.SPECIALTY_SHARE_SQL),
    ("gender_share", reports.gender_share, reports.GENDER_SHARE_SQL),
    ("doctor_monthly_follow_up", visits.doctor_monthly_follow_up, visits.DOCTOR_MONTHLY_FOLLOW_UP_SQL),
    ("specialty_monthly_trend", visits.specialty_monthly_trend, visits.SPECIALTY_MONTHLY_TREND_SQL),
    ("new_vs_returning_patients", visits.new_vs_returning_patients, visits.NEW_VS_RETURNING_PATIENTS_SQL),
    ("follow_up_return_within_30d", visits.follow_up_return_within_30d, visits.FOLLOW_UP_RETURN_WITHIN_30D_SQL),
    ("repeat_visit_gaps", visits.repeat_visit_gaps, visits.REPEAT_VISIT_GAPS_SQL),
    ("doctor_double_bookings", visits.doctor_double_bookings, visits.DOCTOR_DOUBLE_BOOKINGS_SQL),
    ("top_reasons_by_specialty", visits.top_reasons_by_specialty, visits.TOP_REASONS_BY_SPECIALTY_SQL),
    ("busiest_doctor_per_specialty", visits.busiest_doctor_per_specialty, visits.BUSIEST_DOCTOR_PER_SPECIALTY_SQL),
    ("overdue_follow_ups", visits.overdue_follow_ups, visits.OVERDUE_FOLLOW_UPS_SQL),
    ("age_band_by_specialty", visits.age_band_by_specialty, visits.AGE_BAND_BY_SPECIALTY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, sql):
    folder = f"{data_dir}/sf0.01"
    assert_same(job(spark, folder), folder, sql)
