"""Each job against the SQL statement beside it, run by DuckDB over the same Parquet tables: the sf0.01
tables and, where present, a small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sparkmill.plans import (absence, calls, diabetes, patents, patients, payroll, plays, prose, rejected, stroke,
                             tumor, weather, zoo)
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (plays.track_stats, plays.TRACK_STATS_SQL, ["play_lines"]),
    (plays.play_lines_by_day, plays.PLAY_LINES_BY_DAY_SQL, ["play_lines"]),
    (plays.top_tracks_by_listeners, plays.TOP_TRACKS_BY_LISTENERS_SQL, ["play_lines"]),
    (plays.track_unique_listeners, plays.TRACK_UNIQUE_LISTENERS_SQL, ["play_lines"]),
    (plays.track_shares, plays.TRACK_SHARES_SQL, ["play_lines"]),
    (plays.track_radio_plays, plays.TRACK_RADIO_PLAYS_SQL, ["play_lines"]),
    (plays.track_completed_plays, plays.TRACK_COMPLETED_PLAYS_SQL, ["play_lines"]),
    (plays.track_radio_skips, plays.TRACK_RADIO_SKIPS_SQL, ["play_lines"]),
    (plays.play_records, plays.PLAY_RECORDS_SQL, ["play_lines"]),
    (plays.invalid_play_line_count, plays.INVALID_PLAY_LINE_COUNT_SQL, ["play_lines"]),
    (calls.call_records, calls.CALL_RECORDS_SQL, ["call_lines"]),
    (calls.std_minutes_per_caller, calls.STD_MINUTES_PER_CALLER_SQL, ["call_lines"]),
    (calls.heavy_std_callers, calls.HEAVY_STD_CALLERS_SQL, ["call_lines"]),
    (calls.call_minutes_by_arrival_day, calls.CALL_MINUTES_BY_ARRIVAL_DAY_SQL, ["call_lines"]),
    (calls.peak_concurrent_calls, calls.PEAK_CONCURRENT_CALLS_SQL, ["call_lines"]),
    (calls.overlapping_calls, calls.OVERLAPPING_CALLS_SQL, ["call_lines"]),
    (calls.records_by_sql, calls.RECORDS_BY_SQL_SQL, ["call_lines"]),
    (weather.weather_filled_readings, weather.WEATHER_FILLED_READINGS_SQL, ["weather_lines"]),
    (weather.hot_cold_spells, weather.HOT_COLD_SPELLS_SQL, ["weather_lines"]),
    (weather.weather_records, weather.WEATHER_RECORDS_SQL, ["weather_lines"]),
    (weather.hot_cold_days, weather.HOT_COLD_DAYS_SQL, ["weather_lines"]),
    (weather.hot_cold_days_deduped, weather.HOT_COLD_DAYS_DEDUPED_SQL, ["weather_lines"]),
    (weather.yearly_max_temperature, weather.YEARLY_MAX_TEMPERATURE_SQL, ["weather_lines"]),
    (weather.yearly_max_temperature_unfloored, weather.YEARLY_MAX_TEMPERATURE_UNFLOORED_SQL, ["weather_lines"]),
    (prose.word_count, prose.WORD_COUNT_SQL, ["prose_lines"]),
    (prose.frequent_words_approx, prose.FREQUENT_WORDS_APPROX_SQL, ["prose_lines"]),
    (prose.word_length_histogram, prose.WORD_LENGTH_HISTOGRAM_SQL, ["prose_lines"]),
    (prose.prose_tokens, prose.PROSE_TOKENS_SQL, ["prose_lines"]),
    (patents.patent_pairs, patents.PATENT_PAIRS_SQL, ["patent_lines"]),
    (patents.patent_citation_counts, patents.PATENT_CITATION_COUNTS_SQL, ["patent_lines"]),
    (patents.patent_times_cited, patents.PATENT_TIMES_CITED_SQL, ["patent_lines"]),
    (payroll.payroll_records, payroll.PAYROLL_RECORDS_SQL, ["payroll_lines"]),
    (payroll.employee_pay, payroll.EMPLOYEE_PAY_SQL, ["payroll_lines"]),
    (payroll.average_pay_by_employee, payroll.AVERAGE_PAY_BY_EMPLOYEE_SQL, ["payroll_lines"]),
    (payroll.average_salary_overall, payroll.AVERAGE_SALARY_OVERALL_SQL, ["payroll_lines"]),
    (patients.patient_records, patients.PATIENT_RECORDS_SQL, ["patient_lines"]),
    (patients.redact_patient_records, patients.REDACT_PATIENT_RECORDS_SQL, ["patient_lines"]),
    (rejected.rejected_lines_report, rejected.REJECTED_LINES_REPORT_SQL, list(rejected.READABLE)),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__module__.rsplit(".", 1)[-1] + "." + c[0].__name__
                                                        for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql, tables):
    where = request.getfixturevalue(folder)
    assert_same_rows(job(spark, where).collect(), duck_rows(where, sql, tables))

RECORD_CASES = [
    (diabetes.diabetes_column_means, diabetes.DIABETES_COLUMN_MEANS_SQL, ["diabetes_visits"]),
    (diabetes.diabetes_zero_replacement, diabetes.DIABETES_ZERO_REPLACEMENT_SQL, ["diabetes_visits"]),
    (tumor.tumor_label_index, tumor.TUMOR_LABEL_INDEX_SQL, ["tumor_samples"]),
    (tumor.tumor_naive_bayes, tumor.TUMOR_NAIVE_BAYES_SQL, ["tumor_samples"]),
    (stroke.stroke_class_counts, stroke.STROKE_CLASS_COUNTS_SQL, ["stroke_patients"]),
    (stroke.stroke_work_type_counts, stroke.STROKE_WORK_TYPE_COUNTS_SQL, ["stroke_patients"]),
    (stroke.stroke_gender_share, stroke.STROKE_GENDER_SHARE_SQL, ["stroke_patients"]),
    (stroke.stroke_bmi_mean, stroke.STROKE_BMI_MEAN_SQL, ["stroke_patients"]),
    (stroke.stroke_fill_missing, stroke.STROKE_FILL_MISSING_SQL, ["stroke_patients"]),
    (stroke.stroke_category_index, stroke.STROKE_CATEGORY_INDEX_SQL, ["stroke_patients"]),
    (stroke.stroke_one_hot, stroke.STROKE_ONE_HOT_SQL, ["stroke_patients"]),
    (tumor.tumor_feature_vectors, tumor.TUMOR_FEATURE_VECTORS_SQL, ["tumor_samples"]),
    (zoo.zoo_vector_index, zoo.ZOO_VECTOR_INDEX_SQL, ["zoo_animals"]),
    (stroke.stroke_train_test_split, stroke.STROKE_TRAIN_TEST_SPLIT_SQL, ["stroke_patients"]),
    (absence.absence_aliases, absence.ABSENCE_ALIASES_SQL, ["absence_records"]),
    (absence.absence_confusion_grid, absence.ABSENCE_CONFUSION_GRID_SQL, ["absence_records"]),
    (absence.absence_confusion_matrix, absence.ABSENCE_CONFUSION_MATRIX_SQL, ["absence_records"]),
    (absence.absence_micro_precision_recall, absence.ABSENCE_MICRO_PRECISION_RECALL_SQL, ["absence_records"]),
]


@pytest.mark.parametrize("job,sql,tables", RECORD_CASES,
                         ids=[c[0].__module__.rsplit(".", 1)[-1] + "." + c[0].__name__ for c in RECORD_CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_record_job_matches_sql(spark, request, folder, job, sql, tables):
    where = request.getfixturevalue(folder)
    assert_same_rows(job(spark, where).collect(), duck_rows(where, sql, tables))


def test_work_type_order(spark, mid_dir):
    rows = stroke.stroke_work_type_counts(spark, mid_dir).collect()
    keys = [(-r.work_type_count, r.work_type.encode()) for r in rows]
    assert keys == sorted(keys)
