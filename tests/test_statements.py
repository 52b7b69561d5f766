"""Each job with a DuckDB statement of its result is compared with it, on the regular tables
and on the copy holding NULLs, repeated rows and repeated keys."""

import os

import pytest

from quarry.jobs import cleaning, epidemic, io, music, quality, warehouse
from tests.compare import assert_same, duck

PAIRS = [
    (epidemic.doubling_time_job, epidemic.DOUBLING_TIME_SQL),
    (epidemic.moving_averages_job, epidemic.MOVING_AVERAGES_SQL),
    (epidemic.per_million_rates_job, epidemic.PER_MILLION_RATES_SQL),
    (epidemic.outcome_rates_job, epidemic.OUTCOME_RATES_SQL),
    (epidemic.epidemic_features_job, epidemic.EPIDEMIC_FEATURES_SQL),
    (epidemic.daily_new_cases_job, epidemic.DAILY_NEW_CASES_SQL),
    (epidemic.case_report_latency_job, epidemic.CASE_REPORT_LATENCY_SQL),
    (epidemic.country_daily_totals_job, epidemic.COUNTRY_DAILY_TOTALS_SQL),
    (epidemic.interpolate_case_gaps_job, epidemic.INTERPOLATE_CASE_GAPS_SQL),
    (epidemic.forward_fill_report_dates_job, epidemic.FORWARD_FILL_REPORT_DATES_SQL),
    (io.upsert_case_reports_job, epidemic.CURRENT_CASE_TABLE_SQL),
    (io.stream_case_upserts_job, epidemic.CURRENT_CASE_TABLE_SQL),
    (cleaning.fill_numeric_job, cleaning.FILL_NUMERIC_MEAN_SQL),
    (cleaning.fill_categorical_job, cleaning.FILL_CATEGORICAL_UNKNOWN_SQL),
    (cleaning.clip_outliers_tukey_job, cleaning.CLIP_OUTLIERS_TUKEY_SQL),
    (cleaning.null_outliers_zscore_job, cleaning.NULL_OUTLIERS_ZSCORE_SQL),
    (cleaning.correct_case_counts_job, cleaning.CORRECT_CASE_COUNTS_SQL),
    (cleaning.dedup_rows_job, cleaning.DEDUP_ROWS_SQL),
    (quality.check_dates_job, quality.CHECK_DATES_SQL),
    (quality.check_ranges_job, quality.CHECK_RANGES_SQL),
    (quality.check_completeness_job, quality.CHECK_COMPLETENESS_SQL),
    (quality.check_uniqueness_job, quality.CHECK_UNIQUENESS_SQL),
    (quality.check_domain_rules_job, quality.CHECK_DOMAIN_RULES_SQL),
    (quality.check_unique_keys_job, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_contract_quarantine_job, quality.CHECK_CONTRACT_QUARANTINE_SQL),
    (quality.profile_delta_job, quality.PROFILE_DELTA_SQL),
    (quality.quality_profile_job, quality.QUALITY_PROFILE_SQL),
    (quality.detect_date_columns_job, quality.DETECT_DATE_COLUMNS_SQL),
    (io.csv_round_trip_job, io.CSV_ROUND_TRIP_SQL),
    (io.json_round_trip_job, io.JSON_ROUND_TRIP_SQL),
    (warehouse.country_code_lookup_job, warehouse.COUNTRY_CODE_LOOKUP_SQL),
    (warehouse.unpivot_series_job, warehouse.UNPIVOT_SERIES_SQL),
    (warehouse.merge_metrics_job, warehouse.MERGE_METRICS_SQL),
    (warehouse.load_cases_from_wide_job, warehouse.LOAD_CASES_FROM_WIDE_SQL),
    (music.clean_track_stats_job, music.CLEAN_TRACK_STATS_SQL),
    (music.split_featuring_job, music.SPLIT_FEATURING_SQL),
    (music.clean_chart_rows_job, music.CLEAN_CHART_ROWS_SQL),
    (music.chart_features_job, music.CHART_FEATURES_SQL),
    (music.listening_features_job, music.LISTENING_FEATURES_SQL),
    (music.distinct_tracks_job, music.DISTINCT_TRACKS_SQL),
    (music.top_tags_job, music.TOP_TAGS_SQL),
    (music.chart_week_coverage_job, music.CHART_WEEK_COVERAGE_SQL),
    (music.chart_runs_job, music.CHART_RUNS_SQL),
    (music.lookup_coverage_job, music.LOOKUP_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_equals_statement(spark, job, sql, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_same(job(spark, folder), duck(folder, sql))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_weekly_growth_equals_statement(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    assert_same(epidemic.country_weekly_growth_job(spark, folder), duck(folder, epidemic.COUNTRY_WEEKLY_GROWTH_SQL))


def test_artist_summary_equals_direct_count(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = music.clean_chart_rows_job(spark, folder).collect()
    want = {}
    for r in rows:
        s = want.setdefault(r.artist_main, {"weeks": set(), "entries": 0, "best": None, "titles": set(), "dates": []})
        s["weeks"].add((r.chart_name, r.chart_date))
        s["entries"] += 1
        s["best"] = r.rank if s["best"] is None else min(s["best"], r.rank)
        s["titles"].add(r.title)
        s["dates"].append(r.chart_date)
    got = {r.artist_main: r for r in music.artist_chart_summary_job(spark, folder).collect()}
    assert set(got) == set(want)
    for a, s in want.items():
        g = got[a]
        assert (g.chart_weeks, g.entries, g.best_rank, g.tracks) == (len(s["weeks"]), s["entries"], s["best"], len(s["titles"]))
        assert (g.first_week, g.last_week) == (min(s["dates"]), max(s["dates"]))
