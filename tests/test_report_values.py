"""Every report on a small set of tables, against values worked out by hand."""

import pytest

from hourbook.plans import jobs
from tests import small_tables

# Per job: which of its rows to compare (all, if none is named) and these rows, dates as text.
EXPECTED = {
    "daily_attainment": (
        None,
        [
            (1, '2024-04-01', 1, 2.0, 1.0, 200.0, 1.0),
            (1, '2024-04-02', 1, 1.0, 4.0, 25.0, -3.0),
            (1, '2024-04-08', 1, 1.0, 0.0, None, 1.0),
            (2, '2024-04-01', 1, 0.5, 1.0, 50.0, -0.5),
            (2, '2024-04-03', 1, 1.5, 1.0, 150.0, 0.5),
        ],
    ),
    "weekly_detail_all": (
        None,
        [
            ('24年14週', ' 数学', 1.5, 1.0, 150.0, 0.5),
            ('24年14週', '国語', 2.0, 1.0, 200.0, 1.0),
            ('24年14週', '数学', 1.0, 4.0, 25.0, -3.0),
            ('24年14週', '音楽', 0.5, 1.0, 50.0, -0.5),
            ('24年15週', '国語', 1.0, 0.0, None, 1.0),
        ],
    ),
    "weekly_total_all": (
        None,
        [
            ('24年14週', 5.0, 7.0, 71.4, -2.0, '合計'),
            ('24年15週', 1.0, 0.0, None, 1.0, '合計'),
        ],
    ),
    "period_total_all": (
        None,
        [
            (' 数学', 1.5, 1.0, 150.0, 0.5),
            ('国語', 2.0, 1.0, 200.0, 1.0),
            ('数学', 1.0, 4.0, 25.0, -3.0),
            ('音楽', 0.5, 1.0, 50.0, -0.5),
        ],
    ),
    "weekly_total_series": (
        None,
        [
            (1, '24年14週', '実績', 3.0, 60.0),
            (1, '24年14週', '目標', 5.0, 60.0),
            (1, '24年15週', '実績', 1.0, None),
            (1, '24年15週', '目標', 0.0, None),
            (2, '24年14週', '実績', 2.0, 100.0),
            (2, '24年14週', '目標', 2.0, 100.0),
        ],
    ),
    "fiscal_variance_series": (
        None,
        [
            (1, '国語', '実績', 3.0, 2.0, '+2.0時間', 1),
            (1, '国語', '目標', 1.0, 2.0, None, 1),
            (1, '数学', '実績', 1.0, -3.0, '-3.0時間', 2),
            (1, '数学', '目標', 4.0, -3.0, None, 2),
            (2, ' 数学', '実績', 1.5, 0.5, '+0.5時間', None),
            (2, ' 数学', '目標', 1.0, 0.5, None, None),
            (2, '音楽', '実績', 0.5, -0.5, '-0.5時間', None),
            (2, '音楽', '目標', 1.0, -0.5, None, None),
        ],
    ),
    "variance_labels": (
        None,
        [
            (1, '24年14週', '国語', 1.0, '+1.0時間'),
            (1, '24年14週', '数学', -3.0, '-3.0時間'),
            (1, '24年15週', '国語', 1.0, '+1.0時間'),
            (2, '24年14週', ' 数学', 0.5, '+0.5時間'),
            (2, '24年14週', '音楽', -0.5, '-0.5時間'),
        ],
    ),
    "category_attributes": (
        None,
        [
            (1, '24年14週', '国語', 2.0, 1.0, 200.0, 1.0, 1, 'Japanese', '#111111'),
            (1, '24年14週', '数学', 1.0, 4.0, 25.0, -3.0, 2, 'Maths', None),
            (1, '24年15週', '国語', 1.0, 0.0, None, 1.0, 1, 'Japanese', '#111111'),
            (2, '24年14週', ' 数学', 1.5, 1.0, 150.0, 0.5, None, None, None),
            (2, '24年14週', '音楽', 0.5, 1.0, 50.0, -0.5, None, None, None),
        ],
    ),
    "sorted_weekly_report": (
        None,
        [
            (1, 1, '24年14週', '国語', 2.0, 1.0, 200.0, 1.0),
            (1, 2, '24年14週', '数学', 1.0, 4.0, 25.0, -3.0),
            (1, 3, '24年15週', '国語', 1.0, 0.0, None, 1.0),
            (2, 1, '24年14週', ' 数学', 1.5, 1.0, 150.0, 0.5),
            (2, 2, '24年14週', '音楽', 0.5, 1.0, 50.0, -0.5),
        ],
    ),
    "cohort_fiscal_attainment": (
        None,
        [
            ('2023-A', ' 数学', 1, 1.5, 1.0, 150.0, 0.5),
            ('2023-A', '国語', 1, 3.0, 1.0, 300.0, 2.0),
            ('2023-A', '数学', 1, 1.0, 4.0, 25.0, -3.0),
            ('2023-A', '音楽', 1, 0.5, 1.0, 50.0, -0.5),
        ],
    ),
    "cohort_weekly_attainment": (
        None,
        [
            ('2023-A', '24年14週', 2, 5.0, 7.0, 71.4, -2.0),
            ('2023-A', '24年15週', 1, 1.0, 0.0, None, 1.0),
        ],
    ),
    "subject_share_by_week": (
        None,
        [
            (1, '24年14週', '国語', 2.0, 3.0, 66.7),
            (1, '24年14週', '数学', 1.0, 3.0, 33.3),
            (1, '24年15週', '国語', 1.0, 1.0, 100.0),
            (2, '24年14週', ' 数学', 1.5, 2.0, 75.0),
            (2, '24年14週', '音楽', 0.5, 2.0, 25.0),
        ],
    ),
    "longest_study_streak": (
        None,
        [
            (1, 3, 2, '2024-04-01', '2024-04-02'),
            (2, 2, 1, '2024-04-01', '2024-04-01'),
        ],
    ),
    "log_dates": (
        None,
        [
            ('2024/04/01 (月)', '2024-04-01', '24年14週'),
            ('2024/04/02 (火)', '2024-04-02', '24年14週'),
            ('2024/04/03 (水)', '2024-04-03', '24年14週'),
            ('2024/04/08 (月)', '2024-04-08', '24年15週'),
            ('2024/4/9 (火)', None, None),
        ],
    ),
    "log_quality_report": (
        None,
        [
            ('bad_date', 1, 1),
            ('ok', 2, 1),
            ('unknown_category', 2, 1),
            ('zero_target', 1, 1),
        ],
    ),
    "unknown_categories": (
        None,
        [
            (' 数学', 1, '数学'),
            ('音楽', 1, None),
        ],
    ),
    "late_entries": (
        None,
        [
            ('24年14週', 4, 0, 0.0, None),
            ('24年15週', 1, 1, 1.0, 12),
        ],
    ),
    "duplicate_deliveries": (
        None,
        [
            (12, 1, 2, 2),
        ],
    ),
    "logged_categories": (
        None,
        [
            (' 数学', 1, 1),
            ('国語', 3, 1),
            ('数学', 1, 1),
            ('音楽', 1, 1),
        ],
    ),
    "learner_activity_span": (
        None,
        [
            (1, '2024-04-01', '2024-04-08', '24/04/01(Mon) ~ 24/04/08(Mon)', 3),
            (2, '2024-04-01', '2024-04-03', '24/04/01(Mon) ~ 24/04/03(Wed)', 2),
        ],
    ),
    "learners_without_schedule": (
        None,
        [
            (2, 'none', None, 2),
        ],
    ),
    "holiday_dates_all_years": (
        None,
        [
            ('2024-04-29', '昭和の日', 1),
        ],
    ),
    "schedule_conflicts": (
        None,
        [
            (1, '2024-04-03', 2, None, 3.0, '2024-03-02 09:00:00'),
        ],
    ),
    "schedule_anchor": (
        None,
        [
            (1, '2024-03-01', '2024-03-01'),
            (3, None, '2024-06-01'),
        ],
    ),
    "schedule_intervals": (
        None,
        [
            (1, '2024-03-01', '2024-04-02', 2.0, 1.0),
            (1, '2024-04-03', None, 2.0, 3.0),
            (3, '2024-06-01', None, 1.0, 0.0),
        ],
    ),
    "change_point_fiscal_years": (
        None,
        [
            (1, '2024-03-01', 2023, '2023-04-01', '2024-03-31'),
            (1, '2024-04-03', 2024, '2024-04-01', '2025-03-31'),
            (3, '2024-06-01', 2024, '2024-04-01', '2025-03-31'),
        ],
    ),
    "calendar_year_totals": (
        None,
        [
            (1, 365, 104, 105, 0, 835.0),
            (3, 365, 104, 105, 61, 216.0),
        ],
    ),
    "upload_weekly_detail": (
        None,
        [
            (1, '24年14週', '国語', 2.0, 1.0, 200.0, 1.0),
            (1, '24年14週', '数学', 3.0, 4.0, 75.0, -1.0),
        ],
    ),
    "upload_log_reconciliation": (
        None,
        [
            (1, '2024-04-01', 1, 2.0, 1, 2.0, 0.0),
            (1, '2024-04-02', 0, 0.0, 1, 1.0, -1.0),
            (1, '2024-04-05', 1, 3.0, 0, 0.0, 3.0),
            (1, '2024-04-08', 0, 0.0, 1, 1.0, -1.0),
            (2, '2024-04-01', 0, 0.0, 1, 0.5, -0.5),
            (2, '2024-04-03', 0, 0.0, 1, 1.5, -1.5),
        ],
    ),
    "weekly_category_maps": (
        None,
        [
            (1, '24年14週', {'国語': 2.0, '数学': 1.0}, {'国語': 1.0, '数学': 4.0}, {'国語': 200.0, '数学': 25.0}),
            (1, '24年15週', {'国語': 1.0}, {'国語': 0.0}, {'国語': None}),
            (2, '24年14週', {'音楽': 0.5, ' 数学': 1.5}, {'音楽': 1.0, ' 数学': 1.0}, {'音楽': 50.0, ' 数学': 150.0}),
        ],
    ),
    "monthly_actual_target_table": (
        None,
        [
            (1, '2024-04-01', '24年14週 実績', ['国語', '数学'], [2.0, 1.0], [200.0, 25.0]),
            (1, '2024-04-01', '24年14週 目標', ['国語', '数学'], [1.0, 4.0], [200.0, 25.0]),
            (1, '2024-04-01', '24年15週 実績', ['国語', '数学'], [1.0, None], [None, None]),
            (1, '2024-04-01', '24年15週 目標', ['国語', '数学'], [0.0, None], [None, None]),
            (2, '2024-04-01', '24年14週 実績', [' 数学', '音楽'], [1.5, 0.5], [150.0, 50.0]),
            (2, '2024-04-01', '24年14週 目標', [' 数学', '音楽'], [1.0, 1.0], [150.0, 50.0]),
        ],
    ),
    "load_holidays": (
        None,
        [
            ('2024-04-29', '昭和の日'),
        ],
    ),
    "load_schedule_changes": (
        None,
        [
            (1, '2024-03-01', 2.0, 1.0, '2024-02-01 09:00:00', 1),
            (1, '2024-04-03', None, 3.0, '2024-03-02 09:00:00', 2),
            (3, '2024-06-01', 1.0, 0.0, '2024-03-02 09:00:00', 1),
        ],
    ),
    "ingest_log_uploads": (
        None,
        [
            (1, 1, 1, '2024-04-01', '2024/04/01 (月)', '国語', 2.0, 1.0),
            (1, 1, 2, '2024-04-05', '2024/04/05 (金)', '数学', 3.0, 4.0),
        ],
    ),
    "ingest_study_log": (
        None,
        [
            (11, 1, 1, '2024-04-01', '国語', 2.0, 1.0, '2024-04-02 09:00:00', '2024-04-02 09:00:00'),
            (11, 2, 1, '2024-04-02', '数学', 1.0, 4.0, '2024-04-02 09:00:00', '2024-04-02 09:00:00'),
            (12, 1, 1, '2024-04-08', '国語', 1.0, 0.0, '2024-04-20 09:00:00', '2024-04-20 09:00:00'),
            (13, 1, 2, '2024-04-01', '音楽', 0.5, 1.0, '2024-04-03 09:00:00', '2024-04-03 09:00:00'),
            (13, 2, 2, '2024-04-03', ' 数学', 1.5, 1.0, '2024-04-03 09:00:00', '2024-04-03 09:00:00'),
        ],
    ),
    "weekly_stacked_series": (
        "learner_id = 2",
        [
            (2, '24年14週', '実績', '24年14週 実績', ' 数学', 1.5, 150.0),
            (2, '24年14週', '実績', '24年14週 実績', '音楽', 0.5, 50.0),
            (2, '24年14週', '目標', '24年14週 目標', ' 数学', 1.0, 150.0),
            (2, '24年14週', '目標', '24年14週 目標', '音楽', 1.0, 50.0),
        ],
    ),
    "period_variance_chart": (
        "learner_id = 1",
        [
            (1, '国語', '実績', 2.0, 1.0, '+1.0時間', 1),
            (1, '国語', '目標', 1.0, 1.0, None, 1),
            (1, '数学', '実績', 1.0, -3.0, '-3.0時間', 2),
            (1, '数学', '目標', 4.0, -3.0, None, 2),
        ],
    ),
    "day_attributes": (
        "date between '2024-04-05' and '2024-04-08'",
        [
            ('2024-04-05', 2024, 5, 'Friday', False),
            ('2024-04-06', 2024, 6, 'Saturday', True),
            ('2024-04-07', 2024, 7, 'Sunday', True),
            ('2024-04-08', 2024, 1, 'Monday', False),
        ],
    ),
    "week_label_days": (
        "date in ('2024-01-01', '2024-01-07', '2024-01-08', '2024-12-31')",
        [
            ('2024-01-01', 2024, 1, '24年01週'),
            ('2024-01-07', 2024, 1, '24年01週'),
            ('2024-01-08', 2024, 2, '24年02週'),
            ('2024-12-31', 2024, 53, '24年53週'),
        ],
    ),
    "change_points_on_days": (
        "date in ('2024-04-03', '2024-06-01')",
        [
            (1, '2024-04-03', 9.0, 9.0, '2024-03-01 09:00:00'),
            (1, '2024-04-03', None, 3.0, '2024-03-02 09:00:00'),
            (1, '2024-06-01', None, None, None),
            (3, '2024-04-03', None, None, None),
            (3, '2024-06-01', 1.0, 0.0, '2024-03-02 09:00:00'),
        ],
    ),
    "daily_plan_gap": (
        "learner_id = 1 and date in ('2024-04-01', '2024-04-06', '2024-04-29')",
        [
            (1, '2024-04-01', False, 2.0, 2.0, 0.0),
            (1, '2024-04-06', True, 3.0, 0.0, -3.0),
            (1, '2024-04-29', True, 3.0, 0.0, -3.0),
        ],
    ),
    "schedule_vs_log_weekly": (
        "learner_id = 1 and week in ('24年14週', '24年15週', '24年18週')",
        [
            (1, '24年14週', 16.0, 3.0, 18.8, -13.0),
            (1, '24年15週', 16.0, 1.0, 6.3, -15.0),
            (1, '24年18週', 17.0, 0.0, 0.0, -17.0),
        ],
    ),
    "weekly_plan_attainment": (
        "learner_id = 1 and week in ('24年14週', '24年15週', '24年18週')",
        [
            (1, '24年14週', 16.0, 5.0, 3.0, 18.8, 60.0),
            (1, '24年15週', 16.0, 0.0, 1.0, 6.3, None),
            (1, '24年18週', 17.0, 0.0, 0.0, 0.0, None),
        ],
    ),
    "study_report": (
        "learner_id = 1",
        [
            (1, 'detail', '24年14週', '国語', 2.0, 1.0, 200.0, 1.0),
            (1, 'detail', '24年14週', '数学', 1.0, 4.0, 25.0, -3.0),
            (1, 'period', None, '国語', 2.0, 1.0, 200.0, 1.0),
            (1, 'period', None, '数学', 1.0, 4.0, 25.0, -3.0),
            (1, 'week', '24年14週', '合計', 3.0, 5.0, 60.0, -2.0),
        ],
    ),
    "target_calendar_by_learner": (
        "learner_id = 3 and date in ('2024-05-31', '2024-06-01', '2024-06-03')",
        [
            (3, '2024-05-31', 'Friday', False, None, None),
            (3, '2024-06-01', 'Saturday', True, '週末', 0.0),
            (3, '2024-06-03', 'Monday', False, None, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return small_tables.write(spark, str(tmp_path_factory.mktemp("tables")))


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_of_report(spark, root, name):
    condition, expected = EXPECTED[name]
    rows = getattr(jobs, f"{name}_job")(spark, root).where(condition or "true").collect()
    shown = [tuple(str(v) if hasattr(v, "isoformat") else v for v in row) for row in rows]
    assert sorted(shown, key=str) == expected
