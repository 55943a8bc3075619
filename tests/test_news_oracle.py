"""News jobs against independently written DuckDB SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from quayside.plans import news
from tests.compare import assert_same_rows

CASES = [
    (news.port_disruption_score_job, news.PORT_DISRUPTION_SCORE_SQL),
    (news.theme_daily_counts_job, news.THEME_DAILY_COUNTS_SQL),
    (news.theme_series_filled_job, news.THEME_SERIES_FILLED_SQL),
    (news.theme_growth_job, news.THEME_GROWTH_SQL),
    (news.score_two_back_job, news.SCORE_TWO_BACK_SQL),
    (news.port_status_levels_job, news.PORT_STATUS_LEVELS_SQL),
    (news.packed_field_check_job, news.PACKED_FIELD_CHECK_SQL),
    (news.page_fetch_list_job, news.PAGE_FETCH_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), tables, sql)


def test_report_rows_match_sql(spark, sf001):
    assert_same_rows(news.report_rows(spark, sf001), sf001, news.NEWS_WEIGHTED_REPORT_SQL)
