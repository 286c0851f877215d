"""Every job with a DuckDB statement of its result agrees with it, on the
regular sample and on the sample with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from compare import differences
from tillroll.plans import jobs
from tillroll.plans.sql_statements import available, sql_for

NAMES = [n for n in available() if hasattr(jobs, n)]


def test_every_statement_has_a_job():
    assert NAMES and len(NAMES) == len(available())


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_sample(spark, sf001, name):
    assert differences(getattr(jobs, name)(spark, sf001), sf001, sql_for(name)) is None


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_odd_rows(spark, odd, name):
    assert differences(getattr(jobs, name)(spark, odd), odd, sql_for(name)) is None


ORDERED = ["stores_by_country", "staff_by_country", "sales_by_month", "top_year_months",
           "online_vs_offline", "sales_share_by_store_type", "country_store_type_sales",
           "avg_time_between_sales", "busiest_sale_days", "top_localities"]
