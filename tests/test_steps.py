"""Single-step jobs agree with the cleaners and the quarantine list."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.plans import jobs, steps
from tillroll.plans.star import RawTables


def _rejected(spark, folder, table, reason):
    return (jobs.rejected_rows(spark, folder)
            .where((F.col("table_name") == table) & (F.col("reason") == reason)).count())


def test_row_steps_match_the_cleaners(spark, sf001):
    raw = RawTables(spark, sf001)
    assert steps.users_without_empty_rows(spark, sf001).count() == \
        raw.users.count() - _rejected(spark, sf001, S.USERS, "empty")
    assert steps.users_with_complete_rows(spark, sf001).count() == \
        jobs.clean_users(spark, sf001).count()
    assert steps.unmarked_stores(spark, sf001).count() == \
        raw.stores.count() - _rejected(spark, sf001, S.STORES, "junk_marker")


def test_numbered_cards_cover_every_row_once(spark, sf001):
    numbered = steps.numbered_cards(spark, sf001)
    n = numbered.count()
    assert numbered.agg(F.min("index"), F.max("index"), F.countDistinct("index")).first() == \
        (0, n - 1, n)
    kept = {r["index"] for r in jobs.clean_cards(spark, sf001).select("index").collect()}
    assert kept <= set(range(n))


def test_text_steps_leave_no_stray_characters(spark, sf001):
    stripped = steps.stripped_text(spark, sf001)
    assert stripped.where(F.col("after").contains("?") | F.col("after").contains("£")).count() == 0
    assert stripped.where((F.col("column_name") == "staff_numbers")
                          & F.col("after").rlike("[A-Za-z]")).count() == 0
    digits = steps.numeric_card_numbers(spark, sf001)
    assert digits.where(F.col("digits").isNotNull() & ~F.col("digits").rlike("^[0-9]+$")).count() == 0
    codes = steps.fixed_codes(spark, sf001)
    assert codes.where(F.col("after").isin("GGB", "eeEurope", "eeAmerica")).count() == 0
    nulled = steps.nullify_store_sentinels(spark, sf001)
    assert nulled.where(F.exists(F.array(*S.STORE_COLUMNS),
                                 lambda v: v.isin("NULL", "N/A"))).count() == 0
    assert "card_number_expiry_date" not in steps.split_card_columns(spark, sf001).columns
