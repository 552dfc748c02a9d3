"""Test birth date parsing, age calculation and upcoming birthdays."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from kithgraph.functions.dates import AgeRule, age_on, parse_birth_date
from kithgraph.plans.demographics import upcoming_friend_birthdays
from tests.support import frame, to_sorted_rows, write_inputs


@pytest.mark.parametrize(
    ("born", "as_of", "by_calendar", "a_month_late"),
    [
        ("8/27/1970", "2016-10-21", 46, 46),
        ("9/21/1991", "2016-10-21", 25, 25),
        ("9/22/1991", "2016-10-21", 25, 24),
        ("10/21/1990", "2016-10-21", 26, 25),
        ("10/22/1990", "2016-10-21", 25, 25),
        ("12/1/1980", "2016-12-31", 36, 35),
        ("12/15/1980", "2017-01-01", 36, 36),
        ("1/1/2000", "2017-01-31", 17, 16),
        ("2/29/2000", "2017-02-28", 16, 16),
        ("2/29/2000", "2017-03-01", 17, 16),
        ("10/22/2016", "2016-10-21", -1, -1),
    ],
)
def test_calculates_age_under_both_rules(spark, born, as_of, by_calendar, a_month_late):
    birth_date = parse_birth_date(lit(born))
    as_of_date = date.fromisoformat(as_of)
    ages_df = spark.range(1).select(
        *[age_on(birth_date, as_of_date, rule) for rule in AgeRule]
    )
    assert tuple(ages_df.first()) == (by_calendar, a_month_late)


def test_parses_only_valid_dates_in_exact_format(spark):
    valid_dates = {
        "01/02/1970": date(1970, 1, 2),
        "2/29/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date.min,
        "12/31/9999": date.max,
    }
    invalid_dates = [
        "2/29/1900",
        "13/1/1970",
        "0/1/1970",
        "1/0/1970",
        "1/1/0000",
        "1/1/70",
        "001/1/1970",
    ]
    invalid_dates += [
        "1970-01-02",
        " 1/1/1970",
        "1/1/1970 ",
        "1/1/1970 ",
        "١/١/١٩٧٠",
        "1970",
        "",
    ]
    texts_df = frame(
        spark, [(text,) for text in [*valid_dates, *invalid_dates]], "text string"
    )
    parsed = dict(
        to_sorted_rows(texts_df.select("text", parse_birth_date(col("text"))))
    )
    assert parsed == valid_dates | dict.fromkeys(invalid_dates)


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2016, 12, 28), [(2, date(2016, 12, 28), 36), (3, date(2017, 1, 3), 27)]),
        (date(2017, 2, 27), [(5, date(2017, 3, 1), 17)]),
        (date(2020, 2, 27), [(5, date(2020, 2, 29), 20)]),
    ],
)
def test_upcoming_birthdays_handle_year_boundary_and_leap_day(
    spark, tmp_path, as_of, expected
):
    birth_dates = {2: "12/28/1980", 3: "1/3/1990", 4: "1/4/1990", 5: "2/29/2000"}
    data_dir = write_inputs(
        tmp_path,
        adjacency_lines=[(1, "1\t2,3,4,5")],
        profile_lines=[
            (user, f"{user},,,,,,,,,{birth_date}")
            for user, birth_date in birth_dates.items()
        ],
    )
    result_df = upcoming_friend_birthdays(spark, data_dir, as_of=as_of)
    assert (
        to_sorted_rows(result_df.select("friend_id", "birthday", "turns")) == expected
    )
