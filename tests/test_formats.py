"""Tests for phone number, email address and date standardization, using synthetic data."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tablelens.functions.formats import (
    standardize_date,
    standardize_email,
    standardize_phone,
)
from tests.compare import collect_rows
from tests.sessions import settings

PHONES = {
    "(91) 9876543210, 2362": "+919876543210 Ext 2362",
    "+1 (743) 555-0124": "+17435550124",
    "555.0100 EXTN. 7": "+5550100 Ext 7",
    "555-0100 extension 9": "+5550100 Ext 9",
    "555-0100 x12": "+555010012",
    "555-0100, ext 4": "+5550100",
    "1,2,3": "+1 Ext 2",
    "call next 5": "+ Ext 5",
    "٠١٢ ５½²": "+٠١٢５",
    "abc": "+",
    "": "+",
    None: None,
}
EMAILS = {
    "ann AT example.org": "ann@example.org",
    "cy \N{EM SPACE}at\n example": "cy@example.com",
    "di@example": "di@example.com",
    "di@example\n": "di@example\n.com",
    "a at b at c.org": "a@b@c.org.com",
    "a at at b": "a@at b.com",
    "x@@y": "x@@y",
    " Bob@Example.com ": " Bob@Example.com ",
    "cat attic": "cat attic",
    "ed@": "ed@",
    "": "",
    None: None,
}
MARCH_FOURTH_VARIANTS = (
    *(
        "2021-03-04",
        "2021/3/4",
        "03/04/2021",
        "3-4-21",
        "20210304",
        "Mar 4, 2021",
        "4 MARCH 2021",
    ),
    *(
        "  2021-3-4 ",
        "2021-03-04 23:30:00",
        "2021-03-04T23:30:00-05:00",
        "2021-03-04T0:0:0Z",
    ),
)
INVALID_DATES = (
    *(
        "2021-02-30",
        "1900-02-29",
        "0000-01-01",
        "13/13/2021",
        "0/4/2021",
        "3/4/21",
        "3-4-2021",
        "2021034",
    ),
    *(
        "May 2021",
        "Sept 4, 2021",
        "2021-03-04 24:00:00",
        "2021-03-04 23:30",
        "2021-03-04\n",
        "２０２１-03-04",
    ),
    *("junk", "", None),
)
DATES = (
    dict.fromkeys(MARCH_FOURTH_VARIANTS, "2021-03-04")
    | dict.fromkeys(INVALID_DATES)
    | {
        "13/04/2021": "2021-04-13",
        "13-4-68": "2068-04-13",
        "3-4-69": "1969-03-04",
        "2-29-00": "2000-02-29",
    }
    | {"1582-10-10": "1582-10-10", "0099-1-1": "0099-01-01"}
)


def apply_rewrite(table, texts, rewrite):
    return dict(
        collect_rows(
            table("text string", [(text,) for text in texts]).select(
                "text", rewrite(F.col("text"))
            )
        )
    )


@pytest.mark.parametrize(
    ("rewrite", "expected"),
    [
        (standardize_phone, PHONES),
        (standardize_email, EMAILS),
        (standardize_date, DATES),
    ],
)
def test_standardizes_example_values(table, rewrite, expected):
    assert apply_rewrite(table, expected, rewrite) == expected


def test_leap_year_dates_round_trip_in_unambiguous_formats(spark, table):
    days = [date(2012, 1, 1) + timedelta(offset) for offset in range(-3, 366)]
    date_formats = (
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%m-%d-%y",
        "%B %d, %Y",
        "%d %b %Y",
        "%Y%m%d",
    )
    expected = {
        day.strftime(date_format): day.isoformat()
        for day in days
        for date_format in date_formats
    }
    # Samoa skipped 30 December 2011, and the EXCEPTION policy raises on input only the legacy parser accepts.
    with settings(
        spark,
        **{
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
        }
    ):
        assert apply_rewrite(table, expected, standardize_date) == expected


def test_standardize_date_accepts_custom_formats(table):
    actual = apply_rewrite(
        table,
        ["4.3.2021", "2021-03-04"],
        lambda text: standardize_date(text, [r"{day}\.{month}\.{year}"]),
    )
    assert actual == {"4.3.2021": "2021-03-04", "2021-03-04": None}
