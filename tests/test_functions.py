"""Tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptide.functions.keys import id_block, row_key
from shoptide.functions.labels import age_band, gender_label
from shoptide.functions.parsing import as_integer, as_number, is_finite
from shoptide.functions.text import (
    highlight,
    tokenize_keyword,
    might_contain_term,
    terms,
)
from shoptide.functions.times import (
    age_on,
    as_date,
    day_of,
    epoch_ms_of,
    floor_div,
    utc_date_string,
    utc_hour,
)
from shoptide.operators.periods import Period
from tests.support import evaluate


def assert_maps(spark, column_fn, expected: dict, data_type: str = "STRING") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_row_keys_are_padded_reversed_and_never_truncated(spark):
    assert_maps(
        spark,
        row_key,
        {105: "5010000000", 0: "0000000000", 12345678901: "10987654321"},
        "BIGINT",
    )


def test_adjacent_ids_map_to_same_block(spark):
    assert_maps(
        spark, id_block, {0: 0, 2**22 - 1: 0, 2**22: 1, 2**32: 0, -1: 1023}, "BIGINT"
    )


def test_date_and_hour_use_utc(spark):
    def format_date_hour(ts):
        return F.concat_ws(" ", utc_date_string(ts), utc_hour(ts))

    expected = {
        1614823199999: "2021-03-04 01",
        1614823200000: "2021-03-04 02",
        253402300799999: "9999-12-31 23",
    }
    assert_maps(spark, format_date_hour, expected, "BIGINT")


def test_floor_div_rounds_down_without_precision_loss(spark):
    assert_maps(
        spark,
        lambda n: floor_div(n, 10),
        {-1: -1, -10: -1, 9: 0, 2**62 + 5: (2**62 + 5) // 10},
        "BIGINT",
    )


def test_parses_only_complete_valid_timestamps(spark):
    invalid_timestamps = [
        "2025-02-29 00:00:00",
        "2025-02-22",
        "2025-02-22 24:00:00",
        "2025-02-22 10:00:00\n",
        "",
        None,
    ]
    assert_maps(
        spark,
        day_of,
        {"2024-02-29 23:59:59": "2024-02-29", **dict.fromkeys(invalid_timestamps)},
    )
    assert_maps(
        spark,
        epoch_ms_of,
        {"1970-01-01 00:00:01": 1000, **dict.fromkeys(invalid_timestamps)},
    )


def test_leap_day_birthday_increments_age_on_march_first(spark):
    ages = {
        "2000-02-29": 0,
        "2000-02-28": 1,
        "2001-02-28": 0,
        "2001-03-01": None,
        "1999-02-29": None,
        "x": None,
    }
    assert_maps(spark, lambda birthday: age_on(birthday, date(2001, 2, 28)), ages)
    assert_maps(
        spark, lambda birthday: age_on(birthday, date(2001, 3, 1)), {"2000-02-29": 1}
    )


@pytest.mark.parametrize(
    "text", ["2025-02-30", "20250222", "2025-2-22", "yesterday", "", None]
)
def test_as_date_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        as_date(text)


@pytest.mark.parametrize("days", [None, 0, -3, [], [None]])
def test_missing_or_non_positive_days_default_to_seven(days):
    assert Period.of("2025-02-28", days) == Period(date(2025, 2, 28), (7,))


def test_period_spans_year_boundary():
    assert Period.of("2026-01-03", 7).first_day == date(2025, 12, 27)


def test_parses_numeric_strings(spark):
    assert_maps(
        spark,
        as_integer,
        {"-7": -7, "007": 7, "1.0": None, " 1": None, "9" * 19: None, "": None},
    )
    assert_maps(
        spark,
        as_number,
        {"1.50": 1.5, "-2e1": -20.0, "NaN": None, "1d": None, "": None},
    )
    assert evaluate(spark, is_finite, [1.0, float("nan"), float("-inf")], "DOUBLE") == [
        True,
        False,
        False,
    ]


def test_gender_and_age_band_labels(spark):
    assert_maps(spark, gender_label, {"M": "男", "F": "女", "m": "女", None: "女"})
    assert_maps(
        spark,
        age_band,
        {
            19: "20岁以下",
            20: "20岁至29岁",
            29: "20岁至29岁",
            30: "30岁以上",
            None: None,
        },
        "INT",
    )


def test_tokenizes_into_single_han_characters_and_alphanumeric_runs(spark):
    expected = {
        "PRO+ 手机壳 8GB": ["pro", "手", "机", "壳", "8gb"],
        "Café棕_x": ["café", "棕", "x"],
        "Ｐｒｏ🎁𠮷": ["ｐｒｏ", "𠮷"],
        "+": [],
        None: [],
    }
    assert_maps(spark, terms, expected)
    assert (
        tokenize_keyword(spark, "机 PRO 手pro")
        == tokenize_keyword(spark, "Pro 手机")
        == ["pro", "手", "机"]
    )


@pytest.mark.parametrize("name", ["ΟΔΟΣ.Α", "5K PRO", "İstanbul 手机", "STRAẞE 8"])
def test_term_prefilter_has_no_false_negatives(spark, name):
    search_terms = tokenize_keyword(spark, name)
    (matches,) = evaluate(
        spark,
        lambda text: F.array(
            *[might_contain_term(text, term) for term in search_terms]
        ),
        [name],
    )
    assert all(matches)


def test_highlight_marks_whole_terms_and_preserves_other_text(spark):
    expected = {
        "PRO+ 手机壳 Prolite\n<b>$1": "<em>PRO</em>+ <em>手</em><em>机</em>壳 Prolite\n<b>$1",
        "": "",
        None: None,
    }
    assert_maps(spark, lambda name: highlight(name, ["pro", "手", "机"]), expected)
