from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, make_date, overlay, sequence, when

from cartlake.functions.times import (
    ISO_8601,
    TimeRange,
    day_label,
    hour_label,
    parse_time,
    week_start,
)
from tests.comparison import collect_rows

VALID_TIMESTAMPS = {
    "2024-01-05T14:22:46.669795": datetime(2024, 1, 5, 14, 22, 46, 669795),
    "2024-01-05 14:22:46": datetime(2024, 1, 5, 14, 22, 46),
    "  2024-01-05 ": datetime(2024, 1, 5),
    "2024-01-05T23:59:59.999999999": datetime(2024, 1, 5, 23, 59, 59, 999999),
    "2024-01-05T14:22:46.5Z": datetime(2024, 1, 5, 14, 22, 46, 500000),
    "2024-01-05T02:00:00+05:30": datetime(2024, 1, 4, 20, 30),
    "2024-01-05T12:00:00-18:00": datetime(2024, 1, 6, 6),
    "2024-02-29": datetime(2024, 2, 29),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "1969-12-31T23:59:59.9999999": datetime(1969, 12, 31, 23, 59, 59, 999999),
    "1582-10-10": datetime(1582, 10, 10),
    "9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "14:22:46",
    "T14:22:46",
    "1704098587579",
    "2024",
    "05/01/2024 02:01:37",
    "2024-1-5",
    "2023-02-29",
    "0000-01-01",
    "2024-01-05Z",
    "2024-01-05T",
    "2024-01-05T14:22",
    "2024-01-05t14:22:46",
    "2024-01-05  14:22:46",
    "2024-01-05T24:00:00",
    "2024-01-05T14:22:60",
    "2024-01-05T14:22:46.",
    "2024-01-05T14:22:46.1234567890",
    "2024-01-05T14:22:46+18:01",
    "2024-01-05T14:22:46+05:60",
    "2024-01-05T14:22:46+0530",
    "2024-01-05T14:22:46 UTC",
    "2024-01-05T14:22:46.669UTC",
    "2024-01-05\n",
    "\t2024-01-05",
    "２０２４-01-05",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_time_accepts_only_iso_8601(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    df = spark.createDataFrame(
        [(text,) for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]], "text string"
    )
    assert dict(
        collect_rows(df.select("text", parse_time("text")))
    ) == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


def test_parse_time_fast_path_matches_regex_validation(spark):
    df = spark.createDataFrame([("2004-01-05T14:22:46.669795",)], "text string")
    for _ in range(2):
        position = explode(sequence(lit(1), lit(26)))
        char = explode(lit(list("09 \t+-:.TZe")))
        df = df.withColumn("place", position).withColumn("letter", char)
        df = df.select(overlay("text", "letter", "place").alias("text"))
    expected_time = when(col("text").rlike(ISO_8601), col("text").try_cast("timestamp"))
    assert collect_rows(df.filter(~parse_time("text").eqNullSafe(expected_time))) == []


def test_labels_use_utc_and_support_pre_epoch_timestamps(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    df = spark.createDataFrame(
        [("1969-12-31T23:59:59.5",), ("2024-01-07T23:59:59",), ("2024-01-08",)],
        "t string",
    )
    time = parse_time("t")
    assert collect_rows(
        df.select(day_label(time), hour_label(time), day_label(week_start(time)))
    ) == [
        ("1969-12-31", "1969-12-31 23:00:00", "1969-12-29"),
        ("2024-01-07", "2024-01-07 23:00:00", "2024-01-01"),
        ("2024-01-08", "2024-01-08 00:00:00", "2024-01-08"),
    ]


def test_time_range_ending_at_midnight_excludes_end_date(spark):
    days_df = spark.range(1, 5).select(make_date(lit(2024), lit(1), "id").alias("day"))
    time_range = TimeRange(datetime(2024, 1, 2, 18), datetime(2024, 1, 4, tzinfo=UTC))
    assert collect_rows(days_df.filter(time_range.touches_date("day"))) == [
        (date(2024, 1, 2),),
        (date(2024, 1, 3),),
    ]


def test_time_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        TimeRange(datetime(2024, 1, 2), datetime(2024, 1, 1))
