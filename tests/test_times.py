from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelpulse.functions.times import epoch_ms, floor_to, iso_utc, utc_date
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    create_dataframe,
    create_session,
)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_iso_utc_and_utc_date_ignore_session_time_zone(spark, zone):
    session = create_session(spark, {"spark.sql.session.timeZone": zone})
    new_york_dst_gap_ms = epoch_ms("2025-03-09T02:30:00.007Z")
    timestamps_ms = [
        0,
        -1,
        999,
        new_york_dst_gap_ms,
        epoch_ms("1600-01-01T00:00Z"),
        epoch_ms("9999-12-31T23:59:59.999Z"),
    ]
    formatted_df = create_dataframe(
        session, [(ms,) for ms in timestamps_ms], "ms bigint"
    ).select("ms", iso_utc(col("ms")))
    assert_same_rows(
        formatted_df, [(ms, f"{np.datetime64(ms, 'ms')}Z") for ms in timestamps_ms]
    )
    dates_df = create_dataframe(
        session, [(timestamp_at(-0.000001),), (timestamp_at(0),)], "time timestamp"
    ).select(utc_date(col("time")))
    assert_same_rows(dates_df, [(date(2025, 3, 16),), (date(2025, 3, 17),)])


def test_extreme_epoch_values_do_not_raise(spark):
    timestamps_df = create_dataframe(
        spark, [(-(2**63),), (2**63 - 1,), (-1,)], "ms bigint"
    )
    assert_same_rows(
        timestamps_df.select(iso_utc(col("ms")), floor_to(col("ms"), 10)),
        [
            (str(-(2**63)), None),
            (str(2**63 - 1), 2**63 - 8),
            ("1969-12-31T23:59:59.999Z", -10),
        ],
    )


def test_epoch_ms_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        epoch_ms("2025-03-13T00:00")
