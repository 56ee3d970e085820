"""Small delivered CSV files as feed line rows, made up for the tests."""

from __future__ import annotations

import datetime

from canopy.sources.tables import COST_FEED

UTC = datetime.timezone.utc
HEADER = "id,date,amount,costcenterid,description"


def at(day: int, hour: int = 0) -> datetime.datetime:
    return datetime.datetime(2025, 7, day, hour, 0, 0, tzinfo=UTC)


# (file_name, loaded_at, lines); the invented bookings exercise quoting, CRLF and bad values.
DELIVERIES = [
    ("f1.csv", at(1), ["﻿" + HEADER + "\r", 'N1,2025-06-30,10.50,A,"Split, see ""7"""\r',
                       "N2,2025-07-01,-3,A,\r", "N3,,,B,plain"]),
    ("f2.csv", at(2), [HEADER, "N4,2025-02-30,1.00,A,bad day"]),
    ("f3.csv", at(3), [HEADER, "N5,2025-07-02,n/a,A,bad amount", "N6,2025-07-02,1,A,fine"]),
    ("f4.csv", at(4), [HEADER, "N7,2025-07-03,2.25,B,x"]),
    ("f4.csv", at(5), [HEADER, "N7,2025-07-03,2.25,B,x"]),
    ("f5.csv", at(6), [HEADER, "N8,03.07.2025,1.00,A,x", "N9,2025-07-03,1,5,A,x", "N10,2025-07-03"]),
    ("f6.csv", at(7), [HEADER]),
    ("f7.csv", at(8), [HEADER, "N11,2023-01-31,1.234,A,x", "N12,2024-02-29,0.99,A,leap"]),
]

EXPECTED_LOADED = {("f1.csv", 2), ("f1.csv", 3), ("f1.csv", 4), ("f4.csv", 2)}
EXPECTED_FAILING = {("f2.csv", 2), ("f3.csv", 2), ("f5.csv", 2), ("f5.csv", 3), ("f5.csv", 4),
                    ("f7.csv", 2)}


def feed_rows(deliveries=DELIVERIES):
    return [(name, i + 1, line, ts) for name, ts, lines in deliveries for i, line in enumerate(lines)]


def feed_frame(spark, deliveries=DELIVERIES):
    return spark.createDataFrame(feed_rows(deliveries), COST_FEED)
