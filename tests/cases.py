"""Small hand-built inputs: two visitors' sessions and conversions.

Made-up rows for the tests: ids, channels and figures are invented.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from touchpoints.sources.tables import CONVERSIONS, SESSION_COSTS, SESSION_SOURCES

SESSIONS = [
    # session_id, user_id, event_date, event_time, channel, holder, closer, impression
    ("s1", "u1", "2023-09-01", "09:00:00", "Search", 0, 0, 0),
    ("s2", "u1", "2023-09-01", "12:00:00", "Email", 1, 0, 0),  # same second as c1
    ("s3", "u1", "2023-09-02", "10:00:00", "Search", 1, 1, 0),
    ("s4", "u1", "2023-09-03", "08:00:00", "Social", 0, 0, 1),  # after every conversion
    ("s5", "u2", "2023-09-02", "11:00:00", "Social", 0, 0, 1),  # visitor never converts
    ("s6", "u3", "2023-09-02", "15:00:00", "Direct", 0, 0, 0),  # ties with s7
    ("s7", "u3", "2023-09-02", "15:00:00", "Email", 0, 1, 0),  # wins the tie
]

COSTS = [("s1", 2.0), ("s3", 3.0), ("s4", None), ("s5", 4.0)]

CONVERSIONS_ROWS = [
    ("c1", "u1", "2023-09-01", "12:00:00", 100.0),
    ("c2", "u1", "2023-09-02", "18:00:00", 50.0),
    ("c3", "u3", "2023-09-02", "16:00:00", 80.0),
    ("c4", "u4", "2023-09-02", "09:00:00", 30.0),  # no session at all
]

# (conversion_id, session_id, conversion flag, native ihc)
EXPECTED_JOURNEYS = [
    ("c1", "s1", 0, 0.3333),
    ("c1", "s2", 1, 0.6667),
    ("c2", "s1", 0, 0.3333),
    ("c2", "s2", 0, 0.1667),
    ("c2", "s3", 1, 0.5),
    ("c3", "s6", 0, 0.5),
    ("c3", "s7", 1, 0.5),
]

# Fixed weights for report tests, independent of any scorer.
SUPPLIED_CREDIT = [
    ("c1", "s1", 0.5),
    ("c1", "s2", 0.5),
    ("c2", "s1", 0.2),
    ("c2", "s2", 0.3),
    ("c2", "s3", 0.5),
    ("c3", "s6", 0.0),
    ("c3", "s7", 1.0),
]

# channel, date, cost, ihc, ihc_revenue, CPO, ROAS (per-attribution cost)
EXPECTED_REPORT = [
    ("Email", "2023-09-01", 0.0, 0.8, 65.0, 0.0, None),
    ("Search", "2023-09-01", 4.0, 0.7, 60.0, 5.714286, 15.0),
    ("Direct", "2023-09-02", 0.0, 0.0, 0.0, None, None),
    ("Email", "2023-09-02", 0.0, 1.0, 80.0, 0.0, None),
    ("Search", "2023-09-02", 3.0, 0.5, 25.0, 6.0, 8.333333),
    ("Social", "2023-09-02", 4.0, 0.0, 0.0, None, 0.0),
    ("Social", "2023-09-03", 0.0, 0.0, 0.0, None, None),
]


def frames(spark: SparkSession, sessions=None, costs=None, conversions=None):
    return (
        spark.createDataFrame(sessions if sessions is not None else SESSIONS, SESSION_SOURCES),
        spark.createDataFrame(costs if costs is not None else COSTS, SESSION_COSTS),
        spark.createDataFrame(conversions if conversions is not None else CONVERSIONS_ROWS, CONVERSIONS),
    )
