"""Default dates for the standalone jobs.

They describe one delivery: extracted on the last day of 2024 and loaded overnight into a
warehouse whose reports were last refreshed on 1 December. Jobs that run against a
persistent warehouse take their dates as required arguments instead.
"""

from datetime import date, datetime

EXTRACT_DATE = date(2024, 12, 31)
LOAD_TIME = datetime(2025, 1, 1, 3)
RUN_DATE = LOAD_TIME.date()
WATERMARK = date(2024, 12, 1)
REFRESH_DATES = (date(2024, 7, 1), WATERMARK, RUN_DATE, date(2025, 1, 2))
SOURCES_COMPLETE_SINCE = date(2024, 9, 1)
TRAINING_CUTOFF = date(2024, 7, 1)
INACTIVE_SINCE = date(2023, 1, 1)
CHURN_CUTOFF = date(2024, 9, 1)
