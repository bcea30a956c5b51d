"""Default parameters for jobs and reports."""

from datetime import date

# Reference date for computing ages. Report windows end on the previous day.
AS_OF = date(2025, 2, 28)

# The shop's local time zone. A cutover migrates the daily active table to dates in this zone.
SHOP_TIMEZONE = "Asia/Shanghai"

# Device timestamps outside this range (end exclusive) are invalid, and their views are excluded from reports.
VALID_DATE_START = date(2025, 1, 1)
VALID_DATE_END = date(2026, 1, 1)

# Start of the historical data, training cutoff (exclusive), and prediction horizon.
HISTORY_START = date(2025, 1, 17)
TRAINING_CUTOFF = date(2025, 2, 21)
HORIZON_DAYS = 7

# Dashboard date ranges in days, bars per chart, and page size.
REPORT_WINDOW_DAYS = (1, 7, 30)
CHART_BARS = 7
PAGE_SIZE = 20

# Parameters for the dashboard's initial queries.
LIVE_DATE = date(2025, 3, 3)
SEARCH_DATE = date(2025, 2, 22)
SEARCH_KEYWORD = "Pro 手机"

# Maximum arrival gap between an order and an order line for the streaming join to match them.
MATCH_WINDOW_SECONDS = 600
