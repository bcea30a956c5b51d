"""DuckDB CTEs for the dashboard lookback windows."""

# ``windows``: one row per window length (``days``). ``window_days``: one row per ``day`` in each window.
WINDOWS_CTE = """
windows AS (SELECT unnest([1, 7, 30]) AS days),
window_days AS (SELECT days, DATE '2025-02-27' - unnest(range(days))::INT AS day FROM windows)"""
