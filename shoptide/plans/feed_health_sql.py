"""DuckDB SQL equivalents of the ``feed_health`` plans."""

from shoptide.operators.changes_sql import ENVELOPES_CTE
from shoptide.operators.logs_sql import DECODED_LOG_CTE

LOG_REJECTS = f"""
WITH {DECODED_LOG_CTE}
SELECT seq, partition_no, reason, payload FROM decoded WHERE reason IS NOT NULL"""

CHANGE_FEED_AUDIT = f"""
WITH {ENVELOPES_CTE},
classified AS (
    SELECT *, CASE WHEN unreadable THEN 'unreadable'
                   WHEN coalesce(len(data), 0) = 0 THEN 'no_rows'
                   WHEN table_name IS NULL OR coalesce(change_type, '') = '' OR coalesce(len(key_names), 0) = 0
                       THEN 'bad_envelope'
                   WHEN table_name IN ('order_info', 'order_detail', 'payment_info') THEN 'fact'
                   WHEN table_name IN ('user_info', 'base_province') THEN 'dimension'
                   ELSE 'ignored' END AS outcome,
           len([1 FOR cells IN data IF regexp_full_match(cells[key_names[1]], '[0-9]{{1,18}}')]) AS keyed
    FROM envelopes
)
SELECT table_name, change_type, outcome, count(*) AS envelopes, coalesce(sum(len(data)), 0)::BIGINT AS data_rows,
       sum(CASE WHEN outcome IN ('fact', 'dimension') THEN len(data) - keyed ELSE 0 END)::BIGINT AS keyless_rows
FROM classified
GROUP BY table_name, change_type, outcome"""

CONSUMER_PROGRESS = """
WITH records AS (
    SELECT 'ods_base_log' AS topic, partition_no, seq FROM ods_base_log
    UNION ALL SELECT 'ods_base_db', partition_no, seq FROM ods_base_db
)
SELECT topic, group_id, partition_no, next_seq, count(*) FILTER (seq < next_seq) AS done,
       count(*) FILTER (seq >= next_seq) AS pending, min(seq) FILTER (seq >= next_seq) AS first_pending_seq,
       greatest(max(seq) + 1, next_seq) AS commit_seq
FROM saved_offsets LEFT JOIN records USING (topic, partition_no)
GROUP BY topic, group_id, partition_no, next_seq"""
