"""DuckDB reference queries for ``daily_active`` with its default parameters."""

from shoptide.operators.logs_sql import LIVE_ENTRIES_CTE

DAU_STREAM_JOB = f"""
WITH {LIVE_ENTRIES_CTE}
SELECT dt, mid, uid, ar, ch, vc, hr, ts FROM live_entries QUALIFY seq = min(seq) OVER (PARTITION BY dt, mid)"""

DAU_RESUME_FROM_OFFSETS = f"""
WITH {LIVE_ENTRIES_CTE},
positions AS (SELECT * FROM saved_offsets WHERE topic = 'ods_base_log' AND group_id = 'dau_group'),
placed AS (SELECT * FROM live_entries LEFT JOIN positions USING (partition_no)),
done AS (SELECT dt, mid FROM placed WHERE seq < next_seq)
SELECT dt, mid, uid, ar, ch, vc, hr, ts
FROM placed ANTI JOIN done USING (dt, mid)
WHERE seq >= next_seq OR next_seq IS NULL AND arrived_at >= TIMESTAMP '2025-03-05'
QUALIFY seq = min(seq) OVER (PARTITION BY dt, mid)"""

DAU_LOCAL_DAY_CUTOVER = f"""
WITH {LIVE_ENTRIES_CTE},
both_logs AS (
    SELECT mid, uid, ar, ch, vc, ts, 'history' AS origin, ts AS precedence, seq FROM app_log
    WHERE page IS NOT NULL AND page.last_page_id IS NULL AND mid IS NOT NULL
    UNION ALL SELECT mid, uid, ar, ch, vc, ts, 'live', 0, seq FROM live_entries
),
shown AS (
    SELECT *, timezone('Asia/Shanghai', timezone('UTC', try(epoch_ms(ts)))) AS local_time
    FROM both_logs WHERE ts >= 0 AND ts < epoch_ms(TIMESTAMP '9999-12-31 16:00:00')
)
SELECT strftime(local_time, '%Y-%m-%d') AS dt, mid, uid, ar, ch, vc, strftime(local_time, '%H') AS hr, ts, origin
FROM shown QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY origin, precedence, seq) = 1"""

STREAM_DAU_RUNNING_TOTAL = f"""
WITH {LIVE_ENTRIES_CTE},
visits AS (
    SELECT dt, arg_min(hr, seq) AS hr FROM live_entries WHERE arrived_at < dt::DATE + INTERVAL 48 HOUR GROUP BY dt, mid
)
SELECT dt, hr, count(*) AS new_devices, (sum(count(*)) OVER (PARTITION BY dt ORDER BY hr))::BIGINT AS running_total
FROM visits GROUP BY dt, hr"""

STREAM_NEW_DEVICES = f"""
WITH {LIVE_ENTRIES_CTE}
SELECT mid, seq, ts, dt, ch
FROM live_entries ANTI JOIN app_log USING (mid)
QUALIFY seq = min(seq) OVER (PARTITION BY mid)"""
