"""Expected results of the `upkeep` queries, in DuckDB SQL."""

from pastward.plans.common_sql import VALID_CHANGES, merge

_KEY = "source_id, owner_id, effective_start_ts"
_SPANS = """
SELECT *, coalesce(effective_end_ts, TIMESTAMP 'infinity') AS until
FROM asset_history WHERE until > effective_start_ts"""

HISTORY_INTEGRITY_AUDIT = f"""
WITH spans AS ({_SPANS})
SELECT {_KEY}, 'inverted' AS violation FROM asset_history WHERE effective_end_ts < effective_start_ts
UNION ALL SELECT {_KEY}, 'zero_length' FROM asset_history WHERE effective_end_ts = effective_start_ts
UNION ALL SELECT {_KEY}, 'flag_mismatch' FROM asset_history WHERE is_current <> (effective_end_ts IS NULL)
UNION ALL (SELECT {_KEY}, 'multiple_current' FROM asset_history WHERE is_current
           QUALIFY count(*) OVER (PARTITION BY owner_id) > 1)
UNION ALL SELECT {_KEY}, 'overlap' FROM spans a WHERE EXISTS (
  SELECT 1 FROM spans b
  WHERE b.owner_id = a.owner_id AND b.effective_start_ts < a.until AND a.effective_start_ts < b.until
    AND (b.source_id <> a.source_id OR b.effective_start_ts <> a.effective_start_ts))"""

HISTORY_GAPS = f"""
WITH spans AS ({_SPANS})
SELECT DISTINCT owner_id, effective_end_ts AS gap_start,
       (SELECT min(b.effective_start_ts) FROM spans b
        WHERE b.owner_id = a.owner_id AND b.effective_start_ts > a.until) AS gap_end
FROM spans a
WHERE effective_end_ts IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM spans b WHERE b.owner_id = a.owner_id AND b.effective_start_ts <= a.until AND a.until < b.until)"""

HISTORY_SOURCE_RECONCILE = """
SELECT h.owner_id, source_id,
       CASE WHEN id IS NULL THEN 'asset_gone' WHEN h.owner_id <> a.owner_id THEN 'other_owner'
            WHEN h.asset_info <> a.asset_info THEN 'other_info' END AS problem
FROM asset_history h LEFT JOIN item_assets a ON id = source_id WHERE is_current AND problem IS NOT NULL
UNION SELECT owner_id, id, 'no_current_version' FROM item_assets
WHERE owner_id NOT IN (SELECT owner_id FROM asset_history WHERE is_current)"""

HISTORY_REPAIR = f"""
SELECT {_KEY}, asset_info, new_end AS effective_end_ts, new_end IS NULL AS is_current, op_type,
       new_end IS DISTINCT FROM h.effective_end_ts OR (new_end IS NULL) <> h.is_current AS repaired
FROM (SELECT *, least(CASE WHEN effective_end_ts >= effective_start_ts THEN effective_end_ts END,
                      lead(effective_start_ts)
                        OVER (PARTITION BY owner_id ORDER BY effective_start_ts, source_id)) AS new_end
      FROM asset_history) h"""

HISTORY_COALESCE = """
WITH marked AS (
  SELECT *, coalesce(lag(effective_end_ts) OVER versions = effective_start_ts
                     AND lag(asset_info) OVER versions = asset_info, false) AS continues
  FROM asset_history WINDOW versions AS (PARTITION BY owner_id, source_id ORDER BY effective_start_ts)),
chains AS (
  SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY owner_id, source_id ORDER BY effective_start_ts) AS chain
  FROM marked)
SELECT source_id, owner_id, min(c.effective_start_ts) AS effective_start_ts, asset_info,
       arg_max_null(c.effective_end_ts, c.effective_start_ts) AS effective_end_ts,
       arg_max(c.is_current, c.effective_start_ts) AS is_current, arg_min(c.op_type, c.effective_start_ts) AS op_type,
       count(*) AS merged_versions
FROM chains c GROUP BY source_id, owner_id, asset_info, chain"""

HISTORY_ARCHIVE = """
SELECT *,
       CASE WHEN NOT is_current AND effective_end_ts <= TIMESTAMP '2024-07-01' THEN 'archive' ELSE 'live' END AS tier,
       CASE WHEN tier = 'archive' THEN date_trunc('month', effective_end_ts)::DATE END AS archive_month
FROM asset_history"""

HISTORY_ROLLBACK = f"""
SELECT {_KEY}, asset_info, CASE WHEN NOT reopened THEN effective_end_ts END AS effective_end_ts,
       is_current OR reopened AS is_current, op_type
FROM (SELECT *, coalesce(effective_end_ts > TIMESTAMP '2024-12-01', false) AS reopened FROM asset_history)
WHERE effective_start_ts <= TIMESTAMP '2024-12-01'"""

HISTORY_RETENTION_PURGE = """
SELECT * FROM asset_history
QUALIFY bool_or(is_current OR effective_end_ts IS NULL
                OR greatest(effective_start_ts, effective_end_ts) > TIMESTAMP '2024-07-01')
        OVER (PARTITION BY owner_id)"""

HISTORY_SCHEMA_MIGRATION = """
SELECT source_id, owner_id AS user_id, date_trunc('second', h.effective_start_ts) AS effective_start_ts,
       asset_info AS account, date_trunc('second', h.effective_end_ts) AS effective_end_ts, is_current, op_type
FROM asset_history h
QUALIFY h.effective_start_ts
  = max(h.effective_start_ts) OVER (PARTITION BY source_id, owner_id, date_trunc('second', h.effective_start_ts))"""

HISTORY_TO_EVENTS = f"""
WITH events AS (
  SELECT {_KEY}, effective_end_ts, op_type AS op, asset_info, effective_start_ts AS moment, 1 AS kind FROM asset_history
  UNION ALL SELECT {_KEY}, effective_end_ts, 'd', NULL, effective_end_ts, 2 FROM asset_history a
  WHERE effective_end_ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM asset_history b
    WHERE b.owner_id = a.owner_id AND b.effective_start_ts = a.effective_end_ts
      AND (b.source_id <> a.source_id OR b.effective_start_ts <> a.effective_start_ts)))
SELECT owner_id,
       row_number() OVER (PARTITION BY owner_id
                          ORDER BY ts_ms, kind, effective_end_ts NULLS LAST, source_id, effective_start_ts) AS event_no,
       op, source_id AS id, asset_info, ts_ms
FROM (SELECT *, epoch_us(date_trunc('millisecond', moment)) // 1000 AS ts_ms FROM events)"""

HISTORY_TABLE_COMPACTION = merge(VALID_CHANGES)

HISTORY_RESYNC_JOB = """
WITH staying AS (
  SELECT h.* FROM asset_history h
  JOIN item_assets a ON a.id = h.source_id AND a.owner_id = h.owner_id AND a.asset_info = h.asset_info
  WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY h.owner_id ORDER BY effective_start_ts DESC, source_id DESC) = 1),
opened AS (
  SELECT max(id) AS source_id, owner_id, TIMESTAMP '2025-03-01' AS effective_start_ts,
    arg_max(asset_info, id) AS asset_info, NULL::TIMESTAMP AS effective_end_ts, true AS is_current, 'r' AS op_type,
    'opened' AS action
  FROM item_assets ANTI JOIN staying USING (owner_id) GROUP BY owner_id),
stored AS (
  SELECT h.*, h.is_current AND staying.owner_id IS NULL AS closes
  FROM asset_history h LEFT JOIN staying USING (source_id, owner_id, effective_start_ts)
  ANTI JOIN opened USING (source_id, owner_id, effective_start_ts))
SELECT * FROM opened
UNION ALL
SELECT source_id, owner_id, effective_start_ts, asset_info, if(closes, TIMESTAMP '2025-03-01', effective_end_ts),
  is_current AND NOT closes, op_type, if(closes, 'closed', 'unchanged')
FROM stored"""
