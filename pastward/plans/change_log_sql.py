"""DuckDB reference SQL defining the expected results of the queries in `change_log`."""

from pastward.plans.common_sql import EVENT_COLUMNS, IS_STORABLE, VALID_CHANGES

EVENT_DEDUPE = """
SELECT min(seq) AS seq, op, id, owner_id, asset_info, ts_ms, count(*) AS deliveries FROM asset_changes GROUP BY ALL"""

EVENT_CONSTRAINT_REJECTS = f"""
SELECT {EVENT_COLUMNS},
       CASE WHEN op NOT IN ('c', 'u', 'd') THEN 'skipped_op' WHEN op = 'd' THEN NULL WHEN id IS NULL THEN 'null_id'
            WHEN asset_info IS NULL THEN 'null_asset_info'
            WHEN length(asset_info) > 255 THEN 'asset_info_too_long' END AS reason
FROM asset_changes WHERE reason IS NOT NULL"""

LATE_EVENT_REPORT = """
SELECT seq, owner_id, ts_ms, max(ts_ms) OVER (PARTITION BY owner_id ORDER BY seq) - ts_ms AS late_by_ms,
       seq > min(seq) OVER (PARTITION BY op, id, owner_id, asset_info, ts_ms) AS redelivered
FROM asset_changes WHERE op IN ('c', 'u', 'd') QUALIFY late_by_ms > 0"""

EVENT_SEQUENCE_ANOMALIES = """
WITH paired AS (
  SELECT seq, id, op, lag(seq) OVER earlier AS previous_seq,
         coalesce(lag(op) OVER earlier <> 'd', id IN (SELECT id FROM item_assets)) AS existed
  FROM asset_changes WHERE id IS NOT NULL AND op IN ('c', 'u', 'd') WINDOW earlier AS (PARTITION BY id ORDER BY seq))
SELECT seq, id, CASE op WHEN 'c' THEN 'create_twice' WHEN 'u' THEN 'orphan_update' ELSE 'orphan_delete' END AS anomaly,
       previous_seq
FROM paired WHERE existed = (op = 'c')"""

HISTORY_OVERWRITTEN_VERSIONS = f"""
SELECT seq, id, owner_id, ts_ms, asset_info, max(seq) OVER colliding AS winner_seq,
       asset_info <> arg_max(asset_info, seq) OVER colliding AS value_lost
FROM asset_changes WHERE op IN ('c', 'u') AND {IS_STORABLE}
WINDOW colliding AS (PARTITION BY id, owner_id, ts_ms) QUALIFY seq <> winner_seq"""

LOG_COMPACTION = f"""
SELECT {EVENT_COLUMNS} FROM (SELECT *, ts_ms < epoch_ms(TIMESTAMP '2025-05-01') AS is_old FROM ({VALID_CHANGES}))
QUALIFY NOT is_old OR seq = max(seq) OVER (PARTITION BY owner_id, is_old)"""

FIELD_CHANGE_AUDIT = """
WITH updates AS (SELECT * FROM wallet_changes WHERE op = 'u' AND "before" IS NOT NULL AND "after" IS NOT NULL),
fields AS (
  SELECT seq, 'balance' AS field, owner_id, currency,
         "before".balance::VARCHAR AS old_value, "after".balance::VARCHAR AS new_value FROM updates
  UNION ALL SELECT seq, 'status', owner_id, currency, "before".status, "after".status FROM updates
  UNION ALL SELECT seq, 'tags', owner_id, currency,
         CASE WHEN "before".tags IS NOT NULL THEN to_json("before".tags)::VARCHAR END,
         CASE WHEN "after".tags IS NOT NULL THEN to_json("after".tags)::VARCHAR END FROM updates)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value"""

WALLET_LOST_CHANGES = """
WITH events AS (
  SELECT * FROM wallet_changes WHERE op IN ('c', 'u', 'd', 'r')
  QUALIFY seq = min(seq) OVER (PARTITION BY owner_id, currency, op, ts_ms, "before", "after")),
paired AS (
  SELECT seq, owner_id, currency, lag(seq) OVER earlier AS previous_seq,
         "before" AS found, lag("after") OVER earlier AS kept
  FROM events WINDOW earlier AS (PARTITION BY owner_id, currency ORDER BY ts_ms, seq))
SELECT seq, owner_id, currency, previous_seq,
       concat_ws(',', CASE WHEN found.balance IS DISTINCT FROM kept.balance THEN 'balance' END,
                      CASE WHEN found.status IS DISTINCT FROM kept.status THEN 'status' END,
                      CASE WHEN found.tags IS DISTINCT FROM kept.tags THEN 'tags' END) AS fields
FROM paired WHERE found IS NOT NULL AND kept IS NOT NULL AND fields <> ''"""
