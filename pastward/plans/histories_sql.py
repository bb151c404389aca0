"""DuckDB SQL equivalents of the queries in `histories`."""

from pastward.plans.common_sql import (
    BUSINESS_TIME,
    CAPTURE_TIME,
    ENVELOPE_EVENTS,
    EVENT_COLUMNS,
    MESSAGE_EVENTS,
    PROBES,
    IS_STORABLE,
    IS_VALID_EVENT,
    VALID_CHANGES,
    WALLET_EVENTS,
    fold,
    lenient_integer,
    merge,
    valid_at,
)

HISTORY_BACKFILL_JOB = fold(VALID_CHANGES)

HISTORY_CATALOG_TABLE = HISTORY_BACKFILL_JOB

HISTORY_BUCKETED_MERGE = HISTORY_BACKFILL_JOB

HISTORY_MERGE_JOB = merge(VALID_CHANGES)

DIMENSION_FACT_LOAD_JOB = f"""
WITH loads AS (SELECT 1 AS load_no, * FROM asset_history UNION ALL SELECT 2, * FROM ({HISTORY_MERGE_JOB})),
surrogates AS (
  SELECT source_id, owner_id, effective_start_ts,
         row_number() OVER (ORDER BY min(load_no), source_id, owner_id, effective_start_ts) AS version_key
  FROM loads GROUP BY source_id, owner_id, effective_start_ts),
members AS (SELECT * FROM loads JOIN surrogates USING (source_id, owner_id, effective_start_ts))
SELECT p.load_no, probe_id, p.owner_id, amount, coalesce(version_key, 0) AS version_key,
       source_id, effective_start_ts, asset_info
FROM (SELECT *, unnest([1, 2]) AS load_no FROM ({PROBES})) p
LEFT JOIN members m ON m.load_no = p.load_no AND m.owner_id = p.owner_id AND {valid_at("probe_ts")}
QUALIFY row_number() OVER (PARTITION BY p.load_no, probe_id ORDER BY effective_start_ts DESC, source_id DESC) = 1"""

WAREHOUSE_UPSERT_JOB = f"""
SELECT sent.*, CASE WHEN stored.source_id IS NULL THEN 'insert' ELSE 'update' END AS action
FROM (SELECT * FROM ({HISTORY_MERGE_JOB}) EXCEPT SELECT * FROM asset_history) sent
LEFT JOIN asset_history stored USING (source_id, owner_id, effective_start_ts)"""

WAREHOUSE_RESET_JOB = "SELECT * FROM asset_history WHERE length(asset_info) <= 255 AND length(op_type) <= 1"

WAREHOUSE_LOOKUP_JOB = f"""
SELECT owner_id, as_of, source_id, effective_start_ts, asset_info, effective_end_ts
FROM ({HISTORY_MERGE_JOB})
JOIN (VALUES (123, TIMESTAMP '2025-01-01'), (17, TIMESTAMP '2025-05-01')) requests(owner_id, as_of) USING (owner_id)
WHERE effective_start_ts <= as_of AND (effective_end_ts IS NULL OR effective_end_ts > as_of)"""

_BACKLOG = f"""
SELECT * FROM (
  SELECT 1 AS feed, {EVENT_COLUMNS} FROM asset_changes
  UNION ALL SELECT 2, {EVENT_COLUMNS} FROM ({MESSAGE_EVENTS})
  UNION ALL SELECT 3, {EVENT_COLUMNS} FROM ({ENVELOPE_EVENTS}))
WHERE {IS_VALID_EVENT}"""

BACKLOG_CATCH_UP_JOB = merge(_BACKLOG, "feed, seq")

HISTORY_BY_ASSET = fold(f"{VALID_CHANGES} AND id IS NOT NULL", key="id")

_BOOTSTRAP_FEED = f"""
SELECT * FROM (
  SELECT 1 AS phase, id AS seq, 'r' AS op, id, owner_id, asset_info, 1740787200000 AS ts_ms FROM item_assets
  UNION ALL SELECT 2, {EVENT_COLUMNS} FROM asset_changes)
WHERE op = 'd' OR (op IN ('c', 'u', 'r') AND {IS_STORABLE})"""

HISTORY_BOOTSTRAP = fold(_BOOTSTRAP_FEED, "phase, seq")

HISTORY_EVENT_TIME = fold(
    f"SELECT min(seq) AS seq, op, id, owner_id, asset_info, ts_ms FROM ({VALID_CHANGES}) GROUP BY ALL",
    "ts_ms, seq",
)

HISTORY_LATE_CORRECTIONS = f"""
WITH arrived AS ({HISTORY_BACKFILL_JOB})
SELECT wrong.*, arrived.effective_end_ts AS old_end_ts
FROM (SELECT * FROM ({HISTORY_EVENT_TIME}) EXCEPT SELECT * FROM arrived) wrong
JOIN arrived USING (source_id, owner_id, effective_start_ts)"""

HISTORY_BUSINESS_TIME = fold(VALID_CHANGES, start=BUSINESS_TIME)

HISTORY_BITEMPORAL = f"""
WITH events AS (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY valid_from, seq) AS place
  FROM (SELECT *, {BUSINESS_TIME} AS valid_from FROM ({VALID_CHANGES}))),
successors AS (
  SELECT e.seq AS event_seq, greatest(e.seq, later.seq) AS known_from_seq, min(later.place) AS place,
         arg_min(later.valid_from, later.place) AS valid_to
  FROM events e JOIN events later ON later.owner_id = e.owner_id AND later.place > e.place
  WHERE e.op <> 'd' GROUP BY ALL),
nearest AS (
  SELECT event_seq, known_from_seq, valid_to FROM successors
  QUALIFY place = min(place) OVER (PARTITION BY event_seq ORDER BY known_from_seq)),
beliefs AS (
  SELECT * FROM nearest
  UNION ALL SELECT seq, seq, NULL FROM events
  WHERE op <> 'd' AND seq NOT IN (SELECT event_seq FROM nearest WHERE known_from_seq = event_seq))
SELECT event_seq, known_from_seq,
       lead(known_from_seq) OVER (PARTITION BY event_seq ORDER BY known_from_seq) AS known_to_seq,
       owner_id, id AS source_id, asset_info, valid_from, valid_to
FROM beliefs JOIN events ON seq = event_seq"""

HISTORY_DAILY_GRAIN = f"""
WITH closing AS (
  SELECT *, {CAPTURE_TIME}::DATE AS start_date FROM ({VALID_CHANGES})
  QUALIFY row_number() OVER (PARTITION BY owner_id, start_date ORDER BY ts_ms DESC, seq DESC) = 1)
SELECT owner_id, start_date, id AS source_id, asset_info, end_date, end_date IS NULL AS is_current
FROM (SELECT *, lead(start_date) OVER (PARTITION BY owner_id ORDER BY start_date) AS end_date FROM closing)
WHERE op <> 'd'"""

_EVENTS_WITH_TRANSFERS = f"""
WITH events AS (
  SELECT {EVENT_COLUMNS}, {lenient_integer("doc", "$.before.owner_id")} AS former_owner
  FROM ({ENVELOPE_EVENTS}) WHERE {IS_VALID_EVENT})
SELECT {EVENT_COLUMNS} FROM events
UNION ALL SELECT seq, 'd', id, former_owner, NULL, ts_ms FROM events WHERE op = 'u' AND former_owner <> owner_id"""

HISTORY_TRANSFER_AWARE = fold(_EVENTS_WITH_TRANSFERS)

HISTORY_COMPOSITE_KEY = f"""
SELECT owner_id, currency, effective_start_ts, balance, status, tags, effective_end_ts,
       effective_end_ts IS NULL AS is_current, op AS op_type
FROM (SELECT *, {CAPTURE_TIME} AS effective_start_ts,
             lead({CAPTURE_TIME}) OVER (PARTITION BY owner_id, currency ORDER BY seq) AS effective_end_ts
      FROM ({WALLET_EVENTS}))
WHERE op <> 'd' QUALIFY seq = max(seq) OVER (PARTITION BY owner_id, currency, ts_ms)"""

HISTORY_TRACKED_COLUMNS = f"""
WITH marked AS (
  SELECT *, lead({CAPTURE_TIME}) OVER arrival AS next_ts,
         coalesce(lag(op) OVER arrival, 'd') = 'd' OR status IS DISTINCT FROM lag(status) OVER arrival AS opens
  FROM ({WALLET_EVENTS}) WINDOW arrival AS (PARTITION BY owner_id, currency ORDER BY seq)),
runs AS (
  SELECT *, max(CASE WHEN opens THEN seq END) OVER (PARTITION BY owner_id, currency ORDER BY seq) AS first_seq
  FROM marked WHERE op <> 'd')
SELECT first_seq, owner_id, currency, arg_min({CAPTURE_TIME}, seq) OVER run AS effective_start_ts, balance, status,
       tags, next_ts AS effective_end_ts, next_ts IS NULL AS is_current
FROM runs WINDOW run AS (PARTITION BY first_seq) QUALIFY seq = max(seq) OVER run"""

HISTORY_FROM_DUMPS = """
WITH calendar AS (
  SELECT dump_date, row_number() OVER (ORDER BY dump_date) AS number,
         lead(dump_date) OVER (ORDER BY dump_date) AS next_date
  FROM (SELECT DISTINCT dump_date FROM asset_dumps)),
runs AS (
  SELECT *, number - row_number() OVER (PARTITION BY id, user_id, account ORDER BY number) AS run
  FROM (SELECT DISTINCT * FROM asset_dumps) JOIN calendar USING (dump_date))
SELECT id AS source_id, min(dump_date) AS start_date, user_id, account, arg_max_null(next_date, number) AS end_date,
       arg_max_null(next_date, number) IS NULL AS is_current
FROM runs GROUP BY id, user_id, account, run"""
