"""DuckDB reference SQL defining the expected results of the queries in `capture`."""

from pastward.plans.common_sql import (
    CAPTURE_TIME,
    ENVELOPE_DOCS,
    ENVELOPE_EVENTS,
    ENVELOPES,
    EVENT_COLUMNS,
    MESSAGES,
    WIRE_MESSAGE,
    json_string,
    lenient_integer,
    read_envelopes,
)

_ROUTE_COLUMNS = f"""coalesce({json_string("doc", "$.source.db")}, 'unknown') AS source_db,
coalesce({json_string("doc", "$.source.table")}, 'unknown') AS source_table"""

ENVELOPE_NORMALIZE = (
    f"SELECT {EVENT_COLUMNS}, {CAPTURE_TIME} AS event_ts FROM ({ENVELOPE_EVENTS})"
)

ENVELOPE_DEAD_LETTERS = f"SELECT seq, value, reject_reason FROM ({ENVELOPES}) WHERE reject_reason IS NOT NULL"

_UNWRAPPED_DOCS = f"""
SELECT seq, CASE WHEN json_type(doc, '$.payload') = 'OBJECT' THEN json_extract(doc, '$.payload') ELSE doc END AS doc
FROM ({ENVELOPES}) WHERE reject_reason IS NOT NULL"""
_OWNER_PATH = "CASE WHEN json_type(image, '$.owner_id') IS NULL THEN '$.user_id' ELSE '$.owner_id' END"
_INFO_PATH = "CASE WHEN json_type(image, '$.asset_info') IS NULL THEN '$.account' ELSE '$.asset_info' END"

DEAD_LETTER_REDRIVE = f"""
SELECT {EVENT_COLUMNS} FROM ({read_envelopes(_UNWRAPPED_DOCS, _OWNER_PATH, _INFO_PATH)}) WHERE reject_reason IS NULL"""

ENVELOPE_TABLE_ROUTING = f"""
SELECT {_ROUTE_COLUMNS}, coalesce({json_string("doc", "$.op")}, 'unknown') AS op,
       count(*) AS envelopes, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({ENVELOPE_DOCS}) GROUP BY ALL"""

ENVELOPE_SCHEMA_DRIFT = f"""
WITH images AS (
  SELECT seq, {_ROUTE_COLUMNS}, unnest([json_extract(doc, '$.before'), json_extract(doc, '$.after')]) AS image
  FROM ({ENVELOPE_DOCS})),
members AS (
  SELECT seq, source_db, source_table, unnest(json_keys(image)) AS member, unnest(json_type(image, '$.*')) AS kind
  FROM images WHERE json_type(image) = 'OBJECT')
SELECT source_db, source_table, member,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT seq) AS envelopes, min(seq) AS first_seq, max(seq) AS last_seq
FROM members GROUP BY ALL"""

ENVELOPE_LOST_CHANGES = f"""
WITH events AS (
  SELECT * FROM ({ENVELOPE_EVENTS}) WHERE op IN ('c', 'u', 'd', 'r')
  QUALIFY seq = min(seq) OVER (PARTITION BY value)),
checked AS (
  SELECT seq, id, op, json_type(doc, '$.before') AS before_type, lag(seq) OVER earlier AS previous_seq,
         CASE WHEN lag(op) OVER earlier = 'd' THEN 'after_delete'
              WHEN lag(owner_id) OVER earlier IS DISTINCT FROM {lenient_integer("doc", "$.before.owner_id")}
                THEN 'owner_differs'
              WHEN lag(asset_info) OVER earlier IS DISTINCT FROM json_extract_string(doc, '$.before.asset_info')
                THEN 'info_differs' END AS problem
  FROM events WINDOW earlier AS (PARTITION BY id ORDER BY ts_ms, seq))
SELECT seq, id, previous_seq, problem FROM checked
WHERE op IN ('u', 'd') AND before_type = 'OBJECT' AND previous_seq IS NOT NULL AND problem IS NOT NULL"""

EVENT_ENCODE = f"SELECT seq, owner_id, {WIRE_MESSAGE} AS message FROM asset_changes"

TOPIC_DECODE = f"""
WITH messages AS ({MESSAGES})
SELECT {EVENT_COLUMNS}, reject_reason FROM messages WHERE reject_reason IS NULL
UNION ALL BY NAME SELECT seq, reject_reason FROM messages WHERE reject_reason IS NOT NULL"""

INITIAL_SNAPSHOT_JOB = """
SELECT 'snapshot' AS phase, id AS position, 'r' AS op, id, owner_id, asset_info, 1740787200000 AS ts_ms FROM item_assets
UNION ALL SELECT 'log', seq, op, id, owner_id, asset_info, ts_ms FROM asset_changes"""
