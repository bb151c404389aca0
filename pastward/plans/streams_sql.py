"""Expected final results of the `streams` queries, in DuckDB SQL."""

from pastward.plans.common_sql import (
    CAPTURE_TIME,
    ENVELOPE_EVENTS,
    EVENT_COLUMNS,
    MESSAGE_EVENTS,
    MESSAGES,
    PROBES,
    IS_STORABLE,
    IS_VALID_EVENT,
    VALID_CHANGES,
    WIRE_MESSAGE,
    fold,
    json_integer,
    merge,
    latest_version_as_of,
)
from pastward.plans.histories_sql import HISTORY_BOOTSTRAP

_VALID_MESSAGES = f"SELECT * FROM ({MESSAGE_EVENTS}) WHERE {IS_VALID_EVENT}"
_VALID_ENVELOPES = f"SELECT * FROM ({ENVELOPE_EVENTS}) WHERE {IS_VALID_EVENT}"

PRODUCER_JOB = (
    f"SELECT {EVENT_COLUMNS}, {WIRE_MESSAGE} AS message FROM ({ENVELOPE_EVENTS})"
)

CONSUMER_JOB = fold(_VALID_MESSAGES)

_FIRST_DELIVERIES = f"""
SELECT * FROM ({_VALID_MESSAGES} QUALIFY ts_ms >= max(ts_ms) OVER (ORDER BY seq) - 3600000)
QUALIFY seq = min(seq) OVER (PARTITION BY op, id, owner_id, asset_info, ts_ms)"""

CONSUMER_IDEMPOTENT_JOB = fold(_FIRST_DELIVERIES, extra=", seq AS opening_seq")

_FIRST_BAD_SEQ = f"""
SELECT min(seq) FROM ({MESSAGES}) WHERE reject_reason IS NOT NULL OR (op IN ('c', 'u') AND ({IS_STORABLE}) IS NOT TRUE)"""

CONSUMER_STRICT_JOB = fold(
    f"{_VALID_MESSAGES} AND (seq >= ({_FIRST_BAD_SEQ})) IS NOT TRUE"
)

CONSUMER_RESUME_JOB = merge(VALID_CHANGES)

CAPTURE_TO_HISTORY_JOB = fold(_VALID_ENVELOPES)

_NEW_COLUMNS = f""", {json_integer("image", "$.grade")} AS grade,
CASE WHEN json_type(image, '$.tradable') = 'BOOLEAN'
     THEN json_extract_string(image, '$.tradable') = 'true' END AS tradable"""

HISTORY_SCHEMA_EVOLUTION = fold(_VALID_ENVELOPES, extra=_NEW_COLUMNS)

STREAM_DEDUPE = """
SELECT seq, value, appended_at FROM topic_messages
QUALIFY value IS NULL
  OR (appended_at <= lag(appended_at) OVER (PARTITION BY value ORDER BY seq) + INTERVAL 1 HOUR) IS NOT TRUE"""

STREAM_CURRENT_STATE = f"""
SELECT owner_id, id AS source_id, asset_info, {CAPTURE_TIME} AS since_ts, seq AS last_seq
FROM ({VALID_CHANGES}) QUALIFY seq = max(seq) OVER (PARTITION BY owner_id) AND op <> 'd'"""

STREAM_BALANCE_TOTALS = """
SELECT currency, "after".status, count(*) AS wallets, coalesce(sum("after".balance), 0) AS total_balance,
       max("after".balance) AS max_balance
FROM (SELECT * FROM wallet_changes WHERE op = 'd' OR (op IN ('c', 'u', 'r') AND "after" IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY owner_id, currency ORDER BY ts_ms DESC, seq DESC) = 1)
WHERE op <> 'd' GROUP BY ALL"""

STREAM_CHANGE_RATES = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, {CAPTURE_TIME}) - to_minutes(15 * earlier) AS window_start,
       count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op NOT IN ('c', 'u', 'd')) AS others
FROM (SELECT *, unnest([0, 1, 2, 3]) AS earlier FROM asset_changes) GROUP BY 1"""

STREAM_EDIT_SESSIONS = f"""
WITH marked AS (
  SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY owner_id ORDER BY ts_ms, seq) > 1800000 AS opens
  FROM asset_changes WHERE op IN ('c', 'u', 'd')),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY owner_id ORDER BY ts_ms, seq) AS number FROM marked)
SELECT owner_id, min({CAPTURE_TIME}) AS session_start, max({CAPTURE_TIME}) AS session_end, count(*) AS events,
       count(*) FILTER (op = 'd') AS deletes
FROM numbered GROUP BY owner_id, number"""

STREAM_REORDER_HISTORY = fold(
    f"{VALID_CHANGES} QUALIFY ts_ms >= max(ts_ms) OVER (PARTITION BY owner_id ORDER BY seq) - 3600000",
    "ts_ms, seq",
)

STREAM_PROBE_ENRICHMENT = f"""
SELECT probe_id, owner_id, probe_ts, amount, source_id, asset_info FROM ({latest_version_as_of(PROBES)})"""

STREAM_LIVE_AS_OF = f"""
SELECT probe_id, CASE WHEN op IS NULL THEN p.source_id WHEN op <> 'd' THEN id END AS source_id,
       CASE WHEN op IS NULL THEN p.asset_info WHEN op <> 'd' THEN e.asset_info END AS asset_info
FROM ({latest_version_as_of(PROBES)}) p
LEFT JOIN ({VALID_CHANGES}) e ON e.owner_id = p.owner_id AND {CAPTURE_TIME} <= probe_ts
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY ts_ms DESC, seq DESC) = 1"""

STREAM_RECENT_CHANGE_ALERTS = f"""
SELECT probe_id, owner_id, count(*) AS changes, max(seq) AS last_seq
FROM ({PROBES}) JOIN asset_changes USING (owner_id)
WHERE op IN ('c', 'u', 'd') AND {CAPTURE_TIME} BETWEEN probe_ts - INTERVAL 10 MINUTE AND probe_ts
GROUP BY ALL"""

SNAPSHOT_TO_HISTORY_JOB = HISTORY_BOOTSTRAP
