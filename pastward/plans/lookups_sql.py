"""DuckDB SQL equivalents of the queries in `lookups`."""

from pastward.plans.common_sql import (
    BUSINESS_TIME,
    CAPTURE_TIME,
    PROBES,
    VALID_CHANGES,
    WALLET_EVENTS,
    latest_version_as_of,
    valid_at,
)

_MIDYEAR = "TIMESTAMP '2024-07-01'"
_NEW_YEAR = "TIMESTAMP '2025-01-01'"
_NEWEST_FIRST = "effective_start_ts DESC, source_id DESC"

POINT_IN_TIME_LOOKUP = f"SELECT asset_info FROM asset_history WHERE owner_id = 123 AND {valid_at(_NEW_YEAR)}"

CURRENT_STATE = """
SELECT source_id, owner_id, effective_start_ts, asset_info, count(*) OVER (PARTITION BY owner_id) AS current_versions
FROM asset_history WHERE is_current"""

SNAPSHOT_AS_OF = f"""
SELECT source_id, owner_id, effective_start_ts, asset_info, effective_end_ts
FROM asset_history WHERE {valid_at(_NEW_YEAR)}"""

SNAPSHOT_TIME_CLUSTERED = SNAPSHOT_AS_OF


def _holdings_as_of(as_of_ts: str) -> str:
    return f"""
SELECT owner_id, source_id, asset_info FROM asset_history WHERE {valid_at(as_of_ts)}
QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY {_NEWEST_FIRST}) = 1"""


SNAPSHOT_DIFF = f"""
SELECT owner_id,
       CASE WHEN o.source_id IS NULL THEN 'added' WHEN n.source_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.source_id AS old_source_id, o.asset_info AS old_asset_info,
       n.source_id AS new_source_id, n.asset_info AS new_asset_info
FROM ({_holdings_as_of(_MIDYEAR)}) o FULL JOIN ({_holdings_as_of(_NEW_YEAR)}) n USING (owner_id)
WHERE o.source_id IS DISTINCT FROM n.source_id OR o.asset_info IS DISTINCT FROM n.asset_info"""

AS_OF_JOIN = f"""
SELECT probe_id, p.owner_id, probe_ts, source_id, effective_start_ts, asset_info
FROM owner_probes p LEFT JOIN asset_history h ON h.owner_id = p.owner_id AND {valid_at("probe_ts")}"""

AS_OF_LAST_KNOWN = f"""
SELECT probe_id, source_id, effective_start_ts, asset_info, coalesce({valid_at("probe_ts")}, false) AS still_valid
FROM ({PROBES}) p LEFT JOIN asset_history h ON h.owner_id = p.owner_id AND effective_start_ts <= probe_ts
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY {_NEWEST_FIRST}) = 1"""

AS_OF_ROLLUP = f"""
SELECT date_trunc('month', probe_ts)::DATE AS month, asset_info, count(*) AS probes, count(DISTINCT owner_id) AS owners,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM ({latest_version_as_of(PROBES)}) WHERE probe_ts IS NOT NULL GROUP BY 1, 2"""

AS_OF_PORTFOLIO_SIZE = f"""
WITH states AS (
  SELECT id, CASE WHEN op <> 'd' THEN owner_id END AS holder, {CAPTURE_TIME} AS since, seq
  FROM asset_changes WHERE id IS NOT NULL AND op IN ('c', 'u', 'd')
  UNION ALL SELECT id, owner_id, TIMESTAMP '-infinity', 0 FROM item_assets),
spans AS (
  SELECT *, lead(since, 1, TIMESTAMP 'infinity') OVER (PARTITION BY id ORDER BY since, seq) AS until FROM states)
SELECT probe_id, CASE WHEN owner_id IS NOT NULL AND probe_ts >= TIMESTAMP '2025-03-01' THEN count(id) END AS assets_held
FROM ({PROBES}) LEFT JOIN spans ON holder = owner_id AND since <= probe_ts AND probe_ts < until
GROUP BY probe_id, owner_id, probe_ts"""


def _probe_results_as_of(time_expr: str) -> str:
    return f"""
SELECT probe_id, p.owner_id, CASE WHEN op <> 'd' THEN asset_info END AS info
FROM ({PROBES}) p LEFT JOIN (SELECT *, {time_expr} AS since FROM ({VALID_CHANGES})) e
  ON e.owner_id = p.owner_id AND since <= probe_ts
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY since DESC, seq DESC) = 1"""


PROBE_RESTATEMENTS = f"""
SELECT probe_id, c.owner_id, c.info AS captured_info, r.info AS registered_info
FROM ({_probe_results_as_of(CAPTURE_TIME)}) c JOIN ({_probe_results_as_of(BUSINESS_TIME)}) r USING (probe_id)
WHERE c.info IS DISTINCT FROM r.info"""

PERIOD_SNAPSHOTS = f"""
SELECT period_id, owner_id, source_id, effective_start_ts, asset_info,
       effective_end_ts IS NULL OR effective_end_ts >= period_end AS held_throughout
FROM report_periods JOIN asset_history ON {valid_at("period_start")}
QUALIFY row_number() OVER (PARTITION BY period_id, owner_id ORDER BY {_NEWEST_FIRST}) = 1"""

PERIOD_HOLDINGS = """
SELECT period_id, asset_info, count(*) AS versions, count(DISTINCT owner_id) AS owners,
       sum((epoch_us(least(effective_end_ts, period_end))
            - epoch_us(greatest(effective_start_ts, period_start))) // 1000)::BIGINT AS held_ms
FROM report_periods
JOIN asset_history ON greatest(effective_start_ts, period_start) < least(effective_end_ts, period_end)
GROUP BY ALL"""

DAILY_HOLDER_COUNTS = f"""
SELECT midnight::DATE AS day, count(DISTINCT owner_id) AS owners, count(owner_id) AS versions,
       (SELECT count(*) FROM asset_history s WHERE s.effective_start_ts::DATE = midnight::DATE) AS started,
       (SELECT count(*) FROM asset_history e WHERE e.effective_end_ts::DATE = midnight::DATE) AS ended
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-02-28', INTERVAL 1 DAY) days(midnight)
LEFT JOIN asset_history ON {valid_at("midnight")}
GROUP BY midnight"""

VERSION_TIMELINE = """
SELECT source_id, owner_id, effective_start_ts, asset_info, row_number() OVER versions AS version_no,
       lag(asset_info) OVER versions AS previous_asset_info,
       (epoch_us(effective_end_ts) - epoch_us(effective_start_ts)) // 1000 AS duration_ms
FROM asset_history WINDOW versions AS (PARTITION BY owner_id ORDER BY effective_start_ts, source_id)"""

TEMPORAL_JOIN = f"""
WITH wallets AS (
  SELECT *, {CAPTURE_TIME} AS since,
         lead({CAPTURE_TIME}) OVER (PARTITION BY owner_id, currency ORDER BY ts_ms, seq) AS until
  FROM ({WALLET_EVENTS}))
SELECT source_id, owner_id, effective_start_ts, seq AS wallet_seq, currency, asset_info, status, balance,
       greatest(effective_start_ts, since) AS from_ts, least(effective_end_ts, until) AS to_ts
FROM asset_history JOIN wallets USING (owner_id)
WHERE op <> 'd' AND (to_ts IS NULL OR from_ts < to_ts)"""
