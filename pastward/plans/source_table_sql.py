"""Expected results of the `source_table` queries, in DuckDB SQL."""

from pastward.plans.common_sql import CAPTURE_TIME, VALID_CHANGES

_VALID_SOURCE_EVENTS = """
SELECT * FROM asset_changes WHERE id IS NOT NULL AND (op = 'd' OR (op IN ('c', 'u', 'r') AND asset_info IS NOT NULL))"""

SOURCE_MIRROR = f"""
WITH deciding AS (SELECT * FROM ({_VALID_SOURCE_EVENTS}) QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT id, owner_id, asset_info, seq AS last_seq FROM deciding WHERE op <> 'd'
UNION ALL SELECT *, NULL FROM item_assets ANTI JOIN deciding USING (id)"""

MIRROR_DUMP_RECONCILE = f"""
WITH states AS (
  SELECT id, op, owner_id, asset_info, {CAPTURE_TIME} AS since, seq FROM ({_VALID_SOURCE_EVENTS})
  UNION ALL SELECT id, 'r', owner_id, asset_info, TIMESTAMP '-infinity', 0 FROM item_assets),
replayed AS (
  SELECT * FROM (SELECT DISTINCT dump_date FROM asset_dumps) JOIN states ON since < dump_date::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY dump_date, id ORDER BY since DESC, seq DESC) = 1 AND op <> 'd')
SELECT dump_date, id,
       CASE WHEN user_id IS NULL THEN 'only_in_log'
            WHEN owner_id IS NULL THEN 'only_in_dump' ELSE 'differs' END AS problem,
       owner_id, asset_info, user_id, account
FROM replayed FULL JOIN (SELECT DISTINCT * FROM asset_dumps) USING (dump_date, id)
WHERE owner_id IS DISTINCT FROM user_id OR asset_info IS DISTINCT FROM account"""

DAILY_NET_CHANGES = f"""
WITH closing AS (
  SELECT id, {CAPTURE_TIME}::DATE AS day, CASE WHEN op <> 'd' THEN owner_id END AS holder,
         CASE WHEN op <> 'd' THEN asset_info END AS info
  FROM ({VALID_CHANGES}) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY ts_ms DESC, seq DESC) = 1),
paired AS (
  SELECT *, lag(holder) OVER days AS old_holder, lag(info) OVER days AS old_info
  FROM (SELECT * FROM closing UNION ALL SELECT id, NULL, owner_id, asset_info FROM item_assets)
  WINDOW days AS (PARTITION BY id ORDER BY day NULLS FIRST))
SELECT id, day, CASE WHEN old_holder IS NULL THEN 'c' WHEN holder IS NULL THEN 'd' ELSE 'u' END AS net_op,
       coalesce(holder, old_holder) AS owner_id, info AS asset_info
FROM paired WHERE day IS NOT NULL AND (holder IS DISTINCT FROM old_holder OR info IS DISTINCT FROM old_info)"""

DUMP_DIFF_EVENTS = """
WITH dumps AS (SELECT DISTINCT * FROM asset_dumps),
calendar AS (
  SELECT dump_date, lead(dump_date) OVER (ORDER BY dump_date) AS next_date FROM (SELECT DISTINCT dump_date FROM dumps)),
earlier AS (
  SELECT id, user_id, account, next_date AS dump_date
  FROM dumps JOIN calendar USING (dump_date) WHERE next_date IS NOT NULL)
SELECT id, epoch_ms(dump_date::TIMESTAMP) AS ts_ms,
       CASE WHEN e.user_id IS NULL THEN 'c' WHEN l.user_id IS NULL THEN 'd' ELSE 'u' END AS op,
       coalesce(l.user_id, e.user_id) AS owner_id, l.account AS asset_info
FROM earlier e FULL JOIN dumps l USING (id, dump_date)
WHERE e.user_id IS DISTINCT FROM l.user_id OR e.account IS DISTINCT FROM l.account"""

ASSET_TRANSFERS = f"""
WITH events AS (
  SELECT min(seq) AS seq, op, id, owner_id, asset_info, ts_ms
  FROM asset_changes WHERE id IS NOT NULL AND op IN ('c', 'u', 'd') GROUP BY ALL),
paired AS (
  SELECT e.*, lag(CASE WHEN op <> 'd' THEN e.owner_id END, 1, a.owner_id)
                OVER (PARTITION BY id ORDER BY ts_ms, seq) AS holder
  FROM events e LEFT JOIN item_assets a USING (id))
SELECT id, row_number() OVER (PARTITION BY id ORDER BY ts_ms, seq) AS hop, seq, holder AS from_owner,
       owner_id AS to_owner, {CAPTURE_TIME} AS transfer_ts
FROM paired WHERE op = 'u' AND holder <> owner_id"""


def _connected_components(edges_sql: str) -> str:
    """Build a query giving each node of the edges (`a`, `b`) its connected component's minimum node ID and size."""
    return f"""
WITH RECURSIVE links AS ({edges_sql}),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(node, origin) AS (
  SELECT a, a FROM edges GROUP BY a HAVING a <= min(b)
  UNION SELECT b, origin FROM reached JOIN edges ON a = node WHERE b > origin)
SELECT node, min(origin) AS lowest, count(*) OVER (PARTITION BY min(origin)) AS size FROM reached GROUP BY node"""


_REKEYS = """
SELECT id AS a, lead(id) OVER arrival AS b FROM asset_changes WHERE op IN ('c', 'u', 'd')
WINDOW arrival AS (PARTITION BY owner_id ORDER BY seq)
QUALIFY op = 'd' AND lead(op) OVER arrival = 'c' AND lead(ts_ms) OVER arrival = ts_ms AND a <> b"""

ASSET_REKEY_LINEAGE = f"SELECT node AS id, lowest AS lineage_id, size AS lineage_size FROM ({_connected_components(_REKEYS)})"

_SHARED_ASSETS = """
SELECT owner_id AS a, CASE WHEN id IS NULL THEN owner_id ELSE min(owner_id) OVER (PARTITION BY id) END AS b
FROM (SELECT id, owner_id FROM asset_changes UNION SELECT id, owner_id FROM item_assets)"""

OWNER_TRANSFER_GROUPS = f"""
SELECT node AS owner_id, lowest AS group_id, size AS group_size FROM ({_connected_components(_SHARED_ASSETS)})"""
