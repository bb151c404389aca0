"""DuckDB SQL fragments shared by multiple queries."""

HISTORY_COLUMNS = "source_id, owner_id, effective_start_ts, asset_info, effective_end_ts, is_current, op_type"
EVENT_COLUMNS = "seq, op, id, owner_id, asset_info, ts_ms"

IS_STORABLE = "id IS NOT NULL AND length(asset_info) <= 255"
IS_VALID_EVENT = f"(op = 'd' OR (op IN ('c', 'u') AND {IS_STORABLE}))"
CAPTURE_TIME = "make_timestamp(ts_ms * 1000)"
BUSINESS_TIME = f"coalesce(CASE WHEN op <> 'd' THEN registered_at END, {CAPTURE_TIME})"

VALID_CHANGES = f"SELECT * FROM asset_changes WHERE {IS_VALID_EVENT}"
WALLET_EVENTS = """
SELECT seq, op, owner_id, currency, ts_ms, "after".balance, "after".status, "after".tags
FROM wallet_changes WHERE op = 'd' OR (op IN ('c', 'u') AND "after" IS NOT NULL)"""
PROBES = "SELECT DISTINCT * FROM owner_probes"


def valid_at(as_of_ts: str) -> str:
    return f"effective_start_ts <= {as_of_ts} AND (effective_end_ts IS NULL OR effective_end_ts > {as_of_ts})"


def fold(
    events_sql: str,
    order_by: str = "seq",
    key: str = "owner_id",
    start: str = CAPTURE_TIME,
    extra: str = "",
) -> str:
    """Return SQL that builds an SCD Type 2 history from valid asset events."""
    return f"""
SELECT id AS source_id, owner_id, effective_start_ts, asset_info, effective_end_ts,
       effective_end_ts IS NULL AS is_current, op AS op_type {extra}
FROM (SELECT *, {start} AS effective_start_ts, lead({start}) OVER applied AS effective_end_ts,
             row_number() OVER applied AS step
      FROM ({events_sql}) WINDOW applied AS (PARTITION BY {key} ORDER BY {order_by}))
WHERE op <> 'd'
QUALIFY step = max(step) OVER (PARTITION BY id, {key}, effective_start_ts)"""


def merge(events_sql: str, order_by: str = "seq") -> str:
    """Return SQL for the result of merging valid asset events into the stored history."""
    return f"""
WITH incoming AS ({events_sql}),
opened AS ({fold("SELECT * FROM incoming", order_by)}),
first_events AS (
  SELECT owner_id, {CAPTURE_TIME} AS closed_at FROM incoming
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY {order_by}) = 1)
SELECT source_id, owner_id, effective_start_ts, asset_info,
       CASE WHEN is_current AND closed_at IS NOT NULL THEN closed_at ELSE effective_end_ts END AS effective_end_ts,
       is_current AND closed_at IS NULL AS is_current, op_type
FROM asset_history LEFT JOIN first_events USING (owner_id)
ANTI JOIN opened USING (source_id, owner_id, effective_start_ts)
UNION ALL SELECT * FROM opened"""


def latest_version_as_of(probes_sql: str) -> str:
    """Return SQL that left-joins each probe to the latest stored version valid at its timestamp."""
    return f"""
SELECT p.*, h.source_id, h.asset_info
FROM ({probes_sql}) p LEFT JOIN asset_history h ON h.owner_id = p.owner_id AND {valid_at("probe_ts")}
QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY effective_start_ts DESC, source_id DESC) = 1"""


def json_objects(table: str) -> str:
    """Return SQL that adds a `doc` column to a feed: `value` if it is a JSON object, otherwise null."""
    is_object = "CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END"
    return f"SELECT *, CASE WHEN {is_object} THEN value END::JSON AS doc FROM {table}"


def json_string(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def json_integer(doc: str, path: str) -> str:
    text = f"json_extract_string({doc}, '{path}')"
    return f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) END"


def lenient_integer(doc: str, path: str) -> str:
    text = f"json_extract_string({doc}, '{path}')"
    return f"""CASE json_type({doc}, '{path}')
  WHEN 'BOOLEAN' THEN ({text} = 'true')::BIGINT
  WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT)
  WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END
  ELSE {json_integer(doc, path)} END"""


def read_envelopes(
    docs_sql: str, owner_path: str = "'$.owner_id'", info_path: str = "'$.asset_info'"
) -> str:
    """Return SQL that parses the asset table's CDC envelopes into event columns and a `reject_reason`.

    `owner_path` and `info_path` are SQL expressions for JSON paths within `image`.
    """
    return f"""
SELECT *, CASE WHEN doc IS NULL THEN 'bad_json' WHEN op IS NULL THEN 'bad_op' WHEN ts_ms IS NULL THEN 'bad_ts_ms'
               WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'bad_image' WHEN id IS NULL THEN 'bad_id'
               WHEN owner_id IS NULL THEN 'bad_owner_id'
               WHEN op <> 'd' AND json_type(image, {info_path}) IS NULL THEN 'no_asset_info' END AS reject_reason
FROM (SELECT *, {lenient_integer("image", "$.id")} AS id,
             {lenient_integer(f"json_extract(image, {owner_path})", "$")} AS owner_id,
             CASE WHEN op <> 'd' THEN json_extract_string(image, {info_path}) END AS asset_info,
             {lenient_integer("doc", "$.ts_ms")} AS ts_ms
      FROM (SELECT *, json_extract(doc, CASE WHEN op = 'd' THEN '$.before' ELSE '$.after' END) AS image
            FROM (SELECT *, {json_string("doc", "$.op")} AS op FROM ({docs_sql}))))
WHERE coalesce({json_string("doc", "$.source.db")}, 'testdb') = 'testdb'
  AND coalesce({json_string("doc", "$.source.table")}, 'asset') = 'asset'"""


ENVELOPE_DOCS = json_objects("cdc_envelopes")
ENVELOPES = read_envelopes(ENVELOPE_DOCS)
ENVELOPE_EVENTS = f"SELECT * FROM ({ENVELOPES}) WHERE reject_reason IS NULL"

MESSAGES = f"""
SELECT *, CASE
  WHEN doc IS NULL THEN 'bad_json'
  WHEN NOT list_has_all(['op', 'id', 'ownerId', 'assetInfo', 'ts_ms'], json_keys(doc)) THEN 'unknown_member'
  WHEN (op IS NULL AND json_type(doc, '$.op') <> 'NULL') OR (id IS NULL AND json_type(doc, '$.id') <> 'NULL')
    OR (owner_id IS NULL AND json_type(doc, '$.ownerId') <> 'NULL')
    OR (asset_info IS NULL AND json_type(doc, '$.assetInfo') <> 'NULL')
    OR (ts_ms IS NULL AND json_type(doc, '$.ts_ms') <> 'NULL') THEN 'wrong_type'
  WHEN op IS NULL OR owner_id IS NULL OR ts_ms IS NULL THEN 'missing_field' END AS reject_reason
FROM (SELECT seq, doc, {json_string("doc", "$.op")} AS op, {json_integer("doc", "$.id")} AS id,
             {json_integer("doc", "$.ownerId")} AS owner_id, {json_string("doc", "$.assetInfo")} AS asset_info,
             {json_integer("doc", "$.ts_ms")} AS ts_ms
      FROM ({json_objects("topic_messages")}))"""
MESSAGE_EVENTS = f"SELECT * FROM ({MESSAGES}) WHERE reject_reason IS NULL"

WIRE_MESSAGE = "json_object('op', op, 'id', id, 'ownerId', owner_id, 'assetInfo', asset_info, 'ts_ms', ts_ms)::VARCHAR"
