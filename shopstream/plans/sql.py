"""Shared SQL fragments (DuckDB dialect) used by the SQL checks of the queries.

They restate the decoding rules in plain SQL: one row per payload or seq,
JSON objects only, fields as text, UTC day and hour from epoch
milliseconds.
"""

# Day and two-digit hour of an epoch-millisecond column, in UTC.
def day_sql(col: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor({col} / 86400000) AS INTEGER) AS VARCHAR)"


def hour_sql(col: str) -> str:
    return f"lpad(CAST(CAST(floor(({col} % 86400000) / 3600000) AS INTEGER) AS VARCHAR), 2, '0')"


def field_sql(name: str) -> str:
    return f"json_extract_string(body, '$.{name}') AS {name}"


STARTUP_COLS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_COLS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]

#: payloads, accepted, startups, events.
LOG_CTES = f"""
payloads AS (
  SELECT DISTINCT ON (payload_id) payload_id, received_ms, landed_at, body FROM log_payloads
),
accepted AS (
  SELECT * FROM payloads
  WHERE body IS NOT NULL AND json_valid(body)
    AND starts_with(ltrim(body, ' ' || chr(9) || chr(10) || chr(13)), '{{')
),
startups AS (
  SELECT payload_id, {', '.join(field_sql(c) for c in STARTUP_COLS)},
         {day_sql('received_ms')} AS logDate, {hour_sql('received_ms')} AS logHour,
         received_ms AS ts, landed_at
  FROM accepted
  WHERE json_extract_string(body, '$.type') IS NOT DISTINCT FROM 'startup'
    AND json_extract_string(body, '$.mid') IS NOT NULL
),
events AS (
  SELECT payload_id, {', '.join(field_sql(c) for c in EVENT_COLS)},
         {day_sql('received_ms')} AS logDate, {hour_sql('received_ms')} AS logHour,
         received_ms AS ts, landed_at
  FROM accepted
  WHERE json_extract_string(body, '$.type') IS DISTINCT FROM 'startup'
    AND json_extract_string(body, '$.mid') IS NOT NULL
),
first_startups AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT mid, uid, appid, area, os, ch, type, vs, logDate, logHour, ts,
           row_number() OVER (PARTITION BY mid, logDate
                              ORDER BY ts, uid NULLS LAST, appid NULLS LAST, area NULLS LAST,
                                       os NULLS LAST, ch NULLS LAST, vs NULLS LAST) AS rn
    FROM startups) WHERE rn = 1
)"""


def pair_sql(name: str) -> str:
    return (f"list_extract(list_filter(r, lambda p: p.name = '{name}'), -1).value AS {name}")


ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
                "trade_body"]

#: entries (shop, one per seq), order_elems, orders (the order table).
CHANGE_CTES = f"""
entries AS (
  SELECT DISTINCT ON (seq) * FROM change_entries WHERE database = 'shop'
),
order_elems AS (
  SELECT seq, pos, {', '.join(pair_sql(c) for c in ORDER_FIELDS)}
  FROM (SELECT seq, generate_subscripts(after_rows, 1) - 1 AS pos, unnest(after_rows) AS r
        FROM entries
        WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT'
          AND after_rows IS NOT NULL)
),
orders AS (
  SELECT id, province_id, consignee, order_comment,
         CASE WHEN consignee_tel IS NULL THEN NULL
              ELSE '*******' || substr(consignee_tel, 8) END AS consignee_tel,
         order_status, payment_way, user_id, img_url,
         CASE WHEN regexp_full_match(total_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(round(CAST(total_amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) END
           AS total_amount,
         expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
         out_trade_no, trade_body,
         split_part(create_time, ' ', 1) AS create_date,
         CASE WHEN strpos(create_time, ' ') > 0
              THEN split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) END
           AS create_hour
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn
        FROM order_elems WHERE id IS NOT NULL AND create_time IS NOT NULL)
  WHERE rn = 1
)"""


def _with(parts: list[str], select: str, extra: str) -> str:
    ctes = ",\n".join(parts + ([extra.strip()] if extra.strip() else []))
    return f"WITH {ctes}\n{select}"


def with_logs(select: str, extra: str = "") -> str:
    """``select`` over the log CTEs plus ``extra`` CTE definitions."""
    return _with([LOG_CTES], select, extra)


def with_changes(select: str, extra: str = "") -> str:
    return _with([CHANGE_CTES], select, extra)


def with_both(select: str, extra: str = "") -> str:
    return _with([LOG_CTES, CHANGE_CTES], select, extra)
