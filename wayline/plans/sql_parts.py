"""Shared DuckDB SQL fragments used by the SQL equivalents of the plans."""

from __future__ import annotations

HAS_POINT = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
PATH_ORDER = "report_time, msg_partition, msg_offset, item_pos"
PATH_ORDER_DESC = "report_time DESC, msg_partition DESC, msg_offset DESC, item_pos DESC"
REPORT_KEY = "msg_partition, msg_offset, item_pos"


def km(lat1: str, lon1: str, lat2: str = "latitude", lon2: str = "longitude") -> str:
    haversine = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return (
        f"(6371 * (2 * atan2(sqrt({haversine}), sqrt(greatest(0, 1 - {haversine})))))"
    )


def to_hundredths(kilometres: str) -> str:
    return f"CAST(round_even({kilometres} * 100, 0) AS BIGINT)"


def floor_div(value: str, divisor: int) -> str:
    return (
        f"((({value}) - (({value}) % {divisor} + {divisor}) % {divisor}) // {divisor})"
    )


def slot(time_col: str, seconds: int) -> str:
    return floor_div(f"epoch_us({time_col})", seconds * 1_000_000)


def epoch_to_timestamp(epoch_seconds: str) -> str:
    return f"make_timestamptz(CAST(({epoch_seconds}) * 1000000 AS BIGINT))"


def day(time_col: str) -> str:
    return f"(DATE '1970-01-01' + CAST({slot(time_col, 86_400)} AS INTEGER))"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def nearest_rank_percentile(value: str, percent: int) -> str:
    """Build an aggregate expression that returns the value at rank ceil(percent * n / 100)."""
    return f"list({value} ORDER BY {value})[(count(*) * {percent} + 99) // 100]"


def legs(points_query: str, partition_by: str, order_by: str = PATH_ORDER) -> str:
    """Add the previous point's coordinates and time, and the `leg` distance from it in hundredths of a km."""
    return f"""
    SELECT *, {to_hundredths(km("from_lat", "from_lon"))} AS leg FROM (
        SELECT *, lag(latitude) OVER path AS from_lat, lag(longitude) OVER path AS from_lon,
               lag({order_by.split(",")[0]}) OVER path AS from_time
        FROM ({points_query}) WINDOW path AS (PARTITION BY {partition_by} ORDER BY {order_by}))"""


def explode_windows(table: str, time_col: str = "msg_time") -> str:
    """Explode each row of `table` into its two overlapping 30-second windows."""
    return f"""
    SELECT *, {epoch_to_timestamp("pane * 15")} AS window_start, {epoch_to_timestamp("pane * 15 + 30")} AS window_end
    FROM (SELECT *, unnest([{slot(time_col, 15)}, {slot(time_col, 15)} - 1]) AS pane FROM {table})"""


def _json_number(path: str, json_types: str, target_type: str) -> str:
    return f"CASE WHEN json_type(vehicle, '{path}') IN ({json_types}) THEN try_cast(vehicle ->> '{path}' AS {target_type}) END"


def vehicles(envelopes_query: str) -> str:
    """Flatten the `data` column of `envelopes_query` into one row per vehicle object."""
    integer_types = "'BIGINT', 'UBIGINT'"
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    double_exprs = ", ".join(
        f"{_json_number(f'$.attributes.{name}', numeric_types, 'DOUBLE')} AS {name}"
        for name in ("bearing", "latitude", "longitude", "speed")
    )
    return f"""
    SELECT *, vehicle ->> '$.id' AS id, vehicle ->> '$.type' AS resource_type, {double_exprs},
           vehicle ->> '$.attributes.current_status' AS current_status,
           {_json_number("$.attributes.current_stop_sequence", integer_types, "INTEGER")} AS current_stop_sequence,
           vehicle ->> '$.attributes.label' AS label,
           try_cast(vehicle ->> '$.attributes.updated_at' AS TIMESTAMPTZ) AS updated_at,
           vehicle ->> '$.relationships.route.data.id' AS route,
           vehicle ->> '$.relationships.stop.data.id' AS stop,
           vehicle ->> '$.relationships.trip.data.id' AS trip
    FROM (
        SELECT * EXCLUDE (data, items), unnest(items) AS vehicle,
               CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
        FROM (SELECT *, CASE json_type(data) WHEN 'ARRAY' THEN data -> '$[*]' ELSE [data] END AS items
              FROM ({envelopes_query})))
    WHERE json_type(vehicle) = 'OBJECT'"""


def parse_event_lines(lines_table: str, order_by: str) -> str:
    """Add the forward-filled `event` name and, for data lines with valid JSON, the parsed `data`."""
    return f"""
    SELECT *,
           last_value(CASE WHEN starts_with(line, 'event:') THEN trim(line[7:], ' ') END IGNORE NULLS)
               OVER (PARTITION BY capture_id ORDER BY {order_by}) AS event,
           CASE WHEN starts_with(line, 'data:') THEN try_cast(line[6:] AS JSON) END AS data
    FROM {lines_table}"""


REPORTS_CTE = """reports AS (
    SELECT DISTINCT *, coalesce(updated_at, msg_time) AS report_time FROM vehicle_positions)"""

ENVELOPES_CTE = """envelopes AS (
    SELECT *, envelope ->> '$.event' AS event, envelope -> '$.data' AS data
    FROM (SELECT *, try_cast(text AS JSON) AS envelope
          FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)))"""

CHANGES_CTE = f"""{ENVELOPES_CTE},
changes AS (
    SELECT *, coalesce(updated_at, msg_time) AS report_time FROM ({vehicles(
        "SELECT msg_partition, msg_offset, msg_time, event, data FROM envelopes"
        " WHERE event IN ('reset', 'update', 'remove')")})),
topic_reports AS (SELECT * FROM changes WHERE event <> 'remove')"""

FILE_LINES_CTE = r"""file_lines AS (
    SELECT * EXCLUDE (raw), octet_length(CAST(raw AS BLOB)) AS n_bytes, try(decode(CAST(raw AS BLOB))) AS line
    FROM (
        SELECT * EXCLUDE (parts), unnest(parts) AS raw,
               CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS file_line, len(parts) AS n_parts
        FROM (SELECT * EXCLUDE (body),
                     regexp_split_to_array(CAST(body AS VARCHAR), '\\x0D\\x0A|\\x0D|\\x0A') AS parts
              FROM feed_files))
    WHERE raw <> '' OR file_line < n_parts - 1)"""

POINTS_CTE = r"""fields AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
        lambda field: nullif(CASE WHEN regexp_full_match(field, '".*"')
                                  THEN replace(field[2:-2], '\"', '"') ELSE field END, '')) AS f
    FROM point_lines WHERE line <> ''),
points AS (
    SELECT snapshot_id, file_name, line_no, f[1] AS trip,
           CASE WHEN NOT regexp_matches(f[2], '(?i)nan|inf') THEN try_cast(f[2] AS DOUBLE) END AS longitude,
           CASE WHEN NOT regexp_matches(f[3], '(?i)nan|inf') THEN try_cast(f[3] AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(f[4], ' *[+-]?\d+ *') THEN try_cast(f[4] AS BIGINT) END AS count
    FROM fields)"""

HOPS_CTE = f"""{REPORTS_CTE},
halts AS (
    SELECT * FROM reports
    WHERE current_status = 'STOPPED' AND id IS NOT NULL AND trip IS NOT NULL AND stop IS NOT NULL),
hops AS (
    SELECT * FROM (
        SELECT route, lag(stop) OVER run AS from_stop, stop AS to_stop,
               epoch_us(report_time) - epoch_us(lag(report_time) OVER run) AS micros
        FROM halts WINDOW run AS (PARTITION BY id, trip ORDER BY {PATH_ORDER}))
    WHERE from_stop <> to_stop)"""

PLATFORM_KEY = "route, stop, current_stop_sequence"
IS_HALT = """current_status = 'STOPPED' AND id IS NOT NULL AND route IS NOT NULL AND stop IS NOT NULL
    AND current_stop_sequence IS NOT NULL"""

SUCCESSORS_CTE = f"""{REPORTS_CTE},
departures AS (
    SELECT * FROM reports WHERE {IS_HALT}
    QUALIFY lead(({PLATFORM_KEY})) OVER (PARTITION BY id ORDER BY {PATH_ORDER}) IS DISTINCT FROM ({PLATFORM_KEY})),
platform_hops AS (
    SELECT {PLATFORM_KEY}, lead(stop) OVER path AS next_stop, lead(current_stop_sequence) OVER path AS next_sequence,
           epoch_us(lead(report_time) OVER path) - epoch_us(report_time) AS taken
    FROM departures WINDOW path AS (PARTITION BY id ORDER BY {PATH_ORDER})
    QUALIFY lead(route) OVER path = route AND next_sequence > current_stop_sequence),
successors AS (
    SELECT * FROM (
        SELECT {PLATFORM_KEY}, next_stop, next_sequence, count(*) AS n_hops, {nearest_rank_percentile("taken", 50)} AS micros
        FROM platform_hops GROUP BY {PLATFORM_KEY}, next_stop, next_sequence)
    QUALIFY row_number() OVER (PARTITION BY {PLATFORM_KEY} ORDER BY n_hops DESC, next_sequence, next_stop) = 1)"""
