"""DuckDB SQL fragments shared by the SQL equivalents of the named queries."""

from eventpipe import record

POSTED_COLUMNS = ", ".join(f'"{name}"' for name in record.POSTED_SCHEMA)
CLEAN_COLUMNS = ", ".join(record.CLEAN_SCHEMA)
STORED_COLUMNS = CLEAN_COLUMNS.replace("ind,", "ind::BIGINT AS ind,")


def to_utc(timestamp_col: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_col}))"


def parse_tags(tag_list_col: str) -> str:
    normalized_tags = f"list_transform(string_split({tag_list_col}, ','), lambda piece: lower(trim(piece, ' ')))"
    return f"list_distinct(list_filter({normalized_tags}, lambda tag: tag <> ''))"


def is_json_object(json_col: str) -> str:
    return f"coalesce(CASE WHEN json_valid({json_col}) THEN json_type({json_col}) = 'OBJECT' END, false)"


TRUE_COUNT = """
    CASE WHEN regexp_full_match(follower_count, '[0-9]{1,18}([.][0-9]{1,9})?[kMB]?')
    THEN TRY_CAST(floor(TRY_CAST(rtrim(follower_count, 'kMB') AS DECIMAL(27, 9))
        * CASE right(follower_count, 1)
            WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END) AS BIGINT)
    END"""

_EXPANDED_COUNT = """
    replace(follower_count, right(follower_count, 1), repeat('0',
        CASE right(follower_count, 1) WHEN 'k' THEN 3 WHEN 'M' THEN 6 WHEN 'B' THEN 9 END))"""

STANDARD_COUNT = rf"""
    CASE WHEN regexp_full_match({_EXPANDED_COUNT}, '\s*[+-]?[0-9]*([.][0-9]*)?')
    THEN TRY_CAST(regexp_replace({_EXPANDED_COUNT}, '\s*([+-]?)([0-9]*).*', '\10\2') AS INTEGER)
    END"""


def build_clean_sql(
    source: str, passthrough_cols: str = "", follower_count_expr: str = STANDARD_COUNT
) -> str:
    """Build a subquery that selects ``passthrough_cols`` and the cleaned fields of each source row.

    Each column in ``passthrough_cols`` must be followed by a comma.
    """
    return f"""(
        SELECT {passthrough_cols}
            TRY_CAST("index" AS INTEGER) AS ind,
            nullif(unique_id, '') AS unique_id,
            nullif(nullif(title, '{record.PLACEHOLDERS["title"]}'), '') AS title,
            nullif(nullif(description, '{record.PLACEHOLDERS["description"]}'), '') AS description,
            {follower_count_expr} AS follower_count,
            nullif(tag_list, '') AS tag_list,
            nullif(is_image_or_video, '') AS is_image_or_video,
            nullif(nullif(image_src, '{record.PLACEHOLDERS["image_src"]}'), '') AS image_src,
            TRY_CAST(downloaded AS INTEGER) AS downloaded,
            nullif(replace(save_location, '{record.LOCATION_PREFIX}', ''), '') AS save_location,
            nullif(category, '') AS category
        FROM {source})"""


def with_json_object(source: str, json_col: str) -> str:
    """Build a subquery that adds ``doc``: ``json_col`` if it is a single JSON object, else null."""
    return f"(SELECT *, CASE WHEN {is_json_object(json_col)} THEN {json_col} END AS doc FROM {source})"


def build_decode_sql(source: str, json_col: str) -> str:
    """Build a subquery that adds ``malformed`` and the twelve wire fields parsed from ``json_col``."""
    field_exprs = ", ".join(
        (
            f"""doc ->> '{name}' AS "{name}" """
            if data_type == "string"
            else f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT')
                 THEN TRY_CAST(doc ->> '{name}' AS INTEGER) END AS "{name}" """
        )
        for name, data_type in record.WIRE_SCHEMA.items()
    )
    return f"(SELECT *, doc IS NULL AS malformed, {field_exprs} FROM {with_json_object(source, json_col)})"


def build_validation_sql(source: str, json_col: str) -> str:
    """Build a subquery that adds the eleven required fields parsed from ``json_col``, and ``errors``."""
    field_exprs = ", ".join(
        (
            f"""CASE WHEN json_type(doc, '{name}') NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT')
            THEN doc ->> '{name}' END AS "{name}" """
            if data_type == "string"
            else f"""CASE WHEN regexp_full_match(doc ->> '{name}', '[+-]?[0-9]+')
                 THEN TRY_CAST(doc ->> '{name}' AS BIGINT) END AS "{name}" """
        )
        for name, data_type in record.POSTED_SCHEMA.items()
    )
    error_exprs = ", ".join(
        f"""CASE WHEN (doc ->> '{name}') IS NULL THEN '{name}:missing'
                 WHEN "{name}" IS NULL THEN '{name}:type' END"""
        for name in sorted(record.POSTED_SCHEMA)
    )
    return f"""(
        SELECT *, if(doc IS NULL, 'body:malformed', concat_ws(',', {error_exprs})) AS errors
        FROM (SELECT *, {field_exprs} FROM {with_json_object(source, json_col)}))"""


def build_top_pins_sql(source: str, top_n: int) -> str:
    """Build a query for the ``top_n`` pins by follower count in each category."""
    return f"""
        SELECT category,
            (row_number() OVER (
                PARTITION BY category ORDER BY max(follower_count) DESC, unique_id))::INTEGER
                AS position,
            unique_id, max(follower_count) AS follower_count
        FROM {source} WHERE unique_id IS NOT NULL AND follower_count IS NOT NULL
        GROUP BY category, unique_id QUALIFY position <= {top_n}"""


MESSAGES = f"""(
    SELECT msg_partition, msg_offset, {to_utc("msg_time")} AS msg_time, decode(msg_value) AS payload
    FROM pin_topic)"""
DECODED_MESSAGES = build_decode_sql(MESSAGES, "payload")
CLEAN_MESSAGES = build_clean_sql(
    DECODED_MESSAGES, "msg_partition, msg_offset, msg_time,"
)

VALIDATED_REQUESTS = build_validation_sql("pin_requests", "body")
ACCEPTED_REQUESTS = (
    f"(SELECT {POSTED_COLUMNS} FROM {VALIDATED_REQUESTS} WHERE errors = '')"
)

OBJECTS = f"""(
    SELECT object_key, {to_utc("stored_at")} AS stored_at, body
    FROM archive_objects WHERE regexp_full_match(object_key, 'events/[^/]*[.]json'))"""
EVENTS = build_decode_sql(
    rf"(SELECT * FROM {OBJECTS} WHERE regexp_matches(body, '[^ \t\r\n]'))", "body"
)
CLEAN_EVENTS = build_clean_sql(EVENTS, "object_key, stored_at,")

CLEAN_RAW_PINS = build_clean_sql(
    "raw_pins", f"event_no, {to_utc('archived_at')} AS archived_at,"
)
