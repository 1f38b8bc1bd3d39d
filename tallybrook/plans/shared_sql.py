"""Shared DuckDB SQL fragments used to build the queries' ``*_SQL`` statements.

They are implemented independently of the Spark expressions so the two can be cross-checked.
"""


def lower_sql(token: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's omits dotted capital I and final sigma."""
    dotted = f"replace({token}, 'İ', 'i' || chr(775))"
    final_sigma = r"'([\p{Lu}\p{Ll}\p{Lt}][\p{Lm}\x{307}]*)Σ(\p{Lm}*(?:$|\p{Lo}))'"
    return rf"lower(regexp_replace({dotted}, {final_sigma}, '\1ς\2', 'g'))"


def words_sql(table: str, text_col: str) -> str:
    """Build a subquery with one row per word: ``word_no``, ``word`` and the other table columns."""
    return rf"""(
        SELECT *, {lower_sql("token")} AS word FROM (
            SELECT * EXCLUDE (tokens), unnest(tokens) AS token,
                   generate_subscripts(tokens, 1)::INT AS word_no
            FROM (SELECT * EXCLUDE ({text_col}), regexp_extract_all({text_col}, '\p{{L}}+') AS tokens
                  FROM {table})))"""


def integer_sql(text: str) -> str:
    """Build SQL that parses a string as an int32, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INT) END"


def proto_hex_sql(number: str) -> str:
    """Build SQL that serializes a number as a hex-encoded proto2 payload."""
    unsigned = f"(({number}::HUGEINT + (1::HUGEINT << 64)) % (1::HUGEINT << 64))"
    return f"""'08' || array_to_string([
        printf('%02X', (({unsigned} >> (7 * i)) % 128)::INT
                       + IF({unsigned} >> (7 * i + 7) > 0, 128, 0))
        FOR i IN range(10) IF i = 0 OR {unsigned} >> (7 * i) > 0], '')"""


LINE_WORDS = words_sql("text_lines", "line_text")
FILE_WORDS = words_sql("text_files", "body")

MEASURED_LINES = r"""(
    SELECT *, length(regexp_replace(line_text, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::INT AS length,
           regexp_full_match(line_text, '[\x00-\x20]*') AS blank
    FROM text_lines)"""

REPORTS = f"""(
    SELECT *, {integer_sql("new_confirmed")} AS good, coalesce(good, 0) AS confirmed,
           coalesce(subregion1_name, '') AS region_name
    FROM daily_cases)"""


def _deliveries_sql(table: str) -> str:
    return f"""(
        SELECT message_id, publisher_id, payload,
               make_timestamp(epoch_us(published_at)) AS published_at,
               make_timestamp(epoch_us(received_at)) AS received_at
        FROM {table})"""


DELIVERIES = _deliveries_sql("number_messages")
TEXT_DELIVERIES = _deliveries_sql("text_messages")

_VARINT = "(?:[89A-F].){0,9}[0-7]."


def _varint_value_sql(digits: str) -> str:
    return f"""list_sum([(('0x' || substr({digits}, 2 * i + 1, 2))::INT % 128)::HUGEINT << (7 * i)
                         FOR i IN range(length({digits}) // 2)])"""


# Recursively parse the hex encoding of each distinct payload, one protobuf field at a time.
DECODED = f"""(
    WITH RECURSIVE walk(payload, rest, found, open_groups) AS (
        SELECT DISTINCT payload, hex(payload), NULL::HUGEINT, []::HUGEINT[] FROM number_messages
        UNION ALL
        SELECT payload, substr(rest, taken::BIGINT + 1),
               IF(tag = 8 AND len(open_groups) = 0, content % 4294967296, found),
               CASE tag % 8 WHEN 3 THEN list_prepend(tag // 8, open_groups)
                            WHEN 4 THEN open_groups[2:] ELSE open_groups END
        FROM (
            SELECT *, length(tag_digits) + CASE tag % 8
                WHEN 0 THEN nullif(length(content_digits), 0)
                WHEN 1 THEN 16
                WHEN 2 THEN length(content_digits) + 2 * content
                WHEN 3 THEN 0
                WHEN 4 THEN IF(open_groups[1] = tag // 8, 0, NULL)
                WHEN 5 THEN 8 END AS taken
            FROM (
                SELECT *, {_varint_value_sql("tag_digits")} AS tag,
                       {_varint_value_sql("content_digits")} AS content
                FROM (SELECT *, regexp_extract(rest, '^{_VARINT}') AS tag_digits,
                             regexp_extract(rest, '^{_VARINT}({_VARINT})', 1) AS content_digits
                      FROM walk)))
        WHERE tag >= 8 AND taken <= length(rest))
    SELECT deliveries.*, IF(found >= 2147483648, found - 4294967296, found)::INT AS number
    FROM {DELIVERIES} deliveries
    LEFT JOIN (SELECT * FROM walk WHERE rest = '' AND len(open_groups) = 0) USING (payload))"""

NUMBERS = f"""(
    SELECT *, date_trunc('minute', received_at) AS window_start
    FROM {DECODED} WHERE number IS NOT NULL)"""

TEXT_NUMBERS = f"""(
    SELECT *, {integer_sql("payload::VARCHAR")} AS number,
           date_trunc('minute', received_at) AS window_start
    FROM {TEXT_DELIVERIES} WHERE number IS NOT NULL)"""

MINUTE_MEANS = f"""(
    SELECT window_start, count(*) AS n, avg(number) AS mean FROM {NUMBERS} GROUP BY ALL)"""
