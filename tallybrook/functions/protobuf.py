"""Protobuf codec for number messages: proto2, with ``required int32 number = 1``.

Encoding and decoding use Spark SQL expressions, so they need neither the optional protobuf
connector nor Python workers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Protobuf wire types; 6 and 7 are undefined.
VARINT, FIXED_64, LENGTH_DELIMITED, GROUP_START, GROUP_END, FIXED_32 = range(6)
NUMBER_TAG = 1 << 3 | VARINT
MAX_VARINT_BYTES = 10


def encode_number(column: str) -> Column:
    """Encode the named integer column as a minimal-length payload, preserving nulls."""
    number = f"bigint(`{column}`)"
    hex_bytes = []
    for position in range(MAX_VARINT_BYTES):
        shifted = f"shiftrightunsigned({number}, {7 * position})"
        byte = f"IF({shifted} >= 0 AND {shifted} < 128, {shifted}, ({shifted} & 127) | 128)"
        should_emit = f"{shifted} != 0" if position else "true"
        hex_bytes.append(f"IF({should_emit}, lpad(hex({byte}), 2, '0'), '')")
    return F.expr(f"unhex(concat('{NUMBER_TAG:02X}', {', '.join(hex_bytes)}))")


def decode_number(column: str) -> Column:
    """Decode the named payload column, returning null if it is malformed or has no number.

    Unknown fields are skipped. If the number field repeats, its last value is used. Payloads with
    only the number field (nearly all traffic) take a fast path that avoids field-by-field parsing.
    """
    payload, tag = f"`{column}`", f"{NUMBER_TAG:02X}"
    number_only_pattern = f"^{tag}([89A-F].){{0,{MAX_VARINT_BYTES - 1}}}[0-7].$"
    low_bits = " | ".join(
        f"shiftleft(coalesce({_byte_at(payload, i + 1)}, 0L) & 127, {7 * i})"
        for i in range(5)
    )
    return F.expr(f"""CASE
        WHEN length({payload}) = 2 AND {payload} >= X'{tag}00' AND {payload} <= X'{tag}7F'
            THEN ascii(string(substr({payload}, 2)))
        WHEN hex({payload}) RLIKE '{number_only_pattern}' THEN {_int32(low_bits)}
        ELSE {_let("bytes", payload, _parse_number_field_sql())} END""")


def _byte_at(data: str, offset: str | int) -> str:
    """Build SQL for the byte value at ``offset``, or null past the end of ``data``."""
    return f"bigint(conv(hex(substr({data}, {offset} + 1, 1)), 16, 10))"


def _int32(value: str) -> str:
    """Build SQL that interprets the low 32 bits of a 64-bit value as a signed integer."""
    return f"int(shiftright(shiftleft({value}, 32), 32))"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _varint_at(offset: str) -> str:
    """Build SQL for the ``(value, size)`` of a varint in ``bytes``; null size if unterminated."""
    byte = _byte_at("bytes", f"int({offset}) + i")
    next_state = """named_struct(
        'value', so_far.value | shiftleft(octet & 127, 7 * i),
        'size', IF(octet < 128, i + 1, NULL))"""
    return f"""aggregate(
        sequence(0, {MAX_VARINT_BYTES - 1}),
        named_struct('value', 0L, 'size', int(NULL)),
        (so_far, i) -> IF(so_far.size IS NULL, {_let("octet", byte, next_state)}, so_far))"""


def _parse_number_field_sql() -> str:
    """Build SQL that parses the fields in ``bytes``, each a ``tag`` followed by ``content``.

    The ``seen`` accumulator tracks the bytes consumed (null after the first parse error), the
    last top-level number, and a stack of field numbers for the open groups, innermost first.
    """
    field_number = "shiftrightunsigned(tag.value, 3)"
    wire_type = "(tag.value & 7)"
    next_state = f"""named_struct(
        'size', seen.size + tag.size + CASE
            WHEN {field_number} = 0 THEN NULL
            WHEN {wire_type} = {VARINT} THEN content.size
            WHEN {wire_type} = {FIXED_64} THEN 8
            WHEN {wire_type} = {LENGTH_DELIMITED}
                AND content.value >= 0 AND content.value <= length(bytes)
                THEN content.size + content.value
            WHEN {wire_type} = {GROUP_START} THEN 0
            WHEN {wire_type} = {GROUP_END} AND get(seen.groups, 0) = {field_number} THEN 0
            WHEN {wire_type} = {FIXED_32} THEN 4 END,
        'number', IF(tag.value = {NUMBER_TAG} AND size(seen.groups) = 0,
            {_int32("content.value")}, seen.number),
        'groups', CASE {wire_type}
            WHEN {GROUP_START} THEN concat(array({field_number}), seen.groups)
            WHEN {GROUP_END} THEN slice(seen.groups, 2, size(seen.groups))
            ELSE seen.groups END)"""
    parse_step = _let(
        "tag",
        _varint_at("seen.size"),
        _let("content", _varint_at("seen.size + tag.size"), next_state),
    )
    # The payload length bounds the field count; iterations past the end are no-ops.
    return f"""aggregate(
        array_repeat(true, length(bytes)),
        named_struct('size', 0L, 'number', int(NULL), 'groups', CAST(array() AS ARRAY<BIGINT>)),
        (seen, unused) -> IF(seen.size < length(bytes), {parse_step}, seen),
        seen -> IF(seen.size = length(bytes) AND size(seen.groups) = 0, seen.number, NULL))"""
