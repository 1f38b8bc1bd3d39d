"""Tests for the protobuf payload codec. The malformed payloads are synthetic."""

import random

import pytest

from tallybrook.functions.protobuf import decode_number, encode_number
from tests.building import make_single_column_df, proto, varint
from tests.comparing import assert_rows

PAYLOADS = {
    "0800": 0,
    "087F": 127,
    "08AC02": 300,
    "08FFFFFFFFFFFFFFFFFF01": -1,
    "08FFFFFFFF0F": -1,
    "088580808010": 5,
    "0885808080808080808000": 5,
    "880005": 5,
    "08011002": 1,
    "080180808080800102": 1,
    "08010802": 2,
    "0A0208070803": 3,
    "08031A020807": 3,
    "2508010802083C": 60,
    "0807290803080308030803": 7,
    "080113080214": 1,
    "131B1C140809": 9,
    "": None,
    "08": None,
    "0880": None,
    "1001": None,
    "3432": None,
    "0A0105": None,
    "08FFFFFFFFFFFFFFFFFFFF01": None,
    "08010000": None,
    "08011601": None,
    "08011701": None,
    "08011A0963": None,
    "08011AFFFFFFFFFFFFFFFF7F": None,
    "08011AFFFFFFFFFFFFFFFFFF01": None,
    "080125000000": None,
    "080113": None,
    "080114": None,
    "0801131C": None,
    "13080214": None,
}


def decode_payloads(spark, payloads):
    df = make_single_column_df(spark, "payload BINARY", payloads).repartition(2)
    return df.select("payload", decode_number("payload"))


def read_varint(stream):
    value = 0
    for shift in range(0, 70, 7):
        byte = stream.pop(0)
        value |= (byte & 127) << shift
        if byte < 128:
            return value % 2**64
    raise ValueError("varint too long")


def read_fields(stream, group=None):
    number = None
    while stream or group:
        field_number, wire_type = divmod(read_varint(stream), 8)
        if (
            field_number == 0
            or wire_type > 5
            or (wire_type == 4 and field_number != group)
        ):
            raise ValueError("bad tag")
        if wire_type == 4:
            break
        if wire_type == 3:
            read_fields(stream, field_number)
        elif wire_type == 0:
            value = read_varint(stream)
            number = (value + 2**31) % 2**32 - 2**31 if field_number == 1 else number
        else:
            for _ in range({1: 8, 5: 4}.get(wire_type) or read_varint(stream)):
                stream.pop(0)
    return number


def reference_decode(payload):
    try:
        return read_fields(list(payload))
    except (IndexError, ValueError):
        return None


def random_payload(rng, depth=0):
    def random_field():
        field_number = rng.choice([1, 1, 2, 300])
        wire_type = rng.choice([0, 0, 1, 2, 3, 5])
        tag = varint(field_number << 3 | wire_type)
        if wire_type == 3:
            nested_payload = random_payload(rng, depth + 1) if depth < 2 else b""
            return tag + nested_payload + varint(field_number << 3 | 4)
        if wire_type == 0:
            return tag + varint(rng.getrandbits(rng.randint(1, 64)))
        size = {1: 8, 5: 4}.get(wire_type) or rng.choice([0, 3, 130])
        return tag + (varint(size) if wire_type == 2 else b"") + rng.randbytes(size)

    payload = bytearray(b"".join(random_field() for _ in range(rng.randint(1, 4))))
    if rng.random() < 0.15:
        payload[rng.randrange(len(payload))] = rng.getrandbits(8)
    return bytes(payload[: -1 if rng.random() < 0.1 else None])


def test_decodes_known_payloads(spark):
    expected = [
        (bytes.fromhex(payload_hex), number) for payload_hex, number in PAYLOADS.items()
    ]
    expected.append((None, None))
    assert_rows(decode_payloads(spark, [payload for payload, _ in expected]), expected)


def test_decoder_matches_reference_on_random_payloads(spark):
    rng = random.Random(3)
    payloads = [random_payload(rng) for _ in range(4000)]
    payloads += [
        bytes([first, second]) for first in range(7, 10) for second in range(256)
    ]
    expected = [(payload, reference_decode(payload)) for payload in payloads]
    assert 1000 < sum(number is not None for _, number in expected) < 3500
    assert_rows(decode_payloads(spark, payloads), expected)


@pytest.mark.parametrize(
    "filler", [b"\x10\x01" * 50_000, b"\x12" + varint(10**6) + bytes(10**6)], ids=len
)
def test_large_payloads_are_fully_parsed(spark, filler):
    assert decode_payloads(spark, [proto(1) + filler + proto(2)]).first()[1] == 2


def test_encoding_is_minimal_and_round_trips(spark):
    boundaries = [
        sign * 2**bits + offset
        for bits in range(31)
        for offset in (-1, 0)
        for sign in (1, -1)
    ]
    numbers = [*boundaries, 2**31 - 1, -(2**31)]
    numbers_df = make_single_column_df(spark, "number INT", [*numbers, None])
    encoded_df = numbers_df.withColumn("payload", encode_number("number"))
    assert_rows(
        encoded_df.withColumn("again", decode_number("payload")),
        [*((number, proto(number), number) for number in numbers), (None, None, None)],
    )
