"""Decoder for the packed binary meter-reading layout, as a user would write one.

Layout, big-endian: ``'M'``, a version byte, meter_id int64, account_id int64,
register_wh uint32 (cumulative register), read_at uint32 (epoch seconds), flags uint16
(bit 0 estimated, bit 2 register reset); version 2 adds voltage_dv uint16 (decivolts).
Version 1 is 28 bytes long, version 2 is 30.
"""

from __future__ import annotations

import struct

from pyspark.sql import types as T

METER_READING_TYPE = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("register_wh", T.LongType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("flags", T.IntegerType()),
        T.StructField("voltage_dv", T.IntegerType()),
    ]
)

# struct formats of the two layout versions, after the two header bytes
_V1 = ">qqIIH"
_V2 = ">qqIIHH"
_LENGTHS = {1: 28, 2: 30}


def decode_meter_packed(body: bytes) -> dict:
    """Decode one packed meter reading; raises ``ValueError`` naming what is wrong."""
    if len(body) < 2:
        raise ValueError(f"body of {len(body)} bytes is too short for a meter reading")
    if body[0] != 0x4D:
        raise ValueError(f"first byte is 0x{body[0]:02X}, expected 'M'")
    version = body[1]
    expected = _LENGTHS.get(version)
    if expected is None:
        raise ValueError(f"unknown layout version {version}")
    if len(body) != expected:
        raise ValueError(f"version {version} needs {expected} bytes, got {len(body)}")
    if version == 1:
        meter_id, account_id, register_wh, epoch, flags = struct.unpack_from(_V1, body, 2)
        voltage = None
    else:
        meter_id, account_id, register_wh, epoch, flags, voltage = struct.unpack_from(_V2, body, 2)
    return {
        "meter_id": meter_id,
        "account_id": account_id,
        "register_wh": register_wh,
        "read_at": epoch * 1_000_000,
        "flags": flags,
        "voltage_dv": voltage,
    }
