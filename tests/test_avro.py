"""Avro schemas, binary reading and schema resolution."""

import datetime as dt
import decimal
import math
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuetables.functions import avro as A
from queuetables.functions.avro_columns import column_reader

V1 = (
    '{"type": "record", "name": "Event", "fields": [{"name": "event_id", "type": "long"},'
    '{"name": "user_id", "type": "long"},{"name": "event_type", "type": "string"},{"name": "value", "type": "double"}]}'
)
V2 = (
    '{"type": "record", "name": "Event", "fields": [{"name": "event_id", "type": "long"},'
    '{"name": "user_id", "type": "long"},{"name": "event_type", "type": "string"},{"name": "value", "type": "double"},'
    '{"name": "ts", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": null},'
    '{"name": "props", "type": ["null", "string"], "default": null}]}'
)
NESTED = """{"type": "record", "name": "Nested", "fields": [
  {"name": "ok", "type": "boolean"}, {"name": "n", "type": "int"}, {"name": "f", "type": "float"},
  {"name": "raw", "type": "bytes"},
  {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["A", "B"]}},
  {"name": "id", "type": {"type": "fixed", "name": "Id", "size": 2}},
  {"name": "xs", "type": {"type": "array", "items": "long"}},
  {"name": "m", "type": {"type": "map", "values": "string"}},
  {"name": "u", "type": ["int", "string"]},
  {"name": "child", "type": {"type": "record", "name": "Child", "fields": [{"name": "s", "type": "string"}]}}]}"""

EVENT = {"event_id": 1, "user_id": 46, "event_type": "click", "value": 1.5}


class ReadError(ValueError):
    pass


def reader_of(writer, reader=None):
    """Reads one body, between others, and raises if it can't be read."""
    read = column_reader(writer, reader)

    def one(body):
        values, errors = read(pa.array([None, b"", body, b"\xff", body], pa.binary()))
        assert errors[0].as_py() is None and values[0].as_py() is None
        assert values[2].as_py() == values[4].as_py() or values[2].as_py() != values[2].as_py()
        assert errors[2] == errors[4] or errors[2].as_py() is None
        if errors[2].as_py():
            assert values[2].as_py() is None
            raise ReadError(errors[2].as_py())
        return values[2].as_py()

    return one


def h(x):
    return bytes.fromhex(x)


def test_golden_v1():
    assert reader_of(V1)(h("025C0A636C69636B000000000000F83F")) == EVENT


def test_golden_v2_with_values_and_nulls():
    r = reader_of(V2)
    full = r(h("025C0A636C69636B000000000000F83F0280808982E2F5860602127B226B223A2038397D"))
    assert full == {**EVENT, "ts": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "props": '{"k": 89}'}
    assert r(h("025C0A636C69636B000000000000F83F0000")) == {**EVENT, "ts": None, "props": None}


def test_v1_read_as_v2_takes_defaults():
    assert reader_of(V1, V2)(h("025C0A636C69636B000000000000F83F")) == {**EVENT, "ts": None, "props": None}


def test_trailing_bytes_ignored():
    assert reader_of(V1)(h("025C0A636C69636B000000000000F83FFFFF")) == EVENT


@pytest.mark.parametrize("hexbody", ["025C0A636C69636B000000000000F8", "01025C0A636C69636B000000000000F83F", "", "02"])
def test_truncated_or_shifted_is_an_error(hexbody):
    with pytest.raises(ReadError):
        reader_of(V1)(h(hexbody))


def test_nested_types():
    v = reader_of(NESTED)(h("01050000003F02FF0261620402040002026B02760002027A04C3A9"))
    assert v == {
        "ok": True, "n": -3, "f": 0.5, "raw": b"\xff", "kind": "B", "id": b"ab", "xs": [1, 2],
        "m": [("k", "v")], "u": {"member0": None, "member1": "z"}, "child": {"s": "é"},
    }
    t = A.spark_type(A.parse_schema(NESTED)).simpleString()
    assert t == (
        "struct<ok:boolean,n:int,f:float,raw:binary,kind:string,id:binary,xs:array<bigint>,"
        "m:map<string,string>,u:struct<member0:int,member1:string>,child:struct<s:string>>"
    )


def test_negative_block_count():
    assert reader_of('{"type": "array", "items": "long"}')(h("0304020400")) == [1, 2]


def test_long_edges():
    r = reader_of('"long"')
    assert [r(h(x)) for x in ["00", "01", "02", "7E", "8001", "8101"]] == [0, -1, 1, 63, 64, -65]
    assert r(h("FEFFFFFFFFFFFFFFFF01")) == 2**63 - 1
    assert r(h("FFFFFFFFFFFFFFFFFF01")) == -(2**63)


def test_bad_union_and_enum_index():
    with pytest.raises(ReadError):
        reader_of('["null", "string"]')(h("04"))
    with pytest.raises(ReadError):
        reader_of('{"type": "enum", "name": "E", "symbols": ["A"]}')(h("02"))


def test_negative_length_and_huge_count():
    with pytest.raises(ReadError):
        reader_of('"string"')(h("01"))
    with pytest.raises(ReadError):
        reader_of('{"type": "array", "items": "long"}')(h("FEFFFFFF0F"))


def test_resolution_alias_promotion_defaults():
    writer = (
        '{"type": "record", "name": "Reading", "fields": [{"name": "sensor_id", "type": "long"},'
        '{"name": "value", "type": "float"}, {"name": "gone", "type": "string"}]}'
    )
    reader = (
        '{"type": "record", "name": "Reading", "fields": [{"name": "device_id", "type": "long", "aliases": ["sensor_id"]},'
        '{"name": "value", "type": "double"},'
        '{"name": "quality", "type": {"type": "enum", "name": "Q", "symbols": ["GOOD", "BAD"]}, "default": "GOOD"},'
        '{"name": "tags", "type": {"type": "map", "values": "string"}, "default": {}}]}'
    )
    body = bytes([0x0E]) + struct.pack("<f", 0.1) + bytes([0x02]) + b"x"
    v = reader_of(writer, reader)(body)
    assert v == {"device_id": 7, "value": struct.unpack("<f", struct.pack("<f", 0.1))[0], "quality": "GOOD", "tags": []}
    assert A.check_compatible(writer, reader) == (True, "")


def test_incompatible_schemas():
    ok, why = A.check_compatible('"string"', '"long"')
    assert not ok and why
    reader_needs_field = '{"type": "record", "name": "R", "fields": [{"name": "a", "type": "long"}]}'
    writer_without = '{"type": "record", "name": "R", "fields": []}'
    assert not A.check_compatible(writer_without, reader_needs_field)[0]
    assert A.check_compatible(reader_needs_field, reader_needs_field)[0]


def test_recursive_record_has_no_spark_type():
    rec = '{"type": "record", "name": "Node", "fields": [{"name": "next", "type": ["null", "Node"]}]}'
    with pytest.raises(A.AvroSchemaError):
        A.spark_type(A.parse_schema(rec))


def _jvm_encode(spark, schema_json, record):
    """Encode a record with the Apache Avro library on the JVM (an independent writer)."""
    jvm = spark._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    rec = jvm.org.apache.avro.generic.GenericData.Record(schema)
    for k, v in record.items():
        rec.put(k, v)
    out = jvm.java.io.ByteArrayOutputStream()
    enc = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(out, None)
    jvm.org.apache.avro.generic.GenericDatumWriter(schema).write(rec, enc)
    enc.flush()
    return bytes(out.toByteArray())


@settings(max_examples=40, deadline=None)
@given(
    event_id=st.integers(-(2**63), 2**63 - 1),
    user_id=st.integers(-(2**31), 2**31),
    event_type=st.text(max_size=20),
    value=st.floats(allow_nan=False),
)
def test_matches_the_jvm_avro_writer(spark, event_id, user_id, event_type, value):
    body = _jvm_encode(spark, V1, {"event_id": event_id, "user_id": user_id, "event_type": event_type, "value": value})
    got = reader_of(V1)(body)
    assert got["event_id"] == event_id and got["user_id"] == user_id and got["event_type"] == event_type
    assert got["value"] == value or (math.isnan(got["value"]) and math.isnan(value))


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=64))
def test_arbitrary_bytes_never_raise_anything_else(body):
    r = reader_of(NESTED)
    try:
        r(body)
    except ReadError:
        pass


def test_decimals_of_any_length():
    read = reader_of('{"type": "bytes", "logicalType": "decimal", "precision": 20, "scale": 2}')
    value = lambda n, size: bytes([2 * size]) + n.to_bytes(size, "big", signed=True)
    for n in (0, 1, -1, 127, -128, 10**18, -(10**18), 10**20 - 1, 1 - 10**20):
        for size in (9, 12, 16, 20):
            assert read(value(n, size)) == decimal.Decimal(n).scaleb(-2)
    assert read(b"\x00") == 0 and read(b"\x02\x80") == decimal.Decimal("-1.28")
    with pytest.raises(ReadError):
        read(value(10**20, 12))


def test_times_beyond_the_range_of_a_timestamp_are_errors():
    read = reader_of('{"type": "long", "logicalType": "timestamp-millis"}')
    assert read(h("00")) == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for body in ("FEFFFFFFFFFFFFFFFF01", "FFFFFFFFFFFFFFFFFF01"):
        with pytest.raises(ReadError):
            read(h(body))


def test_repeated_keys_blocks_and_items_without_bytes():
    assert reader_of('{"type": "map", "values": "long"}')(h("04" "0261" "02" "0262" "04" "02" "0261" "06" "00")) == [("b", 2), ("a", 3)]
    assert reader_of('{"type": "array", "items": "null"}')(h("0A00")) == [None] * 5
    nested = '{"type": "array", "items": {"type": "array", "items": "int"}}'
    assert reader_of(nested)(h("04" "0202" "00" "00" "02" "040406" "00" "00")) == [[1], [], [2, 3]]


def test_skipped_fields_may_hold_their_own_type():
    node = '{"type": "record", "name": "Node", "fields": [{"name": "next", "type": ["null", "Node"]}]}'
    writer = '{"type": "record", "name": "R", "fields": [{"name": "gone", "type": %s}, {"name": "n", "type": "int"}]}' % node
    reader = '{"type": "record", "name": "R", "fields": [{"name": "n", "type": "long"}]}'
    assert reader_of(writer, reader)(h("020200" "0E")) == {"n": 7}
