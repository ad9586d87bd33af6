"""Payload decoders on small rows built here, odd ones included, and on the test tables."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_checks import data_dir
from queuetables.functions.arrow import values_to_arrow
from queuetables.functions.meter import METER_READING_TYPE, decode_meter_packed
from queuetables.operators import decode as D

ENVELOPE = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("body", T.BinaryType())])

V1 = (
    '{"type": "record", "name": "Event", "fields": [{"name": "event_id", "type": "long"},'
    '{"name": "user_id", "type": "long"},{"name": "event_type", "type": "string"},{"name": "value", "type": "double"}]}'
)
V1_BODY = bytes.fromhex("025C0A636C69636B000000000000F83F")


def frame(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), ENVELOPE)


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_raw_passes_bodies_through(spark):
    out = by_id(D.decode_raw(frame(spark, [b"abc", b"", None, b"\x00\xff"])), "value", "error_code")
    assert out == {0: (b"abc", None), 1: (b"", None), 2: (None, "null_body"), 3: (b"\x00\xff", None)}


def test_text_lenient_matches_python_replacement(spark):
    # Made-up byte strings: invalid sequences, a byte-order mark, CRLF and non-ASCII text.
    bodies = [b"a\xffb", b"\xef\xbb\xbfhi\r\n", "Café 日本 🚀".encode(), b"\xe2\x82", b"\xf0\x9f\x9a", b"", None,
              b"\xc3\x28", b"\xed\xa0\x80x", b"\xf4\x90\x80\x80", b"ok\xe2\x80"]
    out = by_id(D.decode_text(frame(spark, bodies)), "value", "error_code")
    for i, b in enumerate(bodies):
        if b is None:
            assert out[i] == (None, "null_body")
        else:
            assert out[i] == (b.decode("utf-8", "replace"), None), (b, out[i])


def test_text_strict_marks_invalid(spark):
    bodies = [b"a\xffb", "é".encode(), b"", None, b"\xef\xbb\xbfx"]
    out = by_id(D.decode_text(frame(spark, bodies), strict=True), "value", "error_code")
    assert out == {0: (None, "malformed"), 1: ("é", None), 2: ("", None), 3: (None, "null_body"), 4: ("﻿x", None)}


def test_strip_magic_byte(spark):
    df = D.strip_magic_byte(frame(spark, [b"\x00abc", b"\x00", b"\x7fabc", b"", None]), 0)
    out = by_id(df, "magic", "payload", "error_code")
    assert out == {
        0: (0, b"abc", None), 1: (0, b"", None), 2: (127, None, "bad_magic"),
        3: (None, None, "empty_body"), 4: (None, None, "null_body"),
    }


def test_framed_avro_error_codes(spark):
    bodies = [b"\x00" + V1_BODY, b"\x32" + V1_BODY, b"\x00" + V1_BODY[:-1], b"\x00", b"", None, b"\x00" + V1_BODY + b"junk"]
    out = by_id(D.decode_framed_avro(frame(spark, bodies), V1, 0), "error_code")
    assert [out[i][0] for i in range(len(bodies))] == [None, "bad_magic", "malformed", "malformed", "empty_body", "null_body", None]
    two = by_id(D.decode_framed_avro(frame(spark, bodies), V1, 0x32), "error_code", "value")
    assert two[1][0] is None and two[1][1]["event_type"] == "click"


def test_versioned_avro(spark):
    v2 = V1.replace(']}', ', {"name": "note", "type": ["null", "string"], "default": null}]}')
    bodies = [b"\x01" + V1_BODY, b"\x02" + V1_BODY + b"\x02\x02z", b"\x04" + V1_BODY, b"\x02" + V1_BODY]
    out = by_id(D.decode_versioned_avro(frame(spark, bodies), {1: V1, 2: v2}, v2), "error_code", "value")
    assert out[0][0] is None and out[0][1]["note"] is None
    assert out[1][0] is None and out[1][1]["note"] == "z"
    assert out[2][0] == "unknown_version"
    assert out[3][0] == "malformed"


def test_decode_with_python_callable_isolates_rejections(spark):
    good = b"M\x01" + (7).to_bytes(8, "big") + (9).to_bytes(8, "big") + (100).to_bytes(4, "big") + (60).to_bytes(4, "big") + (5).to_bytes(2, "big")
    bodies = [good, b"", b"X" + good[1:], good + b"\x00", None]
    out = by_id(D.decode_with(frame(spark, bodies), decode_meter_packed, METER_READING_TYPE), "error_code", "value", "error_message")
    assert out[0][0] is None and out[0][1]["meter_id"] == 7 and out[0][1]["flags"] == 5 and out[0][1]["voltage_dv"] is None
    assert [out[i][0] for i in (1, 2, 3)] == ["decoder_error"] * 3
    assert "expected 'M'" in out[2][2]
    assert out[4][0] == "null_body"


def test_decode_with_column_function_stays_native(spark):
    def decoder(body):
        return F.length(body), F.when(F.length(body) > 3, F.lit("too long"))

    df = D.decode_with(frame(spark, [b"ab", b"abcd"]), decoder)
    assert by_id(df, "value", "error_code") == {0: (2, None), 1: (None, "decoder_error")}
    assert "ArrowEvalPython" not in df._jdf.queryExecution().executedPlan().toString()


def test_native_decoders_have_no_python_step(spark):
    df = frame(spark, [b"x"])
    for out in (D.decode_raw(df), D.decode_text(df), D.decode_text(df, strict=True), D.strip_magic_byte(df)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_one_python_evaluation_per_avro_decode(spark):
    df = D.decode_framed_avro(frame(spark, [b"\x00" + V1_BODY]), V1, 0)
    records, quarantine = D.split_undecodable(df)
    plan = records.select("value")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_split_is_a_partition_of_the_input(spark):
    bodies = [b"\x00" + V1_BODY, b"", None, b"\x01", b"\x00\x02"]
    records, quarantine = D.split_undecodable(D.decode_framed_avro(frame(spark, bodies), V1, 0))
    r = {x["id"] for x in records.collect()}
    q = {x["id"] for x in quarantine.collect()}
    assert r | q == set(range(len(bodies))) and not r & q
    assert "body" in quarantine.columns and "value" not in quarantine.columns


def test_text_lenient_over_all_log_bodies(spark):
    d = spark.read.parquet(f"{data_dir('sf0.01')}/deliveries.parquet").where("queue = 'app.logs'")
    rows = D.decode_text(d).select("body", "value").collect()
    for r in rows:
        if r["body"] is not None:
            assert r["value"] == bytes(r["body"]).decode("utf-8", "replace")


def test_strict_law_against_lenient(spark):
    d = spark.read.parquet(f"{data_dir('sf0.01')}/deliveries.parquet").where("queue = 'app.logs'")
    lenient = {(r["channel_id"], r["delivery_tag"]): r["value"] for r in D.decode_text(d).collect()}
    for r in D.decode_text(d, strict=True).collect():
        key = (r["channel_id"], r["delivery_tag"])
        if r["body"] is None:
            assert r["error_code"] == "null_body"
            continue
        repaired_nothing = lenient[key].encode("utf-8") == bytes(r["body"])
        assert (r["error_code"] is None) == repaired_nothing
        if r["error_code"] is None:
            assert r["value"] == lenient[key]


def test_values_out_of_range_become_errors(spark):
    millis = '{"type": "record", "name": "T", "fields": [{"name": "t", "type": {"type": "long", "logicalType": "timestamp-millis"}}]}'
    huge = b"\xfe\xff\xff\xff\xff\xff\xff\xff\xff\x01"
    out = by_id(D.decode_avro(frame(spark, [b"\x02", huge]), millis), "error_code")
    assert out[0][0] is None and out[1][0] == "malformed"


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_arrow_values_helper(n):
    arr, bad = values_to_arrow([1] * n + [2**70], pa.int64())
    assert bad == [n] and arr.null_count == 1


def test_decoding_never_shuffles(spark):
    df = frame(spark, [b"\x00" + V1_BODY])
    for out in (
        D.decode_raw(df), D.decode_text(df), D.strip_magic_byte(df), D.decode_avro(df, V1),
        D.decode_framed_avro(df, V1, 0), D.decode_versioned_avro(df, {1: V1}, V1),
        D.decode_with(df, decode_meter_packed, METER_READING_TYPE),
    ):
        assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=40)), min_size=1, max_size=200))
def test_arbitrary_bodies_never_fail_a_job(spark, bodies):
    df = frame(spark, bodies)
    nested = (
        '{"type": "record", "name": "N", "fields": [{"name": "xs", "type": {"type": "array", "items": '
        '{"type": "map", "values": ["null", "double", "string"]}}}, {"name": "e", "type": '
        '{"type": "enum", "name": "E", "symbols": ["A", "B"]}}, {"name": "d", "type": '
        '{"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}}]}'
    )
    for decoded in (
        D.decode_avro(df, nested), D.decode_framed_avro(df, V1, 0), D.decode_versioned_avro(df, {0: V1, 2: V1}, V1),
        D.decode_with(df, decode_meter_packed, METER_READING_TYPE), D.decode_text(df, strict=True),
    ):
        records, quarantine = D.split_undecodable(decoded)
        r = [x["id"] for x in records.collect()]
        q = [x["id"] for x in quarantine.collect()]
        assert sorted(r + q) == list(range(len(bodies)))


def test_quarantine_agrees_with_the_decoder(spark):
    times = '{"type": "record", "name": "T", "fields": [{"name": "ts", "type": {"type": "long", "logicalType": "timestamp-millis"}}]}'
    # a plain time, one too large for a timestamp, a cut number, and nothing
    bodies = [b"\x02", bytes.fromhex("FEFFFFFFFFFFFFFFFF01"), b"\x80", b"", None]
    df = frame(spark, bodies).withColumn("queue", F.lit("q"))
    decoded = by_id(D.decode_avro(df, times), "error_code", "error_message")
    assert [decoded[k][0] for k in range(5)] == [None, "malformed", "malformed", "empty_body", "null_body"]
    assert by_id(D.check_by_queue(df, {"q": ("avro", times, times)}), "error_code", "error_message") == decoded
    versioned = df.withColumn("body", F.concat(F.unhex(F.lit("07")), "body"))
    decoded = by_id(D.decode_versioned_avro(versioned, {7: times, 8: times}, times), "error_code", "error_message")
    assert by_id(D.check_by_queue(versioned, {"q": ("versioned_avro", {7: times, 8: times}, times)}), "error_code", "error_message") == decoded
