"""Payload decoders: turn the ``body`` column of delivery rows into typed values.

Every decoder keeps the input columns and adds three:

* ``value`` - the decoded value, null whenever there is an error;
* ``error_code`` - null, or one of ``null_body``, ``empty_body``, ``bad_magic``,
  ``unknown_version``, ``malformed``, ``decoder_error``;
* ``error_message`` - a human-readable reason.

A bad body never fails a job: it becomes a row with an error code, which
:func:`split_undecodable` routes to a quarantine table.

Raw, text and frame checks are plain Spark expressions and stay in whole-stage
codegen. Avro decoding runs in one Arrow UDF per decoder (Spark's ``from_avro`` needs
the optional ``spark-avro`` package). The UDF only receives payloads that passed the
native checks, and is marked non-deterministic so Spark evaluates it once per row even
when both the value and the error are used. Filter envelopes before decoding: Spark does
not push filters through the UDF.
"""

from __future__ import annotations

from typing import Any, Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuetables.functions import avro as A
from queuetables.functions.arrow import arrow_type, values_to_arrow
from queuetables.functions.avro_columns import column_reader, gathered

NULL_BODY = "null_body"
EMPTY_BODY = "empty_body"
BAD_MAGIC = "bad_magic"
UNKNOWN_VERSION = "unknown_version"
MALFORMED = "malformed"
DECODER_ERROR = "decoder_error"

ERROR_CODES = (NULL_BODY, EMPTY_BODY, BAD_MAGIC, UNKNOWN_VERSION, MALFORMED, DECODER_ERROR)

# Frame bytes of the two framed-Avro presets: a zero byte, and ASCII '2'.
MAGIC_ZERO = 0x00
MAGIC_ASCII_2 = 0x32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_byte(body: str | Column) -> Column:
    """The first byte of a binary column as an INT 0-255; null for null or empty bodies."""
    b = _col(body)
    return F.when(F.length(b) > 0, F.conv(F.hex(F.substring(b, 1, 1)), 16, 10).cast("int"))


def after_first_byte(body: str | Column) -> Column:
    """The bytes after the first one (empty for a one-byte body)."""
    b = _col(body)
    return F.substr(b, F.lit(2))


def _with_result(df: DataFrame, value: Column, code: Column, message: Column) -> DataFrame:
    return df.withColumns(
        {
            "value": F.when(code.isNull(), value),
            "error_code": code,
            "error_message": F.when(code.isNotNull(), message),
        }
    )


def _presence_checks(b: Column) -> tuple[Column, Column]:
    code = F.when(b.isNull(), F.lit(NULL_BODY)).when(F.length(b) == 0, F.lit(EMPTY_BODY))
    message = F.when(b.isNull(), F.lit("body is null")).when(F.length(b) == 0, F.lit("body is empty"))
    return code, message


# ---------------------------------------------------------------- native decoders


def decode_raw(df: DataFrame, body: str = "body") -> DataFrame:
    """Pass bodies through unchanged; only a null body is an error."""
    b = F.col(body)
    code = F.when(b.isNull(), F.lit(NULL_BODY))
    return _with_result(df, b, code, F.lit("body is null"))


def decode_text(df: DataFrame, body: str = "body", strict: bool = False) -> DataFrame:
    """Read bodies as UTF-8 text.

    Lenient mode replaces every maximal ill-formed byte sequence with U+FFFD, so no
    body fails. Strict mode marks bodies that are not entirely valid UTF-8 as
    ``malformed``. Nothing else changes: no trimming, byte-order marks and line endings
    stay.
    """
    b = F.col(body)
    raw_text = b.cast("string")
    if not strict:
        code = F.when(b.isNull(), F.lit(NULL_BODY))
        return _with_result(df, F.make_valid_utf8(raw_text), code, F.lit("body is null"))
    valid = F.try_validate_utf8(raw_text)
    code = F.when(b.isNull(), F.lit(NULL_BODY)).when(valid.isNull(), F.lit(MALFORMED))
    message = F.when(b.isNull(), F.lit("body is null")).otherwise(F.lit("body is not valid UTF-8"))
    return _with_result(df, valid, code, message)


def strip_magic_byte(df: DataFrame, magic: int = MAGIC_ZERO, body: str = "body") -> DataFrame:
    """Check the one-byte frame at the start of each body and split it off.

    Adds ``magic`` (the first byte, 0-255), ``payload`` (the rest, when the frame byte
    matches) and ``error_code``/``error_message``. The payload is not decoded, so a cut
    short payload still passes.
    """
    b = F.col(body)
    tag = first_byte(b)
    pre_code, pre_msg = _presence_checks(b)
    code = pre_code.when(tag != F.lit(magic), F.lit(BAD_MAGIC))
    message = pre_msg.otherwise(
        F.format_string("first byte is 0x%02X, expected 0x%02X", tag, F.lit(magic))
    )
    return df.withColumns(
        {
            "magic": tag,
            "payload": F.when(code.isNull(), after_first_byte(b)),
            "error_code": code,
            "error_message": F.when(code.isNotNull(), message),
        }
    )


# ------------------------------------------------------------------ Avro decoders


def _read_tagged(readers: Mapping[Any, Callable], tags: pa.Array, payloads: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Read each payload with the reader of its tag, all payloads of a tag at once."""
    if len(readers) == 1 and None in readers:
        return readers[None](payloads)
    tags, found = tags.to_numpy(zero_copy_only=False), []
    for tag, read in readers.items():
        where = np.flatnonzero(tags == tag)
        if len(where) or not found:
            found.append((where, *read(payloads.take(pa.array(where)))))
    kind = found[0][1].type
    return gathered(len(tags), [f[:2] for f in found], kind), gathered(len(tags), [f[::2] for f in found], pa.string())


def _avro_udf(writers: Mapping[Any, str], reader: str) -> tuple[Callable[..., Column], T.DataType]:
    """Arrow UDF ``(tag, payload) -> struct<value, error>`` for a set of writer schemas.

    ``writers`` maps a tag to writer schema JSON; the key ``None`` serves untagged data.
    Schemas are checked here, on the driver, so an incompatible one stops the job before
    it reads any data.
    """
    reader_schema = A.parse_schema(reader)
    value_type = A.spark_type(reader_schema)
    for tag, w in writers.items():
        ok, why = A.check_compatible(w, reader)
        if not ok:
            raise A.AvroResolutionError(f"schema for tag {tag} cannot be read with the reader schema: {why}")
    result_type = T.StructType(
        [T.StructField("value", value_type, True), T.StructField("error", T.StringType(), True)]
    )
    writer_items = dict(writers)

    def decode_batch(tags: pa.Array, payloads: pa.Array) -> pa.Array:
        values, errors = _read_tagged({t: column_reader(w, reader) for t, w in writer_items.items()}, tags, payloads)
        return pa.StructArray.from_arrays([values, errors], names=["value", "error"])

    fn = F.arrow_udf(decode_batch, result_type).asNondeterministic()
    return fn, value_type


def _avro_result(df: DataFrame, pre_code: Column, pre_msg: Column, tag: Column, payload: Column, fn) -> DataFrame:
    out = df.withColumn("_avro", fn(tag.cast("int"), F.when(pre_code.isNull(), payload)))
    r = F.col("_avro")
    code = pre_code.when(r.getField("error").isNotNull(), F.lit(MALFORMED))
    message = pre_msg.otherwise(r.getField("error"))
    return _with_result(out, r.getField("value"), code, message).drop("_avro")


def decode_avro(df: DataFrame, schema_json: str, body: str = "body", reader_json: str | None = None) -> DataFrame:
    """Read each body as one headerless Avro binary datum; trailing bytes are ignored."""
    fn, _ = _avro_udf({None: schema_json}, reader_json or schema_json)
    b = F.col(body)
    pre_code, pre_msg = _presence_checks(b)
    return _avro_result(df, pre_code, pre_msg, F.lit(None), b, fn)


def decode_framed_avro(
    df: DataFrame,
    schema_json: str,
    magic: int = MAGIC_ZERO,
    body: str = "body",
    reader_json: str | None = None,
) -> DataFrame:
    """Check a one-byte frame, then read the rest as one Avro datum.

    ``magic`` is 0 for the plain preset and 0x32 (ASCII '2') for the second one.
    An empty rest is ``malformed``.
    """
    fn, _ = _avro_udf({None: schema_json}, reader_json or schema_json)
    b = F.col(body)
    tag = first_byte(b)
    pre_code, pre_msg = _presence_checks(b)
    pre_code = pre_code.when(tag != F.lit(magic), F.lit(BAD_MAGIC))
    pre_msg = pre_msg.when(
        tag != F.lit(magic), F.format_string("first byte is 0x%02X, expected 0x%02X", tag, F.lit(magic))
    )
    return _avro_result(df, pre_code, pre_msg, F.lit(None), after_first_byte(b), fn)


def decode_versioned_avro(
    df: DataFrame, writers: Mapping[int, str], reader_json: str, body: str = "body"
) -> DataFrame:
    """Pick the writer schema by the first byte, then read the rest into the reader schema.

    ``writers`` maps tag bytes (0-255) to writer schema JSON. Every version is resolved
    to the one reader record type by Avro schema resolution: fields match by name or
    alias, absent fields take defaults, and numbers are promoted.
    """
    fn, _ = _avro_udf(dict(writers), reader_json)
    b = F.col(body)
    tag = first_byte(b)
    known = [int(t) for t in writers]
    pre_code, pre_msg = _presence_checks(b)
    pre_code = pre_code.when(~tag.isin(known), F.lit(UNKNOWN_VERSION))
    pre_msg = pre_msg.when(~tag.isin(known), F.format_string("no schema for tag %d", tag))
    return _avro_result(df, pre_code, pre_msg, tag, after_first_byte(b), fn)


# ------------------------------------------------------------------ user decoders


def decode_with(
    df: DataFrame,
    decoder: Callable[[bytes], Any] | Callable[[Column], tuple[Column, Column]],
    return_type: T.DataType | str | None = None,
    body: str = "body",
) -> DataFrame:
    """Apply a user's own decoder to every body.

    Two kinds of decoder are accepted:

    * a Python callable ``bytes -> value`` with a ``return_type``. It runs in an Arrow
      UDF; an exception it raises becomes ``decoder_error`` with the exception's
      message, for that row only;
    * with ``return_type=None``, a function ``Column -> (value Column, error Column)``
      built from Spark expressions, which stays in codegen. A non-null error string
      rejects the row.
    """
    b = F.col(body)
    null_code = F.when(b.isNull(), F.lit(NULL_BODY))
    if return_type is None:
        value, error = decoder(b)
        code = null_code.when(error.isNotNull(), F.lit(DECODER_ERROR))
        message = F.when(b.isNull(), F.lit("body is null")).otherwise(error)
        return _with_result(df, value, code, message)

    value_type = T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type
    result_type = T.StructType(
        [T.StructField("value", value_type, True), T.StructField("error", T.StringType(), True)]
    )
    value_arrow = arrow_type(value_type)

    def decode_batch(payloads: pa.Array) -> pa.Array:
        values: list = []
        errors: list = []
        for payload in payloads.to_pylist():
            if payload is None:
                values.append(None)
                errors.append(None)
                continue
            try:
                values.append(decoder(payload))
                errors.append(None)
            except Exception as e:
                values.append(None)
                errors.append(str(e) or type(e).__name__)
        value_array, bad = values_to_arrow(values, value_arrow)
        for i in bad:
            errors[i] = "decoded value does not fit the declared type"
        return pa.StructArray.from_arrays(
            [value_array, pa.array(errors, type=pa.string())], names=["value", "error"]
        )

    fn = F.arrow_udf(decode_batch, result_type).asNondeterministic()
    out = df.withColumn("_decoded", fn(b))
    r = F.col("_decoded")
    code = null_code.when(r.getField("error").isNotNull(), F.lit(DECODER_ERROR))
    message = F.when(b.isNull(), F.lit("body is null")).otherwise(r.getField("error"))
    return _with_result(out, r.getField("value"), code, message).drop("_decoded")


# ------------------------------------------------------------------- quarantine


def split_undecodable(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into records (no error) and quarantine rows (with an error).

    Each input row lands in exactly one of the two outputs. Records drop the error
    columns; quarantine rows drop ``value`` and keep the body and the reason.
    """
    records = decoded.where(F.col("error_code").isNull()).drop("error_code", "error_message")
    quarantine = decoded.where(F.col("error_code").isNotNull()).drop("value")
    return records, quarantine


def outcome_counts(decoded: DataFrame) -> list[Column]:
    """Aggregate expressions counting records and failures, for ``DataFrame.observe``."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error_code").isNull()).alias("records"),
        F.count_if(F.col("error_code").isNotNull()).alias("failures"),
    ]


# ------------------------------------------------------------- checks over queues


def check_by_queue(df: DataFrame, specs: Mapping[str, tuple], queue: str = "queue", body: str = "body") -> DataFrame:
    """Add ``error_code`` and ``error_message`` for rows of many queues in one pass.

    ``specs`` maps a queue name to its format: ``("raw",)``, ``("text",)``,
    ``("avro", writer_json, reader_json)``, ``("framed_avro", writer_json, reader_json,
    magic)``, ``("versioned_avro", {tag: writer_json}, reader_json)`` or ``("custom",
    decoder)``. Frame and tag checks are expressions; every Avro read and custom decoder
    runs in a single Arrow UDF call per batch of rows, whatever the number of queues, so
    the deliveries are scanned once. Rows of queues not in ``specs`` get null codes.
    Values are not built: use the per-format decoders for typed tables.
    """
    b, q = F.col(body), F.col(queue)
    tag = first_byte(b)
    readers: dict[str, tuple] = {}
    pre_code = F.when(b.isNull(), F.lit(NULL_BODY))
    pre_msg = F.when(b.isNull(), F.lit("body is null"))
    python_rows = F.lit(False)
    python_kind: dict[str, str] = {}
    for name, spec in specs.items():
        fmt = spec[0]
        mine = q == F.lit(name)
        if fmt in ("raw", "text"):
            continue
        if fmt == "custom":
            readers[name] = ("custom", spec[1])
            python_rows = python_rows | (mine & b.isNotNull())
            python_kind[name] = DECODER_ERROR
            continue
        pre_code = pre_code.when(mine & (F.length(b) == 0), F.lit(EMPTY_BODY))
        pre_msg = pre_msg.when(mine & (F.length(b) == 0), F.lit("body is empty"))
        if fmt == "avro":
            readers[name] = ("avro", {None: spec[1]}, spec[2])
        elif fmt == "framed_avro":
            magic = int(spec[3])
            bad = mine & (tag != F.lit(magic))
            pre_code = pre_code.when(bad, F.lit(BAD_MAGIC))
            pre_msg = pre_msg.when(bad, F.format_string("first byte is 0x%02X, expected 0x%02X", tag, F.lit(magic)))
            readers[name] = ("avro", {None: spec[1]}, spec[2])
        elif fmt == "versioned_avro":
            known = [int(t) for t in spec[1]]
            bad = mine & ~tag.isin(known)
            pre_code = pre_code.when(bad, F.lit(UNKNOWN_VERSION))
            pre_msg = pre_msg.when(bad, F.format_string("no schema for tag %d", tag))
            readers[name] = ("avro", {int(t): js for t, js in spec[1].items()}, spec[2])
        else:
            raise ValueError(f"unknown format {fmt!r} for queue {name}")
        python_rows = python_rows | mine
        python_kind[name] = MALFORMED
        for w in readers[name][1].values():
            ok, why = A.check_compatible(w, readers[name][2])
            if not ok:
                raise A.AvroResolutionError(f"queue {name}: a writer schema cannot be read with the reader: {why}")

    framed = q.isin([n for n in readers if specs[n][0] in ("framed_avro", "versioned_avro")])
    payload = F.when(framed, after_first_byte(b)).otherwise(b)
    items = tuple(readers.items())

    def check_custom(decoder: Callable, payloads: pa.Array) -> list:
        errors = []
        for payload in payloads.to_pylist():
            try:
                decoder(payload)
                errors.append(None)
            except Exception as e:
                errors.append(str(e) or type(e).__name__)
        return errors

    def check_batch(queues: pa.Array, tags: pa.Array, payloads: pa.Array) -> pa.Array:
        found = []
        for name, spec in items:
            where = pc.indices_nonzero(pc.and_(pc.equal(queues, name), payloads.is_valid()))
            held = payloads.take(where)
            if not len(held):
                continue
            if spec[0] == "custom":
                errors = pa.array(check_custom(spec[1], held), pa.string())
            else:
                errors = _read_tagged({t: column_reader(w, spec[2]) for t, w in spec[1].items()}, tags.take(where), held)[1]
            found.append((where.to_numpy(), errors))
        return gathered(len(queues), found, pa.string())

    check = F.arrow_udf(check_batch, T.StringType()).asNondeterministic()
    out = df.withColumn("_check", check(q, tag, F.when(pre_code.isNull() & python_rows, payload)))
    err = F.col("_check")
    kind = None
    for name, k in python_kind.items():
        kind = F.when(q == F.lit(name), F.lit(k)) if kind is None else kind.when(q == F.lit(name), F.lit(k))
    code = pre_code.when(err.isNotNull(), kind if kind is not None else F.lit(MALFORMED))
    message = pre_msg.otherwise(err)
    return out.withColumns({"error_code": code, "error_message": F.when(code.isNotNull(), message)}).drop("_check")
