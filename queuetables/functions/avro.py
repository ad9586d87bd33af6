"""Avro schemas, from the public Avro specification.

Spark's own ``from_avro`` needs the ``spark-avro`` package, which is not always on the
classpath. This module gives the decoders in :mod:`queuetables.operators.decode` the schema side:

* :func:`parse_schema` turns Avro schema JSON into a small tree of schema nodes, with
  named types, namespaces and aliases resolved.
* :func:`spark_type` maps a schema to the Spark type that ``from_avro`` would produce.
* :func:`check_compatible` answers whether data written with one schema can be read
  with another, so jobs can refuse to start on the driver instead of failing per row.

:mod:`queuetables.functions.avro_columns` reads the data.
"""

from __future__ import annotations

import json
from decimal import Decimal
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


class AvroSchemaError(ValueError):
    """The schema JSON is not a valid Avro schema, or cannot be mapped to Spark."""


class AvroResolutionError(ValueError):
    """Data written with the writer schema cannot be read with the reader schema."""


# --------------------------------------------------------------------------- schema


class Schema:
    kind: str = ""
    logical: str | None = None

    @property
    def name(self) -> str:
        return getattr(self, "fullname", self.kind)


class Primitive(Schema):
    def __init__(self, kind: str, logical: str | None = None, props: dict | None = None):
        self.kind = kind
        self.logical = logical
        self.props = props or {}


class Field:
    def __init__(self, name, schema, has_default, default, aliases, position):
        self.name = name
        self.schema = schema
        self.has_default = has_default
        self.default = default
        self.aliases = aliases
        self.position = position


class Record(Schema):
    kind = "record"

    def __init__(self, fullname: str, aliases: list[str]):
        self.fullname = fullname
        self.aliases = aliases
        self.fields: list[Field] = []


class Enum(Schema):
    kind = "enum"

    def __init__(self, fullname, aliases, symbols, default):
        self.fullname = fullname
        self.aliases = aliases
        self.symbols = symbols
        self.default = default


class Fixed(Schema):
    kind = "fixed"

    def __init__(self, fullname, aliases, size, logical=None, props=None):
        self.fullname = fullname
        self.aliases = aliases
        self.size = size
        self.logical = logical
        self.props = props or {}


class Array(Schema):
    kind = "array"

    def __init__(self, items):
        self.items = items


class Map(Schema):
    kind = "map"

    def __init__(self, values):
        self.values = values


class Union(Schema):
    kind = "union"

    def __init__(self, branches):
        self.branches = branches


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _namespace_of(fullname: str) -> str | None:
    return fullname.rsplit(".", 1)[0] if "." in fullname else None


def _short(fullname: str) -> str:
    return fullname.rsplit(".", 1)[-1]


def parse_schema(schema_json: str | dict | list) -> Schema:
    """Parse Avro schema JSON (a string or already-loaded JSON) into schema nodes."""
    data = json.loads(schema_json) if isinstance(schema_json, str) else schema_json
    names: dict[str, Schema] = {}
    return _parse(data, None, names)


def _parse(data, namespace, names) -> Schema:
    if isinstance(data, str):
        if data in PRIMITIVES:
            return Primitive(data)
        full = _fullname(data, namespace)
        if full in names:
            return names[full]
        if data in names:
            return names[data]
        raise AvroSchemaError(f"unknown type name {data!r}")
    if isinstance(data, list):
        branches = [_parse(b, namespace, names) for b in data]
        seen = set()
        for b in branches:
            if b.kind == "union":
                raise AvroSchemaError("a union may not directly contain a union")
            key = b.name if b.kind in ("record", "enum", "fixed") else b.kind
            if key in seen:
                raise AvroSchemaError(f"union has two branches of type {key}")
            seen.add(key)
        return Union(branches)
    if not isinstance(data, dict) or "type" not in data:
        raise AvroSchemaError(f"not a schema: {data!r}")
    kind = data["type"]
    logical = data.get("logicalType")
    if isinstance(kind, (dict, list)):
        return _parse(kind, namespace, names)
    if kind in PRIMITIVES:
        return Primitive(kind, logical, data)
    if kind in ("record", "error", "enum", "fixed"):
        if "name" not in data:
            raise AvroSchemaError(f"{kind} needs a name")
        ns = data.get("namespace", namespace)
        full = _fullname(data["name"], ns)
        own_ns = _namespace_of(full)
        aliases = [_fullname(a, own_ns) for a in data.get("aliases", [])]
        if full in names:
            raise AvroSchemaError(f"type {full} is defined twice")
        if kind == "enum":
            symbols = list(data.get("symbols", []))
            if len(set(symbols)) != len(symbols):
                raise AvroSchemaError(f"enum {full} repeats a symbol")
            node: Schema = Enum(full, aliases, symbols, data.get("default"))
            names[full] = node
            return node
        if kind == "fixed":
            node = Fixed(full, aliases, int(data["size"]), logical, data)
            names[full] = node
            return node
        rec = Record(full, aliases)
        names[full] = rec
        seen_fields = set()
        for i, f in enumerate(data.get("fields", [])):
            fname = f["name"]
            if fname in seen_fields:
                raise AvroSchemaError(f"record {full} repeats field {fname}")
            seen_fields.add(fname)
            fschema = _parse(f["type"], own_ns, names)
            rec.fields.append(
                Field(fname, fschema, "default" in f, f.get("default"), list(f.get("aliases", [])), i)
            )
        return rec
    if kind == "array":
        return Array(_parse(data["items"], namespace, names))
    if kind == "map":
        return Map(_parse(data["values"], namespace, names))
    full = _fullname(kind, namespace)
    if full in names:
        return names[full]
    if kind in names:
        return names[kind]
    raise AvroSchemaError(f"unknown type {kind!r}")


# ----------------------------------------------------------------------- spark types


def is_decimal(s: Schema) -> bool:
    return s.logical == "decimal" and s.kind in ("bytes", "fixed")


def decimal_params(s: Schema) -> tuple[int, int]:
    props = s.props
    return int(props.get("precision")), int(props.get("scale", 0))


def spark_type(schema: Schema) -> T.DataType:
    """The Spark type of a schema, following the mapping used by Spark's Avro support."""
    return _spark_type(schema, set())


def _spark_type(s: Schema, stack: set) -> T.DataType:
    k = s.kind
    if k == "null":
        return T.NullType()
    if k == "boolean":
        return T.BooleanType()
    if k == "int":
        return T.DateType() if s.logical == "date" else T.IntegerType()
    if k == "long":
        if s.logical in ("timestamp-millis", "timestamp-micros"):
            return T.TimestampType()
        if s.logical in ("local-timestamp-millis", "local-timestamp-micros"):
            return T.TimestampNTZType()
        return T.LongType()
    if k == "float":
        return T.FloatType()
    if k == "double":
        return T.DoubleType()
    if k in ("bytes", "fixed"):
        if is_decimal(s):
            p, sc = decimal_params(s)
            return T.DecimalType(p, sc)
        return T.BinaryType()
    if k in ("string", "enum"):
        return T.StringType()
    if k == "array":
        return T.ArrayType(_spark_type(s.items, stack), True)
    if k == "map":
        return T.MapType(T.StringType(), _spark_type(s.values, stack), True)
    if k == "record":
        if s.fullname in stack:
            raise AvroSchemaError(f"recursive record {s.fullname} has no Spark type")
        stack = stack | {s.fullname}
        return T.StructType([T.StructField(f.name, _spark_type(f.schema, stack), True) for f in s.fields])
    if k == "union":
        non_null = [b for b in s.branches if b.kind != "null"]
        if not non_null:
            return T.NullType()
        if len(non_null) == 1:
            return _spark_type(non_null[0], stack)
        kinds = sorted(b.kind for b in non_null)
        if kinds == ["int", "long"] and all(b.logical is None for b in non_null):
            return T.LongType()
        if kinds == ["double", "float"]:
            return T.DoubleType()
        return T.StructType(
            [T.StructField(f"member{i}", _spark_type(b, stack), True) for i, b in enumerate(non_null)]
        )
    raise AvroSchemaError(f"no Spark type for {k}")


# ------------------------------------------------------------------ resolution rules


def min_size(s: Schema, stack=frozenset()) -> int:
    """Fewest bytes any datum of this schema can take; bounds element counts."""
    k = s.kind
    if k == "null":
        return 0
    if k == "float":
        return 4
    if k == "double":
        return 8
    if k == "fixed":
        return s.size
    if k == "record":
        if s.fullname in stack:
            return 0
        return sum(min_size(f.schema, stack | {s.fullname}) for f in s.fields)
    return 1


def _branch_key(s: Schema) -> str:
    return s.name if s.kind in ("record", "enum", "fixed") else s.kind


def _names_match(w: Schema, r: Schema) -> bool:
    return _short(w.fullname) == _short(r.fullname) or w.fullname == r.fullname or any(
        _short(a) == _short(w.fullname) for a in getattr(r, "aliases", [])
    )


_PROMOTIONS = {
    ("int", "long"),
    ("int", "float"),
    ("int", "double"),
    ("long", "float"),
    ("long", "double"),
    ("float", "double"),
    ("string", "bytes"),
    ("bytes", "string"),
}


def matches(w: Schema, r: Schema) -> bool:
    """Avro's schema-match rule for choosing a union branch (no deep checking)."""
    if w.kind == r.kind:
        if w.kind in ("record", "enum", "fixed"):
            return _names_match(w, r)
        return True
    return (w.kind, r.kind) in _PROMOTIONS


def default_value(r: Schema, value: Any) -> Any:
    """A field default, given as JSON, as the value that Arrow takes."""
    if r.kind == "union":
        return default_value(r.branches[0], value)  # a union's default belongs to its first branch
    if value is None:
        return None
    if r.kind in ("bytes", "fixed"):
        raw = value.encode("latin-1")
        return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-decimal_params(r)[1]) if is_decimal(r) else raw
    if r.kind == "record":
        given = lambda f: value.get(f.name, f.default)
        lacking = [f.name for f in r.fields if f.name not in value and not f.has_default]
        if lacking:
            raise AvroResolutionError(f"default for {r.fullname} lacks field {lacking[0]}")
        return {f.name: default_value(f.schema, given(f)) for f in r.fields}
    if r.kind == "array":
        return [default_value(r.items, v) for v in value]
    if r.kind == "map":
        return [(k, default_value(r.values, v)) for k, v in value.items()]
    if r.kind in ("float", "double"):
        return float(value)
    return value * 1000 if (r.logical or "").endswith("-millis") and r.kind == "long" else value


# ----------------------------------------------------------------- compatibility


def check_compatible(writer: Schema | str, reader: Schema | str) -> tuple[bool, str]:
    """Whether data written with ``writer`` can be read with ``reader``, and why not."""
    try:
        w = parse_schema(writer) if isinstance(writer, str) else writer
        r = parse_schema(reader) if isinstance(reader, str) else reader
    except (AvroSchemaError, KeyError, TypeError, ValueError) as e:
        return False, f"invalid schema: {e}"
    try:
        _compatible(w, r, set())
    except AvroResolutionError as e:
        return False, str(e)
    return True, ""


def _compatible(w: Schema, r: Schema, seen: set) -> None:
    key = (id(w), id(r))
    if key in seen:
        return
    seen.add(key)
    if w.kind == "union":
        for wb in w.branches:
            _compatible(wb, r, seen)
        return
    if r.kind == "union":
        for rb in r.branches:
            if matches(w, rb):
                try:
                    _compatible(w, rb, set(seen))
                    return
                except AvroResolutionError:
                    continue
        raise AvroResolutionError(f"no branch of the reader union accepts {_branch_key(w)}")
    if w.kind != r.kind and (w.kind, r.kind) not in _PROMOTIONS:
        raise AvroResolutionError(f"cannot read {_branch_key(w)} as {_branch_key(r)}")
    if w.kind == "record":
        if not _names_match(w, r):
            raise AvroResolutionError(f"record {w.fullname} does not match {r.fullname}")
        writer_fields = {f.name: f for f in w.fields}
        for rf in r.fields:
            wf = writer_fields.get(rf.name)
            if wf is None:
                wf = next((writer_fields[a] for a in rf.aliases if a in writer_fields), None)
            if wf is None:
                if not rf.has_default:
                    raise AvroResolutionError(f"reader field {rf.name} has no writer field and no default")
                continue
            _compatible(wf.schema, rf.schema, seen)
    elif w.kind == "enum":
        if not _names_match(w, r):
            raise AvroResolutionError(f"enum {w.fullname} does not match {r.fullname}")
        missing = [s for s in w.symbols if s not in r.symbols]
        if missing and r.default is None:
            raise AvroResolutionError(f"enum symbols {missing} are unknown to the reader")
    elif w.kind == "fixed":
        if not _names_match(w, r) or w.size != r.size:
            raise AvroResolutionError(f"fixed {w.fullname} does not match {r.fullname}")
    elif w.kind == "array":
        _compatible(w.items, r.items, seen)
    elif w.kind == "map":
        _compatible(w.values, r.values, seen)
