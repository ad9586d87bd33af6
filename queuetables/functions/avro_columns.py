"""Reading Avro binary data column by column over a whole Arrow batch.

Every datum of a batch has a cursor. A field is read for all data at once with numpy, which moves
their cursors, and becomes one Arrow array; nothing is built value by value. A datum that
is cut short or holds an impossible value keeps the first reason, and its cursor stays at its end.
"""

from __future__ import annotations

from functools import cache
from typing import Callable

import numpy as np
import pyarrow as pa

from queuetables.functions import avro as A
from queuetables.functions.arrow import arrow_type

OUT_OF_RANGE = "value out of range for its Spark type"
# Items that may take no bytes, as nulls, that an array can have: a few damaged bytes could ask for any number of them.
MOST_EMPTY_ITEMS = 2**24


class Cursors:
    """Where each datum of a batch is read next, and why some can't be read."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.binary())
        _, offsets, data = bodies.buffers()
        offsets = np.frombuffer(offsets, np.int32)[bodies.offset : bodies.offset + len(bodies) + 1].astype(np.int64)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        # eight bytes more, so that a number that starts inside never ends outside
        self.data = np.concatenate([np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)])
        self.reasons: list[str | None] = [None]
        self.failed = np.zeros(len(bodies), np.int64)

    def fail(self, rows: np.ndarray, reason: str) -> None:
        if len(rows):
            self.failed[rows[self.failed[rows] == 0]] = len(self.reasons)
            self.reasons.append(reason)
            self.at[rows] = self.end[rows]

    def integers(self, rows: np.ndarray, kind: str = "long") -> np.ndarray:
        """Zigzag numbers of 7 bits a byte; 0 where they can't be read."""
        most, bits = (5, 32) if kind == "int" else (10, 64)
        values, left = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        at, end = self.at[rows], self.end[rows]
        for k in range(most):
            inside = at[left] < end[left]
            if not inside.all():
                self.fail(rows[left[~inside]], f"bytes ran out in {'an int' if kind == 'int' else 'a long'}")
                left = left[inside]
            byte = self.data[at[left]].astype(np.uint64)
            values[left] |= (byte & np.uint64(127)) << np.uint64(7 * k)
            at[left] += 1
            left = left[byte > 127]
            if not len(left):
                break
        failed = self.failed[rows] > 0
        self.at[rows] = np.where(failed, end, at)
        self.fail(rows[left], f"varint longer than {most} bytes")
        values[left] = values[failed] = 0
        values &= np.uint64(2**bits - 1)
        return (values >> np.uint64(1)).view(np.int64) ^ -(values & np.uint64(1)).view(np.int64)

    def skip(self, rows: np.ndarray, sizes: np.ndarray, reason: str) -> tuple[np.ndarray, np.ndarray]:
        """Where values of these sizes start, and their sizes, 0 for those that aren't whole."""
        start = self.at[rows]
        cut = start + sizes > self.end[rows]
        self.at[rows] = start + sizes
        self.fail(rows[cut], reason)
        return start, np.where(cut, 0, sizes)

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        sizes = self.integers(rows)
        self.fail(rows[sizes < 0], "negative length")
        # a length near 2 ** 63 would wrap around when added to a place
        return np.clip(sizes, 0, len(self.data) + 1)

    def binary(self, start: np.ndarray, sizes: np.ndarray) -> pa.Array:
        ends = np.cumsum(sizes)
        places = np.repeat(start - ends + sizes, sizes) + np.arange(int(sizes.sum()))
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[places])])

    def fixed(self, rows: np.ndarray, kind: str, numbers: str) -> np.ndarray:
        """Numbers of a numpy type that stand as they are; 0 where they can't be read."""
        size = np.dtype(numbers).itemsize
        start, sizes = self.skip(rows, np.full(len(rows), size), f"bytes ran out in a {kind}")
        values = np.ascontiguousarray(self.data[start[:, None] + np.arange(size)]).view(numbers)[:, 0]
        return np.where(sizes > 0, values, np.zeros(1, numbers))


Read = Callable[[Cursors, np.ndarray], pa.Array]


def gathered(n: int, parts: list[tuple[np.ndarray, pa.Array]], kind: pa.DataType) -> pa.Array:
    """One array of ``n`` values from arrays and the places of their values; null elsewhere."""
    parts = [(where, values) for where, values in parts if len(where)]
    if len(parts) == 1 and len(parts[0][0]) == n:
        return parts[0][1]
    if not parts:
        return pa.nulls(n, kind)
    place = np.full(n, -1)
    place[np.concatenate([where for where, _ in parts])] = np.arange(sum(len(where) for where, _ in parts))
    return pa.concat_arrays([values for _, values in parts]).take(pa.array(place, mask=place < 0))


def text(raw: pa.Array) -> pa.Array:
    """Binary values as strings; bytes that aren't UTF-8 become replacement characters."""
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([v.decode("utf-8", "replace") for v in raw.to_pylist()], pa.string())


def _decimals(schema: A.Schema) -> Callable[[Cursors, np.ndarray, np.ndarray, np.ndarray], pa.Array]:
    precision, scale = A.decimal_params(schema)
    kind = pa.decimal128(precision, scale)

    def read(c: Cursors, rows: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Big-endian two's complement numbers of any length, as 16 bytes, the lowest first."""
        out = np.zeros((len(rows), 16), np.uint8)
        out[(sizes > 0) & (c.data[start] > 127)] = 255
        for k in range(min(16, int(sizes.max(initial=0)))):
            held = np.flatnonzero(sizes > k)
            out[held, k] = c.data[start[held] + sizes[held] - 1 - k]
        low, high = out.view(np.int64).T
        small = (high == low >> 63) & (sizes <= 8) & (np.abs(low) < 10 ** min(precision, 18)) & (low != -(2**63))
        for k in np.flatnonzero(~small):
            value = int.from_bytes(c.data[start[k] : start[k] + sizes[k]].tobytes(), "big", signed=True)
            if abs(value) >= 10**precision:
                c.fail(rows[k : k + 1], f"decimal needs more than {precision} digits")
                value = 0
            out[k] = np.frombuffer(value.to_bytes(16, "little", signed=True), np.uint8)
        return pa.Array.from_buffers(kind, len(rows), [None, pa.py_buffer(out)])

    return read


def _numbers(w: A.Schema, r: A.Schema, kind: pa.DataType) -> Read:
    """Readers of numbers; integers may be dates or times."""
    if w.kind in ("float", "double"):
        return lambda c, rows: pa.array(c.fixed(rows, w.kind, "<f4" if w.kind == "float" else "<f8").astype(kind.to_pandas_dtype()))
    millis = (r.logical or "").endswith("-millis") and not w.logical or (r.logical and (w.logical or "").endswith("-millis"))

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        values = c.integers(rows, w.kind)
        if pa.types.is_floating(kind):
            return pa.array(values.astype(kind.to_pandas_dtype()))
        if millis and pa.types.is_timestamp(kind):
            far = np.abs(values) > (2**63 - 1) // 1000
            far |= values == -(2**63)
            c.fail(rows[far], OUT_OF_RANGE)
            values = np.where(far, 0, values) * 1000
        return pa.array(values.astype(np.int32) if kind.bit_width == 32 else values).cast(kind)

    return read


def _enum(w: A.Enum, r: A.Enum) -> Read:
    symbols = pa.array([s if s in r.symbols else r.default for s in w.symbols], pa.string())
    unknown = np.array([s not in r.symbols and r.default is None for s in w.symbols], bool)

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        index = c.integers(rows, "int")
        outside = (index < 0) | (index >= len(symbols))
        c.fail(rows[outside], "enum index out of range")
        index = np.where(outside, 0, index)
        if not len(symbols):
            return pa.nulls(len(rows), pa.string())
        c.fail(rows[unknown[index]], "enum symbol is unknown to the reader")
        return symbols.take(pa.array(index))

    return read


def _blocks(item: Callable[[Cursors, np.ndarray], object], least: int) -> Callable:
    """Read the items of arrays and maps: the next one of every datum that has one left, again and again.

    Returns the items as read, and for each the datum it belongs to.
    """

    def read(c: Cursors, rows: np.ndarray) -> tuple[list, np.ndarray]:
        left, open_ = np.zeros(len(rows), np.int64), np.ones(len(rows), bool)
        items, owners = [], []
        while True:
            new = np.flatnonzero(open_ & (left == 0))
            if len(new):
                counts = c.integers(rows[new])
                sized = new[counts < 0]
                c.integers(rows[sized])  # the block's size in bytes
                counts = np.abs(counts)
                most = (c.end - c.at)[rows[new]] // least if least else MOST_EMPTY_ITEMS
                many = (counts > most) | (counts < 0)
                c.fail(rows[new[many]], "element count larger than the bytes that remain")
                left[new] = np.where(many | (c.failed[rows[new]] > 0), 0, counts)
                open_[new] = left[new] > 0
            now = np.flatnonzero(left)
            if not len(now):
                return items, np.concatenate([np.empty(0, np.int64), *owners])
            before, found = c.at[rows[now]], item(c, rows[now])
            # after an item without bytes, all others are like it
            times = np.where((c.at[rows[now]] == before) & (c.failed[rows[now]] == 0), left[now], 1)
            again = np.repeat(np.arange(len(now)), times)
            items.append(found if len(again) == len(now) else [f.take(pa.array(again)) for f in found])
            owners.append(now[again])
            left[now] -= times
            failed = now[c.failed[rows[now]] > 0]
            left[failed], open_[failed] = 0, False

    return read


def _in_order(items: list, owners: np.ndarray, n: int, kinds: list[pa.DataType]) -> tuple[pa.Array, list[pa.Array], np.ndarray]:
    order = np.argsort(owners, kind="stable")
    columns = [pa.concat_arrays(c).take(pa.array(order)) for c in zip(*items)] or [pa.nulls(0, k) for k in kinds]
    counts = np.bincount(owners, minlength=n)
    return pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), columns, owners[order]


def _array(w: A.Array, r: A.Array, memo: dict) -> Read:
    item, kind = _resolve(w.items, r.items, memo), arrow_type(A.spark_type(r.items))
    blocks = _blocks(lambda c, rows: [item(c, rows)], A.min_size(w.items))

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        offsets, (values,), _ = _in_order(*blocks(c, rows), len(rows), [kind])
        return pa.ListArray.from_arrays(offsets, values)

    return read


def _map(w: A.Map, r: A.Map, memo: dict) -> Read:
    value, kind = _resolve(w.values, r.values, memo), arrow_type(A.spark_type(r.values))
    key = _resolve(A.Primitive("string"), A.Primitive("string"), memo)
    blocks = _blocks(lambda c, rows: [key(c, rows), value(c, rows)], 1 + A.min_size(w.values))

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        offsets, (keys, values), owners = _in_order(*blocks(c, rows), len(rows), [pa.string(), kind])
        if len(keys):
            names = keys.dictionary_encode()
            cells = owners * len(names.dictionary) + names.indices.to_numpy()
            _, last = np.unique(cells[::-1], return_index=True)
            if len(last) < len(cells):  # of a repeated key the last value counts
                kept = np.sort(len(cells) - 1 - last)
                keys, values = keys.take(pa.array(kept)), values.take(pa.array(kept))
                offsets = pa.array(np.searchsorted(owners[kept], np.arange(len(rows) + 1)).astype(np.int32))
        return pa.MapArray.from_arrays(offsets, keys, values)

    return read


def _record(w: A.Record, r: A.Record, memo: dict) -> Read:
    by_name = {a: f for f in r.fields for a in f.aliases} | {f.name: f for f in r.fields}
    steps = []
    for f in w.fields:
        target = by_name.get(f.name)
        steps.append((target and target.name, _resolve(f.schema, target and target.schema, memo)))
    kinds = {f.name: arrow_type(A.spark_type(f.schema)) for f in r.fields}
    missing = [f for f in r.fields if f.name not in {name for name, _ in steps}]
    for f in missing:
        if not f.has_default:
            raise A.AvroResolutionError(f"reader field {f.name} is missing from the writer and has no default")
    defaults = {f.name: pa.array([A.default_value(f.schema, f.default)], kinds[f.name]) for f in missing}

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        columns = {}
        for name, step in steps:
            column = step(c, rows)
            if name:
                columns[name] = column
        same = pa.array(np.zeros(len(rows), np.int64))
        columns |= {name: value.take(same) for name, value in defaults.items()}
        if not kinds:
            return pa.array([{}] * len(rows), pa.struct([]))
        return pa.StructArray.from_arrays([columns[name] for name in kinds], fields=[pa.field(*f) for f in kinds.items()])

    return read


def _from_union(w: A.Union, r: A.Schema, memo: dict) -> Read:
    branches: list[Read | str] = []
    for b in w.branches:
        try:
            branches.append(_resolve(b, r, memo))
        except A.AvroResolutionError as e:
            branches.append(str(e))
    kind = arrow_type(A.spark_type(r))

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        index, parts = c.integers(rows), []
        c.fail(rows[(index < 0) | (index >= len(branches))], "union index out of range")
        for k, branch in enumerate(branches):
            where = np.flatnonzero(index == k)
            if isinstance(branch, str):
                c.fail(rows[where], f"union branch {k} cannot be read: {branch}")
            elif len(where):
                parts.append((where, branch(c, rows[where])))
        return gathered(len(rows), parts, kind)

    return read


def _into_union(w: A.Schema, r: A.Union, memo: dict) -> Read:
    fitting = [b for b in r.branches if A.matches(w, b)]
    if not fitting:
        raise A.AvroResolutionError(f"no branch of the reader union matches {w.name}")
    branch = next((b for b in fitting if b.kind == w.kind), fitting[0])
    inner, kind = _resolve(w, branch, memo), arrow_type(A.spark_type(r))
    members = [b for b in r.branches if b.kind != "null"]
    if branch.kind == "null":
        return lambda c, rows: pa.nulls(len(rows), kind)
    if len(members) == 1:
        return inner
    if not pa.types.is_struct(kind):
        return lambda c, rows: inner(c, rows).cast(kind)

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        value = inner(c, rows)
        columns = [value if b is branch else pa.nulls(len(rows), f.type) for b, f in zip(members, kind)]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    return read


def _skipped(w: A.Schema, memo: dict) -> Read:
    """Move past values that the reader doesn't want; their type may hold itself."""
    inner = {"record": lambda: [f.schema for f in w.fields], "union": lambda: w.branches, "array": lambda: [w.items]}
    inner |= {"map": lambda: [A.Primitive("string"), w.values]}
    if w.kind not in inner:
        return _resolve(w, w, memo)
    steps = [_resolve(s, None, memo) for s in inner[w.kind]()]
    blocks = _blocks(lambda c, rows: [step(c, rows) for step in steps], A.min_size(w.items) if w.kind == "array" else 1)

    def read(c: Cursors, rows: np.ndarray) -> pa.Array:
        if w.kind in ("array", "map"):
            blocks(c, rows)
        elif w.kind == "record":
            for step in steps:
                step(c, rows)
        else:
            index = c.integers(rows)
            c.fail(rows[(index < 0) | (index >= len(steps))], "union index out of range")
            for k, step in enumerate(steps):
                if (index == k).any():
                    step(c, rows[index == k])
        return pa.nulls(len(rows))

    return read


def _resolve(w: A.Schema, r: A.Schema | None, memo: dict) -> Read:
    """Read data written with ``w`` as ``r``, or skip it."""
    key = (id(w), id(r))
    if key not in memo:
        memo[key] = lambda c, rows: memo[key](c, rows)  # for records that hold themselves
        try:
            memo[key] = _reader(w, r, memo)
        except A.AvroResolutionError:
            del memo[key]
            raise
    return memo[key]


def _reader(w: A.Schema, r: A.Schema | None, memo: dict) -> Read:
    if r is None:
        return _skipped(w, memo)
    if w.kind == "union":
        return _from_union(w, r, memo)
    if r.kind == "union":
        return _into_union(w, r, memo)
    if not A.matches(w, r) or w.kind == "fixed" and w.size != r.size:
        raise A.AvroResolutionError(f"cannot read {w.name} as {r.name}")
    if w.kind == "record":
        return _record(w, r, memo)
    if w.kind == "array":
        return _array(w, r, memo)
    if w.kind == "map":
        return _map(w, r, memo)
    if w.kind == "enum":
        return _enum(w, r)
    if w.kind == "null":
        return lambda c, rows: pa.nulls(len(rows))
    if w.kind == "boolean":
        return lambda c, rows: pa.array(c.fixed(rows, "boolean", "u1") == 1)
    if w.kind in ("int", "long", "float", "double"):
        return _numbers(w, r, arrow_type(A.spark_type(r)))

    def place(c: Cursors, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if w.kind == "fixed":
            return c.skip(rows, np.full(len(rows), w.size), "bytes ran out in a fixed")
        return c.skip(rows, c.lengths(rows), "length longer than the bytes that remain")

    if A.is_decimal(r):
        decimals = _decimals(r)
        return lambda c, rows: decimals(c, rows, *place(c, rows))
    if r.kind == "string":
        return lambda c, rows: text(c.binary(*place(c, rows)))
    return lambda c, rows: c.binary(*place(c, rows))


@cache
def column_reader(writer: str, reader: str | None = None) -> Callable[[pa.Array], tuple[pa.Array, pa.Array]]:
    """``read(bodies) -> (values, errors)`` for data written with one schema and read as another, given as JSON.

    Each body holds one datum; bytes after it are ignored. A body that can't be read has a null
    value and an error, a null body neither. A worker prepares each pair of schemas once. Raises
    :class:`~queuetables.functions.avro.AvroResolutionError` if the schemas don't fit.
    """
    w = A.parse_schema(writer)
    r = A.parse_schema(reader) if reader else w
    kind, step = arrow_type(A.spark_type(r)), _resolve(w, r, {})

    def read(bodies: pa.Array) -> tuple[pa.Array, pa.Array]:
        c = Cursors(bodies)
        rows = np.flatnonzero(bodies.is_valid().to_numpy(zero_copy_only=False))
        values = step(c, rows)
        good = np.flatnonzero(c.failed[rows] == 0)
        if len(good) < len(rows):
            values = values.take(pa.array(good))
        errors = pa.array([why and f"AvroReadError: {why}" for why in c.reasons], pa.string())
        return gathered(len(bodies), [(rows[good], values)], kind), errors.take(pa.array(c.failed))

    return read
