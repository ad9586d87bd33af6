"""RabbitMQ queues as a Spark data source: ``spark.readStream.format("rabbitmq")``.

Streaming reads are at-least-once and acknowledge only what is stored. A queue is not
replayable and an acknowledgement is valid only on the channel that received the
message, so storing and acknowledging happen inside each task:

1. Each micro-batch has one partition per (queue, consumer slot).
2. If that partition's landing files already exist (a retried task, or a restarted
   query replaying a batch), their rows are returned without contacting the broker.
3. Otherwise the task connects (alternating host and fallback host on refused
   connections, waiting 1 s doubling to 600 s), sets the prefetch to the batch size, and
   consumes batches that close at ``maxMessagesPerBatch`` messages, after ``maxWaitMs``
   or when the queue is idle.
4. Each batch is written to a temporary Parquet file and published under its final name
   only if no file has that name yet; only the task that published it sends one
   cumulative acknowledgement for the batch's last delivery tag, then returns its rows.
   A task ends after ``maxBatchesPerTask`` batches or when the queue is idle; 0 leaves only
   the latter, so that one micro-batch drains a backlog of any length.
5. Every task closes its channel; unacknowledged messages go back to the queue and
   arrive again with ``redelivered`` set.

A crash before publishing loses nothing; a crash between publishing and acknowledging
can store a message twice. ``landingPath`` must be storage every executor shares, with
an atomic create-if-absent (a POSIX shared file system). Batch reads
(``spark.read.format("rabbitmq")``) peek: one consumer per queue, nothing acknowledged.

The AMQP client is pluggable: ``clientFactory`` names ``module:callable`` returning a
connection (see :class:`PikaConnection` for the interface); the default uses ``pika``.
A client that receives messages in bulk can give its channels a method
``get_table(queue, n, timeout_s)``: up to ``n`` messages as an Arrow table of the landing
columns that the broker fills in.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools
import importlib
import itertools
import json
import os
import re
import time
import uuid
from dataclasses import dataclass
from typing import Any, Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

ENVELOPE_DDL = (
    "queue STRING, channel_id STRING, delivery_tag BIGINT, received_at TIMESTAMP, redelivered BOOLEAN, "
    "exchange STRING, routing_key STRING, props STRUCT<content_type: STRING, content_encoding: STRING, "
    "message_id: STRING, correlation_id: STRING, app_id: STRING, type: STRING, priority: INT, "
    "sent_at: TIMESTAMP, headers: ARRAY<STRUCT<key: STRING, value: STRING>>>, body BINARY"
)
PROP_FIELDS = ("content_type", "content_encoding", "message_id", "correlation_id", "app_id", "type", "priority", "sent_at", "headers")

# AMQP prefetch counts are 16-bit.
MAX_PREFETCH = 65_535


def prefetch(value) -> int:
    """A batch size the protocol can ask for."""
    if not 0 < int(value) <= MAX_PREFETCH:
        raise ValueError(f"maxMessagesPerBatch must be from 1 to {MAX_PREFETCH}")
    return int(value)


DEFAULTS = {
    "port": "5672",
    "vhost": "/",
    "maxMessagesPerBatch": "12500",
    "maxWaitMs": "10000",
    "idleMs": "1000",
    "maxBatchesPerTask": "100",
    "numConsumers": "1",
    "retryBaseMs": "1000",
    "retryMaxMs": "600000",
    "maxConnectAttempts": "20",
    "acknowledge": "true",
    "peekLimit": "100",
}


class ConnectionRefused(ConnectionError):
    """The broker refused the connection; such attempts are retried on the other host."""


# ------------------------------------------------------------------- connections


def connect_with_failover(
    connect: Callable[[str], Any],
    host: str,
    fallback_host: str | None,
    base_ms: int = 1000,
    max_ms: int = 600_000,
    max_attempts: int = 10,
    sleep: Callable[[float], None] = time.sleep,
) -> Any:
    """Connect to ``host``; on a refused connection wait, switch host and try again.

    The wait starts at ``base_ms`` and doubles up to ``max_ms``. Errors other than a
    refused connection (bad credentials, for example) are raised at once.
    """
    hosts = [host] + ([fallback_host] if fallback_host and fallback_host != host else [])
    wait = base_ms
    last: Exception | None = None
    for attempt in range(max_attempts):
        target = hosts[attempt % len(hosts)]
        try:
            return connect(target)
        except (ConnectionRefused, ConnectionRefusedError) as e:
            last = e
            if attempt + 1 < max_attempts:
                sleep(wait / 1000.0)
                wait = min(wait * 2, max_ms)
    raise ConnectionError(f"no broker accepted a connection after {max_attempts} attempts: {last}")


def load_factory(path: str | None) -> Callable[..., Any]:
    if not path:
        return pika_connection
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def pika_connection(host: str, port: int, vhost: str, username: str | None, password: str | None, **options):
    """Open a connection with the ``pika`` client (optional dependency)."""
    try:
        import pika
    except ImportError as e:
        raise ImportError("the rabbitmq source needs the 'pika' package, or a clientFactory option") from e
    params = {"host": host, "port": port, "virtual_host": vhost, **options}
    if username is not None:
        params["credentials"] = pika.PlainCredentials(username, password or "")
    try:
        return PikaConnection(pika.BlockingConnection(pika.ConnectionParameters(**params)))
    except (
        pika.exceptions.AuthenticationError,
        pika.exceptions.ProbableAuthenticationError,
        pika.exceptions.ProbableAccessDeniedError,
    ) as e:
        raise PermissionError(str(e)) from e
    except pika.exceptions.AMQPConnectionError as e:
        raise ConnectionRefused(str(e)) from e


class PikaConnection:
    """Adapter from pika to the client interface the source uses."""

    def __init__(self, conn):
        self._conn = conn

    def channel(self):
        return PikaChannel(self._conn.channel())

    def close(self):
        self._conn.close()


class PikaChannel:
    def __init__(self, ch):
        self._ch = ch
        self.channel_id = f"{uuid.uuid4().hex[:12]}-{ch.channel_number}"

    def qos(self, prefetch: int) -> None:
        self._ch.basic_qos(prefetch_count=prefetch)

    def get(self, queue: str, timeout_s: float):
        """The next message the broker pushed; the first call subscribes to ``queue``."""
        method, props, body = next(self._ch.consume(queue, auto_ack=False, inactivity_timeout=timeout_s))
        if method is None:
            return None
        return Delivery(
            method.delivery_tag, bool(method.redelivered), method.exchange, method.routing_key, _pika_props(props), body
        )

    def ack(self, delivery_tag: int, multiple: bool = True) -> None:
        self._ch.basic_ack(delivery_tag=delivery_tag, multiple=multiple)

    def close(self) -> None:
        if self._ch.is_open:
            self._ch.close()


def _pika_props(p) -> dict:
    headers = [{"key": str(k), "value": str(v)} for k, v in (p.headers or {}).items()] or None
    sent = dt.datetime.fromtimestamp(p.timestamp, dt.timezone.utc) if p.timestamp else None
    return {
        "content_type": p.content_type, "content_encoding": p.content_encoding, "message_id": p.message_id,
        "correlation_id": p.correlation_id, "app_id": p.app_id, "type": p.type, "priority": p.priority,
        "sent_at": sent, "headers": headers,
    }


@dataclass
class Delivery:
    delivery_tag: int
    redelivered: bool
    exchange: str | None
    routing_key: str | None
    props: dict
    body: bytes | None


# ---------------------------------------------------------------------- options


@dataclass
class QueueOptions:
    queues: list[str]
    host: str
    fallback_host: str | None
    port: int
    vhost: str
    username: str | None
    password: str | None
    max_messages: int
    max_wait_ms: int
    idle_ms: int
    max_batches: int
    consumers: int
    retry_base_ms: int
    retry_max_ms: int
    max_attempts: int
    acknowledge: bool
    peek_limit: int
    factory: str | None
    client_options: dict
    landing: str | None
    per_queue: dict

    # Per-queue overrides accepted in the ``queueSettings`` JSON option.
    OVERRIDES = {
        "numConsumers": ("consumers", int),
        "maxMessagesPerBatch": ("max_messages", lambda v: prefetch(v)),
        "maxWaitMs": ("max_wait_ms", int),
        "acknowledge": ("acknowledge", lambda v: str(v).lower() == "true"),
        "username": ("username", str),
        "password": ("password", str),
        "host": ("host", str),
        "fallbackHost": ("fallback_host", str),
        "port": ("port", int),
        "vhost": ("vhost", str),
    }

    def for_queue(self, queue: str) -> "QueueOptions":
        """These options with the queue's own settings applied."""
        changes = {}
        for key, value in self.per_queue.get(queue, {}).items():
            if key in self.OVERRIDES and value is not None:
                field_name, conv = self.OVERRIDES[key]
                changes[field_name] = conv(value)
        return dataclasses.replace(self, queues=[queue], **changes)

    @classmethod
    def parse(cls, options: dict) -> "QueueOptions":
        """Read source options; Spark passes option names lower-cased, so match any case."""
        o = {k.lower(): v for k, v in DEFAULTS.items()}
        o.update({k.lower(): v for k, v in options.items()})
        queues = [q for q in (o.get("queues") or o.get("queue") or "").split(",") if q]
        if not queues or "host" not in o:
            raise ValueError("the rabbitmq source needs the options 'queue' (or 'queues') and 'host'")
        return cls(
            queues=queues, host=o["host"], fallback_host=o.get("fallbackhost"), port=int(o["port"]),
            vhost=o["vhost"], username=o.get("username"), password=o.get("password"),
            max_messages=prefetch(o["maxmessagesperbatch"]), max_wait_ms=int(o["maxwaitms"]),
            idle_ms=int(o["idlems"]), max_batches=int(o["maxbatchespertask"]), consumers=int(o["numconsumers"]),
            retry_base_ms=int(o["retrybasems"]), retry_max_ms=int(o["retrymaxms"]),
            max_attempts=int(o["maxconnectattempts"]), acknowledge=o["acknowledge"].lower() == "true",
            peek_limit=int(o["peeklimit"]), factory=o.get("clientfactory"),
            client_options=json.loads(o.get("clientoptions") or "{}"), landing=o.get("landingpath"),
            per_queue=json.loads(o.get("queuesettings") or "{}"),
        )

    def unacknowledged(self) -> int:
        """Messages a channel may hold unacknowledged: one batch, or all it reads if it never acknowledges.

        Zero stands for any number, as the protocol has it.
        """
        held = self.max_messages * (1 if self.acknowledge else self.max_batches)
        return held if held <= MAX_PREFETCH else 0

    def open_channel(self, factory: Callable[..., Any] | None = None):
        factory = factory or load_factory(self.factory)
        conn = connect_with_failover(
            lambda h: factory(h, self.port, self.vhost, self.username, self.password, **self.client_options),
            self.host, self.fallback_host, self.retry_base_ms, self.retry_max_ms, self.max_attempts,
        )
        return conn, conn.channel()


# ------------------------------------------------------------------ landing files


def _row(queue: str, channel_id: str, d: Delivery, received_at: dt.datetime) -> dict:
    props = {k: (d.props or {}).get(k) for k in PROP_FIELDS}
    if props["headers"] is not None:
        props["headers"] = [dict(h) for h in props["headers"]]
    if props["sent_at"] is not None:
        props["sent_at"] = _utc(props["sent_at"])
    return {
        "queue": queue, "channel_id": channel_id, "delivery_tag": d.delivery_tag, "received_at": received_at,
        "redelivered": d.redelivered, "exchange": d.exchange, "routing_key": d.routing_key, "props": props,
        "body": d.body if d.body is not None else b"",
    }


# The landing file layout, the Arrow form of ENVELOPE_DDL (executors have no JVM to parse DDL).
LANDING_SCHEMA = pa.schema(
    [
        ("queue", pa.string()),
        ("channel_id", pa.string()),
        ("delivery_tag", pa.int64()),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("redelivered", pa.bool_()),
        ("exchange", pa.string()),
        ("routing_key", pa.string()),
        (
            "props",
            pa.struct(
                [
                    ("content_type", pa.string()),
                    ("content_encoding", pa.string()),
                    ("message_id", pa.string()),
                    ("correlation_id", pa.string()),
                    ("app_id", pa.string()),
                    ("type", pa.string()),
                    ("priority", pa.int32()),
                    ("sent_at", pa.timestamp("us", tz="UTC")),
                    ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))),
                ]
            ),
        ),
        ("body", pa.binary()),
    ]
)

# Columns whose values repeat from message to message. Dictionaries of the others, such as ids and
# bodies, take time to build and make a file no smaller.
REPEATING = [
    "queue", "channel_id", "received_at", "exchange", "routing_key", "props.content_type", "props.content_encoding",
    "props.app_id", "props.type", "props.priority", "props.headers.list.element.key",
]


def landing_rows(queue: str, channel_id: str, parts: list[tuple]) -> pa.Table:
    """What a channel handed over, in parts with the time of each, as rows of a landing file."""
    tables, rows = [], []
    for got, received_at in parts:
        if isinstance(got, pa.Table):
            same = {"queue": queue, "channel_id": channel_id, "received_at": received_at}
            columns = [pa.repeat(pa.scalar(same[f.name], f.type), len(got)) if f.name in same else got[f.name] for f in LANDING_SCHEMA]
            tables.append(pa.Table.from_arrays(columns, schema=LANDING_SCHEMA))
        else:
            rows.extend(_row(queue, channel_id, d, received_at) for d in got)
    return pa.concat_tables(tables) if tables else pa.Table.from_pylist(rows, schema=LANDING_SCHEMA)


def write_landing_file(rows: pa.Table | list[dict], final_path: str) -> bool:
    """Write rows to a temporary file, then publish it as ``final_path`` if that is free.

    Returns True when this call published the file, False when another attempt had.
    """
    os.makedirs(os.path.dirname(final_path), exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema=LANDING_SCHEMA)
    tmp = os.path.join(os.path.dirname(final_path), f".{uuid.uuid4().hex}.tmp")
    pq.write_table(table, tmp, use_dictionary=REPEATING)
    try:
        os.link(tmp, final_path)
        return True
    except FileExistsError:
        return False
    finally:
        os.unlink(tmp)


def read_landing_file(path: str) -> Iterator[tuple]:
    for r in pq.read_table(path).to_pylist():
        yield _as_tuple(r)


def _as_tuple(r: dict) -> tuple:
    props = r["props"]
    if props is not None:
        headers = props["headers"]
        props = {**props, "headers": None if headers is None else [(h["key"], h["value"]) for h in headers]}
    return (
        r["queue"], r["channel_id"], r["delivery_tag"], r["received_at"], r["redelivered"], r["exchange"],
        r["routing_key"], None if props is None else tuple(props[k] for k in PROP_FIELDS), r["body"],
    )


def _utc(ts) -> dt.datetime:
    """A client's timestamp as an aware UTC datetime (naive values are taken as UTC)."""
    if hasattr(ts, "to_pydatetime"):
        ts = ts.to_pydatetime()
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


# ----------------------------------------------------------------- the source


class QueuePartition(InputPartition):
    def __init__(self, queue: str, slot: int, batch: int):
        super().__init__((queue, slot, batch))
        self.queue = queue
        self.slot = slot
        self.batch = batch


def land_batches(
    opts: QueueOptions, queue: str, folder: str, clock=time.monotonic, factory: Callable[..., Any] | None = None
) -> Iterator[tuple[str, pa.Table]]:
    """Consume and land batches of ``queue`` into ``folder``; gives each one's file and rows.

    Each batch is published as ``part-<n>.parquet`` and then acknowledged. Files that an
    earlier attempt published come first and count towards ``max_batches``. A ``_COMPLETE``
    marker records that the partition is finished.
    """
    published = landed_files(folder)
    for path in published:
        yield path, pq.read_table(path, schema=LANDING_SCHEMA)
    conn, channel = opts.open_channel(factory)
    try:
        channel.qos(opts.unacknowledged())
        first = len(published)
        for n in range(first, opts.max_batches) if opts.max_batches else itertools.count(first):
            parts, taken = [], 0
            started = clock()
            while taken < opts.max_messages:
                left = opts.max_wait_ms / 1000.0 - (clock() - started)
                if left <= 0:
                    break
                get = getattr(channel, "get_table", None) or functools.partial(fetch, channel)
                got = get(queue, opts.max_messages - taken, min(left, opts.idle_ms / 1000.0))
                if not len(got):
                    break
                parts.append((got, dt.datetime.now(dt.timezone.utc)))
                taken += len(got)
            if not taken:
                break
            full = taken >= opts.max_messages or clock() - started >= opts.max_wait_ms / 1000.0
            rows = landing_rows(queue, channel.channel_id, parts)
            path = os.path.join(folder, f"part-{n:05d}.parquet")
            if not write_landing_file(rows, path):
                # What this attempt holds goes back to the queue; a retry reads what the other landed.
                raise RuntimeError(f"another attempt lands {folder}")
            if opts.acknowledge:
                channel.ack(rows["delivery_tag"][-1].as_py(), multiple=True)
            yield path, rows
            if not full:
                break
    finally:
        try:
            channel.close()
        finally:
            conn.close()
    _mark_complete(folder)


def consume_batches(
    opts: QueueOptions, queue: str, folder: str, clock=time.monotonic, factory: Callable[..., Any] | None = None
) -> list[str]:
    """Land batches as :func:`land_batches` does; returns the published files."""
    return [path for path, _rows in land_batches(opts, queue, folder, clock, factory)]


def landed_files(folder: str) -> list[str]:
    """The published files of a partition, in order; what a killed attempt left behind isn't one."""
    names = os.listdir(folder) if os.path.isdir(folder) else []
    parts = [f for f in names if re.fullmatch(r"part-\d+\.parquet", f)]
    return [os.path.join(folder, f) for f in sorted(parts, key=lambda f: (len(f), f))]


def fetch(channel, queue: str, n: int, timeout_s: float) -> list:
    """Up to ``n`` deliveries: the channel's ``get_many`` when it has one, else ``get``."""
    if hasattr(channel, "get_many"):
        return channel.get_many(queue, n, timeout_s)
    d = channel.get(queue, timeout_s)
    return [] if d is None else [d]


def _mark_complete(folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    marker = os.path.join(folder, "_COMPLETE")
    try:
        with open(marker, "x"):
            pass
    except FileExistsError:
        pass


class QueueStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict, factory: Callable[..., Any] | None = None):
        self.opts = QueueOptions.parse(options)
        self.factory = factory
        if not self.opts.landing:
            raise ValueError("streaming reads need a landingPath shared by all executors")
        self.opts.landing = self.opts.landing.removeprefix("file://")
        if re.match(r"\w+:", self.opts.landing):
            raise ValueError("landingPath must be a folder mounted on all executors, not a URI of another store")
        self._last = 0

    def initialOffset(self) -> dict:
        return {"tick": 0}

    def latestOffset(self) -> dict:
        self._last = max(self._last + 1, time.time_ns() // 1_000_000)
        return {"tick": self._last}

    def partitions(self, start: dict, end: dict):
        batch = int(end["tick"])
        return [
            QueuePartition(q, s, batch) for q in self.opts.queues for s in range(self.opts.for_queue(q).consumers)
        ]

    def read(self, partition: QueuePartition) -> Iterator[pa.RecordBatch]:
        """The partition's landed rows as Arrow batches, consuming the queue first if needed."""
        folder = os.path.join(self.opts.landing, partition.queue, f"batch-{partition.batch}", f"slot-{partition.slot}")
        if os.path.exists(os.path.join(folder, "_COMPLETE")):
            tables = (pq.read_table(f, schema=LANDING_SCHEMA) for f in landed_files(folder))
        else:
            landed = land_batches(self.opts.for_queue(partition.queue), partition.queue, folder, factory=self.factory)
            tables = (rows for _path, rows in landed)
        for rows in tables:
            yield from rows.to_batches()

    def commit(self, end: dict) -> None:
        pass


class QueuePeekReader(DataSourceReader):
    def __init__(self, options: dict, factory: Callable[..., Any] | None = None):
        self.opts = QueueOptions.parse(options)
        self.factory = factory

    def partitions(self):
        return [QueuePartition(q, 0, 0) for q in self.opts.queues]

    def read(self, partition: QueuePartition) -> Iterator[tuple]:
        opts = self.opts.for_queue(partition.queue)
        conn, channel = opts.open_channel(self.factory)
        try:
            channel.qos(self.opts.peek_limit if self.opts.peek_limit <= MAX_PREFETCH else 0)
            taken = 0
            while taken < self.opts.peek_limit:
                got = fetch(channel, partition.queue, self.opts.peek_limit - taken, self.opts.idle_ms / 1000.0)
                if not got:
                    break
                now = dt.datetime.now(dt.timezone.utc)
                for d in got:
                    yield _as_tuple(_row(partition.queue, channel.channel_id, d, now))
                taken += len(got)
        finally:
            try:
                channel.close()
            finally:
                conn.close()


class RabbitMQSource(DataSource):
    """``format("rabbitmq")``: streams acknowledge after landing; batch reads only peek."""

    client_factory: Callable[..., Any] | None = None

    @classmethod
    def name(cls) -> str:
        return "rabbitmq"

    def schema(self) -> str:
        return ENVELOPE_DDL

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return QueueStreamReader(self.options, type(self).client_factory)

    def reader(self, schema: StructType) -> DataSourceReader:
        opts = dict(self.options)
        opts["acknowledge"] = "false"
        return QueuePeekReader(opts, type(self).client_factory)


def register(spark, client_factory: Callable[..., Any] | None = None) -> None:
    """Make ``format("rabbitmq")`` available in this session.

    ``client_factory`` optionally replaces the AMQP client for every read of the
    session: a callable ``(host, port, vhost, username, password, **clientOptions)``
    returning a connection. It is shipped to executors with the source.
    """
    if client_factory is None:
        spark.dataSource.register(RabbitMQSource)
        return

    class ConfiguredSource(RabbitMQSource):
        pass

    ConfiguredSource.client_factory = staticmethod(client_factory)
    spark.dataSource.register(ConfiguredSource)


def options_from_settings(setting, **extra) -> dict:
    """Source options for one ``queue_settings`` row (credentials come from ``extra``)."""
    opts = {
        "queue": setting["queue"], "host": setting["host"], "fallbackHost": setting["fallback_host"],
        "port": str(setting["port"]), "vhost": setting["vhost"], "maxMessagesPerBatch": str(setting["max_messages"]),
        "maxWaitMs": str(setting["max_wait_ms"]), "numConsumers": str(setting["consumers"]),
        "acknowledge": "true" if setting["acknowledge"] else "false",
    }
    if setting["username"] is not None:
        opts["username"] = setting["username"]
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def options_for_queues(settings: list, **extra) -> dict:
    """Source options reading every ``queue_settings`` row's queue in one stream.

    Each queue keeps its own hosts, consumers, batch limits, acknowledgement and user
    name through ``queueSettings``.
    """
    opts = options_from_settings(settings[0], **extra)
    opts.pop("queue")
    opts["queues"] = ",".join(s["queue"] for s in settings)
    opts["queueSettings"] = json.dumps(
        {
            s["queue"]: {
                "numConsumers": s["consumers"], "maxMessagesPerBatch": s["max_messages"],
                "maxWaitMs": s["max_wait_ms"], "acknowledge": bool(s["acknowledge"]), "username": s["username"],
                "host": s["host"], "fallbackHost": s["fallback_host"] or s["host"], "port": s["port"], "vhost": s["vhost"],
            }
            for s in settings
        }
    )
    return opts


def describe(opts: dict) -> str:
    """Options as JSON with the password removed, for logs."""
    return json.dumps({k: v for k, v in opts.items() if k != "password"}, sort_keys=True)
