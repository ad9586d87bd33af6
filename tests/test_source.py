"""Connection failover and option handling of the queue source (no broker needed)."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from queuetables.sources import rabbitmq as R


class FakeBroker:
    """Refuses the first ``refusals`` connection attempts; records hosts tried."""

    def __init__(self, refusals=0, error=None):
        self.refusals = refusals
        self.error = error
        self.tried = []

    def __call__(self, host):
        self.tried.append(host)
        if self.error:
            raise self.error
        if len(self.tried) <= self.refusals:
            raise R.ConnectionRefused(host)
        return f"connection to {host}"


def test_three_refusals_alternate_hosts_with_doubling_waits():
    broker, waits = FakeBroker(refusals=3), []
    conn = R.connect_with_failover(broker, "primary", "fallback", 1000, 600_000, 10, sleep=waits.append)
    assert broker.tried == ["primary", "fallback", "primary", "fallback"]
    assert waits == [1.0, 2.0, 4.0]
    assert conn == "connection to fallback"


def test_wait_is_capped():
    broker, waits = FakeBroker(refusals=12), []
    R.connect_with_failover(broker, "a", "b", 1000, 600_000, 13, sleep=waits.append)
    assert waits[-3:] == [512.0, 600.0, 600.0]


def test_bad_credentials_fail_at_once_without_switching_host():
    broker, waits = FakeBroker(error=PermissionError("access refused")), []
    with pytest.raises(PermissionError):
        R.connect_with_failover(broker, "primary", "fallback", sleep=waits.append)
    assert broker.tried == ["primary"] and waits == []


def test_attempts_are_bounded():
    broker = FakeBroker(refusals=100)
    with pytest.raises(ConnectionError):
        R.connect_with_failover(broker, "a", None, 1, 1, 5, sleep=lambda s: None)
    assert broker.tried == ["a"] * 5


def test_options_are_case_insensitive_and_within_the_protocol():
    opts = R.QueueOptions.parse({"queue": "q", "host": "h", "maxmessagesperbatch": "65535", "landingpath": "/x"})
    with pytest.raises(ValueError):
        R.QueueOptions.parse({"queue": "q", "host": "h", "maxmessagesperbatch": "65536"})
    assert opts.max_messages == R.MAX_PREFETCH and opts.landing == "/x" and opts.queues == ["q"]
    with pytest.raises(ValueError):
        R.QueueOptions.parse({"host": "h"})


def test_password_is_left_out_of_descriptions():
    # Made-up credentials for the test.
    text = R.describe({"queue": "q", "username": "u", "password": "not-a-real-secret"})
    assert "not-a-real-secret" not in text and "u" in text


def test_landing_file_is_published_once(scratch):
    row = {
        "queue": "q", "channel_id": "c", "delivery_tag": 1, "received_at": None, "redelivered": False,
        "exchange": "", "routing_key": "k", "props": None, "body": b"x",
    }
    path = f"{scratch}/q/part-00000.parquet"
    assert R.write_landing_file([row], path) is True
    assert R.write_landing_file([{**row, "body": b"y"}], path) is False
    assert [r[-1] for r in R.read_landing_file(path)] == [b"x"]


def test_landing_files_have_dictionaries_only_where_values_repeat(scratch):
    props = dict.fromkeys(R.PROP_FIELDS) | {"content_type": "text/plain", "headers": [{"key": "k", "value": "v"}]}
    rows = [
        {
            "queue": "q", "channel_id": "c", "delivery_tag": i, "received_at": None, "redelivered": False,
            "exchange": "x", "routing_key": "k", "props": {**props, "message_id": f"m{i}"}, "body": b"%d" % i,
        }
        for i in range(50)
    ]
    path = f"{scratch}/q/part-00000.parquet"
    R.write_landing_file(rows, path)
    group = pq.read_metadata(path).row_group(0)
    columns = [group.column(i) for i in range(group.num_columns)]
    assert {c.path_in_schema for c in columns if c.has_dictionary_page} == set(R.REPEATING)
    assert pq.read_table(path, schema=R.LANDING_SCHEMA).to_pylist() == rows


class HeldMessages:
    """A connection and channel that hand out one made-up message and note what is acknowledged."""

    channel_id = "c1"

    def __init__(self):
        self.left, self.acked = 1, []

    def qos(self, n):
        pass

    def get(self, queue, timeout_s):
        self.left -= 1
        return None if self.left < 0 else R.Delivery(1, False, "", "k", None, b"x")

    def ack(self, tag, multiple):
        self.acked.append(tag)

    def close(self):
        pass


def consume(monkeypatch, folder):
    held = HeldMessages()
    monkeypatch.setattr(R.QueueOptions, "open_channel", lambda self, factory=None: (held, held))
    opts = R.QueueOptions.parse({"queue": "q", "host": "h", "landingPath": "/x", "maxWaitMs": "100"})
    return held, lambda: R.consume_batches(opts, "q", str(folder))


def test_half_written_files_are_not_taken_for_landed_ones(monkeypatch, tmp_path):
    (tmp_path / "part-00000.parquet.0a.tmp").write_bytes(b"half")
    (tmp_path / ".0b.tmp").write_bytes(b"half")
    held, run = consume(monkeypatch, tmp_path)
    assert run() == [str(tmp_path / "part-00000.parquet")] and held.acked == [1]


def test_attempt_that_loses_a_race_fails_without_acknowledging(monkeypatch, tmp_path):
    held, run = consume(monkeypatch, tmp_path)
    monkeypatch.setattr(R, "write_landing_file", lambda rows, path: False)
    with pytest.raises(RuntimeError):
        run()
    assert held.acked == [] and not (tmp_path / "_COMPLETE").exists()


def test_landing_path_must_be_a_shared_folder():
    with pytest.raises(ValueError):
        R.QueueStreamReader({"queue": "q", "host": "h", "landingPath": "s3a://bucket/landing"})


class FakeChannel:
    """The part of pika's channel that the adapter uses; messages are made up for the test."""

    channel_number, is_open = 1, True

    def __init__(self, bodies):
        self.pushed, self.subscribed, self.prefetch = list(enumerate(bodies, 1)), [], None

    def basic_qos(self, prefetch_count):
        self.prefetch = prefetch_count

    def consume(self, queue, auto_ack, inactivity_timeout):
        self.subscribed.append((queue, auto_ack))
        while self.pushed:
            tag, body = self.pushed.pop(0)
            props = dict.fromkeys(["content_type", "content_encoding", "message_id", "correlation_id", "app_id", "type", "priority", "timestamp", "headers"])
            yield SimpleNamespace(delivery_tag=tag, redelivered=False, exchange="", routing_key=queue), SimpleNamespace(**props), body
        yield None, None, None


def test_messages_come_by_subscription_until_the_queue_is_idle():
    fake = FakeChannel([b"a", b"b"])
    channel = R.PikaChannel(fake)
    channel.qos(2)
    got = [channel.get("q", 0.01) for _ in range(3)]
    assert [d and (d.delivery_tag, d.body) for d in got] == [(1, b"a"), (2, b"b"), None]
    assert fake.prefetch == 2 and set(fake.subscribed) == {("q", False)}


def test_each_queue_keeps_its_own_host():
    row = dict(fallback_host=None, port=5672, vhost="/", max_messages=10, max_wait_ms=5, consumers=1, acknowledge=True, username=None)
    opts = R.QueueOptions.parse(R.options_for_queues([{**row, "queue": "a", "host": "h1"}, {**row, "queue": "b", "host": "h2"}]))
    assert [opts.for_queue(q).host for q in "ab"] == ["h1", "h2"]


def test_a_queue_that_is_never_acknowledged_may_send_all_its_batches():
    options = {"queue": "q", "host": "h", "maxMessagesPerBatch": "10", "maxBatchesPerTask": "3"}
    assert R.QueueOptions.parse(options).unacknowledged() == 10
    assert R.QueueOptions.parse({**options, "acknowledge": "false"}).unacknowledged() == 30


class BulkChannel(HeldMessages):
    """Hands out made-up messages as Arrow tables."""

    def __init__(self, n):
        self.left, self.sent, self.acked = n, 0, []

    def get_table(self, queue, n, timeout_s):
        tags = range(self.sent + 1, self.sent + min(n, self.left) + 1)
        self.left, self.sent = self.left - len(tags), self.sent + len(tags)
        rows = [{"delivery_tag": t, "redelivered": False, "exchange": "", "routing_key": "k", "body": b"%d" % t} for t in tags]
        return pa.Table.from_pylist(rows, schema=R.LANDING_SCHEMA)


def test_without_a_bound_on_batches_a_task_drains_its_queue(tmp_path):
    channel = BulkChannel(205)
    opts = {"queue": "q", "host": "h", "landingPath": str(tmp_path), "maxMessagesPerBatch": "2", "maxBatchesPerTask": "0"}
    reader = R.QueueStreamReader(opts, lambda *_: SimpleNamespace(channel=lambda: channel, close=lambda: None))
    part = R.QueuePartition("q", 0, 1)
    first = next(reader.read(part)).to_pylist()
    assert [r["body"] for r in first] == [b"1", b"2"] and channel.acked == [2]
    # The first attempt ended early; the next one starts with what it landed.
    for _ in range(2):
        rows = [r for b in reader.read(part) for r in b.to_pylist()]
        assert [r["delivery_tag"] for r in rows] == list(range(1, 206))
        assert {(r["queue"], r["channel_id"]) for r in rows} == {("q", "c1")}
    assert channel.acked == [*range(2, 206, 2), 205]


def test_landed_files_stay_in_order_beyond_five_digits(tmp_path):
    for n in (99_999, 100_000):
        (tmp_path / f"part-{n:05d}.parquet").touch()
    assert [f[-14:] for f in R.landed_files(str(tmp_path))] == ["-99999.parquet", "100000.parquet"]
