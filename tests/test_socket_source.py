"""Lines from a socket: received over a pair of connected sockets, which needs no port."""

from __future__ import annotations

import socket

import pytest

from aerotag.plans import jobs
from aerotag.streaming import socket_source, word_stream
from helpers import assert_same_rows, rows, tables_dir


@pytest.fixture
def feed(scratch, monkeypatch):
    """A reader connected to a sender, with a clock that stands still unless moved."""
    sender, receiver = socket.socketpair()
    clock = [100]
    monkeypatch.setattr(socket_source.time, "time", lambda: clock[0])
    monkeypatch.setattr(socket_source.SocketLineReader, "connect", lambda self: receiver)
    yield socket_source.SocketLineReader(f"{scratch}/log", "sender", 1), sender, clock
    sender.close()
    receiver.close()


def lines_between(reader, start, end):
    return [
        (i, v) for part in reader.partitions(start, end) for batch in reader.read(part)
        for i, v in zip(*(column.to_pylist() for column in batch.columns), strict=True)
    ]


def test_batches_follow_arrival(feed):
    reader, sender, clock = feed
    start = reader.initialOffset()
    assert reader.latestOffset() == start
    sender.sendall("a b\n\r\nunfin".encode())
    first = reader.latestOffset()
    assert lines_between(reader, start, first) == [(100, "a b"), (100, "")]
    assert reader.latestOffset() == first  # nothing new, and no empty batch
    sender.sendall("ished é\n".encode())
    second = reader.latestOffset()  # in the same second: still a batch of its own
    clock[0] = 107
    sender.sendall(b"last line")
    sender.close()
    third = reader.latestOffset()
    assert [o["batch_id"] for o in (first, second, third)] == [100, 101, 107]
    assert lines_between(reader, first, third) == [(101, "unfinished é"), (107, "last line")]
    again = socket_source.SocketLineReader(reader.log)  # after a restart
    assert again.latestOffset() == third
    assert lines_between(again, start, third) == lines_between(reader, start, third)


def test_restart_repeats_no_batch(spark, scratch):
    lines = [(1, "a b"), (1, "a"), (2, "  "), (4, "b  c "), (7, "")]
    source = spark.createDataFrame(lines, "batch_id long, value string")
    log, sink, checkpoint = (f"{scratch}/{n}" for n in ("log", "sink", "checkpoint"))
    socket_source.record_batches(source.where("batch_id < 4"), log)

    def run():
        word_stream.start_batch_counts(socket_source.read_socket_stream(spark, log), sink, checkpoint, trigger=None).awaitTermination()
        return rows(word_stream.read_batch_counts(spark, sink))

    first = [(1, "a", 2), (1, "b", 1)]
    assert run() == first and run() == first
    source.where("batch_id >= 4").select("batch_id", "value").write.mode("append").partitionBy("batch_id").parquet(log)
    assert run() == sorted([*first, (4, "b", 1), (4, "", 1), (4, "c", 1), (7, "", 1)], key=repr)
    assert len(word_stream.glob_paths(spark, f"{sink}/bucket=0/batch_id=*")) == 2


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_counts_match_sql(spark, name):
    folder = tables_dir(name)
    assert_same_rows(jobs.stream_word_count_socket(spark, folder), word_stream.SOCKET_WORD_COUNT_SQL, folder)
