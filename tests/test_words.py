"""Tokens, batch word counts and the two streaming word counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerotag.functions.tokens import split_tokens
from aerotag.operators import words
from aerotag.plans import jobs
from aerotag.sources import schemas
from aerotag.sources.snapshots import glob_paths
from aerotag.streaming import word_stream
from helpers import rows, tables_dir


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("", [""]),
        ("   ", []),
        ("A a,\tb", ["A", "a,\tb"]),
        ("x　y z\t ", ["x　y", "z\t"]),
    ],
)
def test_tokens(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(split_tokens("value").alias("t")).first().t == tokens


def _lines(spark, specs):
    """specs: (value, received_at)."""
    data = [(i, "feed.log", ts, v) for i, (v, ts) in enumerate(specs)]
    return spark.createDataFrame(data, schemas.TEXT_LINES)


def test_counts_sum_to_tokens(spark):
    lines = spark.read.parquet(os.path.join(tables_dir("odd"), "text_lines.parquet"))
    total = words.word_count(lines).agg(F.sum("count")).first()[0]
    assert total == words.line_tokens(lines).count()


def test_report_lines(spark, scratch):
    lines = _lines(spark, [("a a b", dt.datetime(2025, 3, 20, 8)), ("", dt.datetime(2025, 3, 20, 8))])
    words.write_report(words.word_count_lines(lines), f"{scratch}/report")
    got = sorted(r.value for r in words.read_text_lines(spark, f"{scratch}/report").collect())
    assert got == [" : 1", "a : 2", "b : 1"]


def test_word_count_of_text_files(spark, scratch):
    os.makedirs(f"{scratch}/txt")
    with open(f"{scratch}/txt/a.txt", "w", encoding="utf-8") as fh:
        fh.write("Kalo kalo kalo,\n\n  x\n")
    got = rows(words.word_count(words.read_text_lines(spark, f"{scratch}/txt")))
    assert got == sorted([("Kalo", 1), ("kalo", 1), ("kalo,", 1), ("", 3), ("x", 1)], key=repr)


def _drop_file(spark, folder, name, specs):
    _lines(spark, specs).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_per_second_batches_are_never_carried(spark, scratch):
    src = f"{scratch}/in"
    s1, s2 = dt.datetime(2025, 3, 20, 8, 0, 0, 100), dt.datetime(2025, 3, 20, 8, 0, 1, 5)
    _drop_file(spark, src, "f1", [("a a", s1)])
    _drop_file(spark, src, "f2", [("a", s2)])
    lines = word_stream.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
    q = word_stream.start_per_second_counts(lines, f"{scratch}/sink", f"{scratch}/ck", trigger=None)
    q.awaitTermination()
    got = rows(word_stream.read_per_second_counts(spark, f"{scratch}/sink"))
    assert got == [(dt.datetime(2025, 3, 20, 8, 0, 0), "a", 2), (dt.datetime(2025, 3, 20, 8, 0, 1), "a", 1)]


def test_late_line_joins_its_second_and_restart_resumes(spark, scratch):
    src = f"{scratch}/in"
    s1 = dt.datetime(2025, 3, 20, 8, 0, 0, 100)
    _drop_file(spark, src, "f1", [("a b", s1)])
    lines = word_stream.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
    word_stream.start_per_second_counts(lines, f"{scratch}/sink", f"{scratch}/ck", trigger=None).awaitTermination()
    # A line of the same second arrives later; the restarted query reads only it.
    _drop_file(spark, src, "f2", [("a", s1 + dt.timedelta(microseconds=500))])
    lines = word_stream.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
    word_stream.start_per_second_counts(lines, f"{scratch}/sink", f"{scratch}/ck", trigger=None).awaitTermination()
    got = rows(word_stream.read_per_second_counts(spark, f"{scratch}/sink"))
    sec = dt.datetime(2025, 3, 20, 8, 0, 0)
    assert got == [(sec, "a", 2), (sec, "b", 1)]


def test_running_totals_survive_restart(spark, scratch):
    src = f"{scratch}/in"
    ts = dt.datetime(2025, 3, 20, 9)
    _drop_file(spark, src, "f1", [("a a", ts), ("b", ts)])
    lines = word_stream.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
    word_stream.start_running_totals(lines, f"{scratch}/sink", f"{scratch}/ck", trigger=None).awaitTermination()
    _drop_file(spark, src, "f2", [("a", ts)])
    lines = word_stream.read_line_stream(spark, f"{src}/*", max_files_per_trigger=1)
    word_stream.start_running_totals(lines, f"{scratch}/sink", f"{scratch}/ck", trigger=None).awaitTermination()
    assert rows(word_stream.read_running_totals(spark, f"{scratch}/sink")) == [("a", 3), ("b", 1)]


def test_replayed_batch_replaces_itself(spark, scratch):
    lines = _lines(spark, [("a a", dt.datetime(2025, 3, 20, 8))])
    write = word_stream._sink_writer(f"{scratch}/sink", word_stream.per_second_counts)
    write(lines, 0)
    write(lines, 0)  # the same micro-batch again after a restart
    assert rows(word_stream.read_per_second_counts(spark, f"{scratch}/sink")) == [(dt.datetime(2025, 3, 20, 8), "a", 2)]


def test_per_second_counts_sum_to_the_word_count(spark):
    from aerotag.plans import jobs

    folder = tables_dir("odd")
    per_second = jobs.stream_word_count(spark, folder).groupBy("word").agg(F.sum("count").alias("count"))
    assert rows(per_second) == rows(jobs.word_count(spark, folder))
    assert rows(jobs.stream_word_count_totals(spark, folder)) == rows(jobs.word_count(spark, folder))


def test_stream_runs_until_stopped(spark, scratch):
    src = f"{scratch}/in"
    _drop_file(spark, src, "f1", [("x y x", dt.datetime(2025, 3, 20, 10))])
    lines = word_stream.read_line_stream(spark, f"{src}/*")
    query = word_stream.start_per_second_counts(lines, f"{scratch}/sink", f"{scratch}/ck", trigger="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = rows(word_stream.read_per_second_counts(spark, f"{scratch}/sink"))
    assert got == [(dt.datetime(2025, 3, 20, 10), "x", 2), (dt.datetime(2025, 3, 20, 10), "y", 1)]


def test_compaction_keeps_per_second_counts(spark, scratch):
    sink = f"{scratch}/sink"
    write = word_stream._sink_writer(sink, word_stream.per_second_counts, batches_per_bucket=2)
    sec = dt.datetime(2025, 3, 20, 8)
    batches = [[("a b", sec)], [("a", sec)], [("c", sec + dt.timedelta(seconds=1))], [("a", sec)], [("b b", sec)], [("d", sec)], [("a", sec)]]
    for n, specs in enumerate(batches):
        write(_lines(spark, specs), n)
    before = rows(word_stream.read_per_second_counts(spark, sink))
    assert before == sorted([(sec, "a", 4), (sec, "b", 3), (sec, "d", 1), (sec + dt.timedelta(seconds=1), "c", 1)], key=repr)
    first = word_stream.compact_per_second_counts(spark, sink)
    assert first.startswith(f"{sink}/compacted/upto=2/")
    assert rows(word_stream.read_per_second_counts(spark, sink)) == before
    # More batches after the compaction are read on top of it.
    write(_lines(spark, [("a", sec)]), 7)
    write(_lines(spark, [("e", sec)]), 8)
    after = rows(word_stream.read_per_second_counts(spark, sink))
    assert (sec, "a", 5) in after and (sec, "e", 1) in after
    assert word_stream.compact_per_second_counts(spark, sink).startswith(f"{sink}/compacted/upto=3/")
    assert rows(word_stream.read_per_second_counts(spark, sink)) == after


def test_compaction_keeps_running_totals(spark, scratch):
    sink = f"{scratch}/sink"
    write = word_stream._sink_writer(sink, lambda b: b, batches_per_bucket=2)
    totals = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("a", 3), ("c", 2)], [("b", 2)]]
    for n, pairs in enumerate(totals):
        write(spark.createDataFrame(pairs, "word string, count bigint"), n)
    before = rows(word_stream.read_running_totals(spark, sink))
    assert before == [("a", 3), ("b", 2), ("c", 2)]
    assert word_stream.compact_running_totals(spark, sink) is not None
    assert rows(word_stream.read_running_totals(spark, sink)) == before


def test_command_line_stream_and_compaction(spark, scratch):
    from aerotag.__main__ import main

    src = f"{scratch}/in"
    _drop_file(spark, src, "f1", [("p q p", dt.datetime(2025, 3, 20, 11))])
    args = ["--source", f"{src}/*", "--sink", f"{scratch}/sink", "--checkpoint", f"{scratch}/ck"]
    assert main(["stream-words", *args, "--once"]) == 0
    assert rows(word_stream.read_per_second_counts(spark, f"{scratch}/sink")) == [
        (dt.datetime(2025, 3, 20, 11), "p", 2),
        (dt.datetime(2025, 3, 20, 11), "q", 1),
    ]
    assert main(["compact-words", "--sink", f"{scratch}/sink"]) == 0


def test_uncommitted_attempts_are_never_read(spark, scratch):
    sink = f"{scratch}/sink"
    sec = dt.datetime(2025, 3, 20, 8)
    word_stream._sink_writer(sink, word_stream.per_second_counts)(_lines(spark, [("a", sec)]), 0)
    # A later attempt of the same micro-batch that crashed before its commit marker.
    crashed = f"{sink}/bucket=0/batch_id=0/attempt=99991231T000000000000-crashed0"
    word_stream.per_second_counts(_lines(spark, [("zzz zzz", sec)])).write.parquet(crashed)
    os.remove(f"{crashed}/_SUCCESS")
    assert rows(word_stream.read_per_second_counts(spark, sink)) == [(sec, "a", 1)]


def test_console_counts_print_each_batch(spark, scratch, capfd):
    src = f"{scratch}/in"
    _drop_file(spark, src, "f1", [("hello hello", dt.datetime(2025, 3, 20, 12))])
    lines = word_stream.read_line_stream(spark, f"{src}/*")
    word_stream.start_console_counts(lines, rows=10, trigger=None).awaitTermination()
    out = capfd.readouterr().out
    assert "hello" in out and "|2    |" in out


def test_words_with_line_breaks_are_counted_whole(spark, scratch):
    from aerotag.plans import jobs

    lines = [(1, "f", dt.datetime(2025, 3, 20, 8), "a\nb c"), (2, "f", dt.datetime(2025, 3, 20, 8), "c\r")]
    frame = spark.createDataFrame(lines, "line_id long, source string, received_at timestamp_ntz, value string")
    frame.write.parquet(f"{scratch}/text_lines.parquet")
    assert rows(jobs.word_count(spark, scratch)) == [("a\nb", 1), ("c", 1), ("c\r", 1)]
    assert rows(jobs.word_count_lines(spark, scratch)) == [("a\nb : 1",), ("c : 1",), ("c\r : 1",)]


def test_small_files_share_a_micro_batch(spark, scratch):
    for i in range(3):
        _lines(spark, [("a b", dt.datetime(2025, 3, 20, 8, 0, i))]).coalesce(1).write.mode("append").parquet(f"{scratch}/text_lines.parquet")
    assert rows(jobs.stream_word_count_totals(spark, scratch)) == [("a", 3), ("b", 3)]
    root = jobs.work_dir(spark, scratch, "stream_word_count_totals", "text_lines")
    assert len(glob_paths(spark, f"{root}/sink/bucket=*/batch_id=*")) == 1
