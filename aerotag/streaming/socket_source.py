"""Lines from a socket as a replayable streaming source.

A socket forgets what it has handed over. This source writes the lines of each
second to a log folder before a stream sees them: one folder ``batch_id=<second>``
with Parquet files of a ``value`` column. The stream reads the log, its offset is the
last batch read, and a restart goes on after it without losing or repeating one.
Only the receiving runs on the driver; tasks read the log files side by side.

A log that something else has recorded in the same layout is read without a socket.
"""

from __future__ import annotations

import re
import socket
import sys
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "socket_lines"
# Bytes taken from the socket at a time and for one batch; more waits for the next one.
CHUNK_BYTES, BATCH_BYTES = 1 << 16, 1 << 28
_BATCH = re.compile(r"batch_id=(\d+)$")


class LogFile(InputPartition):
    """One file of a recorded batch."""

    def __init__(self, batch_id: int, path: str):
        super().__init__(path)
        self.batch_id, self.path = batch_id, path


class SocketLineReader(DataSourceStreamReader):
    """Receives lines into the log when a host is given, and reads the batches of the log."""

    def __init__(self, log: str, host: str | None = None, port: int = 0):
        self.log, self.host, self.port = log, host, port
        self.connection: socket.socket | None = None
        self.unfinished = b""

    def files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", self.log))

    def connect(self) -> socket.socket:
        return socket.create_connection((self.host, self.port))

    def received(self) -> list[str]:
        """The whole lines that have arrived since the last call; at the end of the feed, the rest too."""
        if self.connection is None:
            self.connection = self.connect()
            self.connection.setblocking(False)
        parts, size = [self.unfinished], 0
        try:
            while size < BATCH_BYTES:
                parts.append(self.connection.recv(CHUNK_BYTES))
                size += len(parts[-1])
                if not parts[-1]:
                    self.stop()
                    break
        except BlockingIOError:
            pass
        text = b"".join(parts)
        end = text.rfind(b"\n") + 1 if self.connection else len(text)
        self.unfinished = text[end:]
        lines = text[:end].decode("utf-8", "replace").removesuffix("\n")
        return [line.removesuffix("\r") for line in lines.split("\n")] if end else []

    def record(self, lines: list[str], after: int) -> None:
        """Add a batch to the log, numbered by the second of its arrival; it appears there whole."""
        filesystem, root = self.files()
        batch = f"{root}/batch_id={max(after + 1, int(time.time()))}"
        part = f"{root}/_arriving/{uuid.uuid4().hex}"
        filesystem.create_dir(part)
        pq.write_table(pa.table({"value": lines}), f"{part}/lines.parquet", filesystem=filesystem)
        filesystem.move(part, batch)

    def batches(self) -> dict[int, str]:
        filesystem, root = self.files()
        found = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
        return {int(m[1]): f.path for f in found if (m := _BATCH.search(f.path))}

    def initialOffset(self) -> dict:
        return {"batch_id": -1}

    def latestOffset(self) -> dict:
        last = max(self.batches(), default=-1)
        if self.host is not None and (lines := self.received()):
            self.record(lines, last)
            last = max(self.batches())
        return {"batch_id": last}

    def partitions(self, start: dict, end: dict) -> list[LogFile]:
        filesystem, _ = self.files()
        wanted = sorted((n, path) for n, path in self.batches().items() if start["batch_id"] < n <= end["batch_id"])
        return [
            LogFile(n, f.path) for n, folder in wanted for f in filesystem.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet")
        ]

    def read(self, partition: LogFile) -> Iterator[pa.RecordBatch]:
        filesystem, _ = self.files()
        with filesystem.open_input_file(partition.path) as f:
            for batch in pq.ParquetFile(f).iter_batches(columns=["value"]):
                ids = pa.array([partition.batch_id] * len(batch), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, batch.column(0).cast(pa.string())], ["batch_id", "value"])

    def stop(self) -> None:
        if self.connection is not None:
            self.connection.close()
            self.connection = None


class SocketLines(DataSource):
    """Options: ``log``, a folder all executors reach, and ``host`` and ``port`` to receive from."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "batch_id long, value string"

    def streamReader(self, schema) -> SocketLineReader:
        return SocketLineReader(self.options["log"], self.options.get("host"), int(self.options.get("port", 0)))


def read_socket_stream(spark: SparkSession, log: str, host: str | None = None, port: int = 0) -> DataFrame:
    """Stream (batch_id, value) from ``host``, recorded in ``log``; without a host, what ``log`` holds.

    Give each feed a log of its own. A trigger of one second makes batches of a second. A
    feed that has ended or broken off is connected to again at the next trigger.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks need no copy of this package
    spark.dataSource.register(SocketLines)
    reader = spark.readStream.format(FORMAT).option("log", log)
    return (reader if host is None else reader.option("host", host).option("port", str(port))).load()


def record_batches(lines: DataFrame, log: str) -> None:
    """Write lines (batch_id, value) as a log that ``read_socket_stream`` reads (a new folder).

    Lines are dealt out by second into few files; a second with very many lines fills several.
    """
    lines.select("batch_id", "value").hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(log)
