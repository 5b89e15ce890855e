"""Topic messages kept in files, read as a live topic with one position per topic partition.

A log folder holds one folder per topic partition.  Its Parquet files are sorted by offset and named
after their first and last offset, so the end of every partition and the files of a range of offsets
are known from the names alone.  :class:`TopicLog` is a Spark streaming source over such a folder: the
positions that a query has reached are saved with its progress, and a restart goes on from there.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
#: Offsets in one file and in one task.
FILE_OFFSETS = 1 << 20
TASK_OFFSETS = 1 << 18
_NAME = re.compile(r"([0-9]+)-([0-9]+)-[^/]*\.parquet$")


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("file:/", "/", 1) if folder.startswith("file:/") else folder)


def append_to_log(messages: DataFrame, folder: str) -> None:
    """Add messages (key and value as bytes or text) to the log in ``folder``.

    Each task sorts the messages of some ranges of offsets and writes a file per range.  A file becomes
    visible under its final name when it is whole; what a failed task leaves behind is never read.
    """
    rows = messages.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "topic", F.col("partition").cast("int").alias("partition"), F.col("offset").cast("bigint").alias("offset"), "timestamp",
    ).withColumn("range", F.floor(F.col("offset") / FILE_OFFSETS))
    run = uuid.uuid4().hex[:8]

    def write(table: pa.Table) -> pa.Table:
        store, root = _store(folder)
        first = table.slice(0, 1).to_pylist()[0]
        table = table.drop(["range"]).sort_by("offset")
        low, high = table["offset"][0].as_py(), table["offset"][-1].as_py()
        place = f"{root}/{quote(first['topic'], safe='')}/{first['partition']}"
        store.create_dir(place)
        # Tasks that are repeated write the same rows under the same name.
        part = f"{place}/.{low}-{high}-{uuid.uuid4().hex}"
        pq.write_table(table, part, filesystem=store, row_group_size=1 << 16)
        store.move(part, f"{place}/{low}-{high}-{run}.parquet")
        return pa.table({"rows": [len(table)]})

    rows.groupBy("topic", "partition", "range").applyInArrow(write, "rows bigint").agg(F.sum("rows")).collect()


@dataclass
class OffsetRange(InputPartition):
    topic: str
    partition: int
    start: int
    end: int
    files: tuple[str, ...]


class TopicLogReader(DataSourceStreamReader):
    """Positions are JSON-like dicts: topic -> partition (as text) -> next offset to read."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.names = options.get("subscribe")
        self.pattern = options.get("subscribePattern")
        self.start = json.loads(options.get("startingOffsets") or "{}")

    def _files(self) -> dict[tuple[str, str], list[tuple[int, int, str]]]:
        """(first offset, last offset, path) of the files of each subscribed topic partition."""
        store, root = _store(self.folder)
        found = defaultdict(list)
        for info in store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            name = _NAME.match(info.base_name)
            if not name:
                continue
            topic, partition = info.path.split("/")[-3:-1]
            topic = unquote(topic)
            wanted = topic in self.names.split(",") if self.names else re.fullmatch(self.pattern or ".*", topic)
            if wanted:
                found[topic, partition].append((int(name[1]), int(name[2]), info.path))
        return found

    def initialOffset(self) -> dict:
        return self.start

    def latestOffset(self) -> dict:
        latest: dict[str, dict[str, int]] = {}
        for (topic, partition), files in sorted(self._files().items()):
            latest.setdefault(topic, {})[partition] = max(last for _, last, _ in files) + 1
        return latest

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        files = self._files()
        ranges = []
        for topic, ends in end.items():
            for partition, stop in ends.items():
                held = files[topic, partition]
                given = (offsets.get(topic, {}).get(partition) for offsets in (start, self.start))
                low = next((x for x in given if x is not None), min(first for first, *_ in held))
                for at in range(low - low % TASK_OFFSETS, stop, TASK_OFFSETS):
                    a, b = max(low, at), min(stop, at + TASK_OFFSETS)
                    own = tuple(path for first, last, path in held if first < b and last >= a)
                    if own:
                        ranges.append(OffsetRange(topic, int(partition), a, b, own))
        return ranges

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        """The messages of a range; copies of one offset are alike, and the first is taken."""
        store, _ = _store(self.folder)
        within = (pc.field("offset") >= partition.start) & (pc.field("offset") < partition.end)
        table = pq.read_table(list(partition.files), filesystem=store, filters=within).sort_by("offset")
        offsets = table["offset"].to_numpy()
        table = table.filter(pa.array([True] * len(table[:1]) + (offsets[1:] != offsets[:-1]).tolist()))
        yield from table.to_batches(max_chunksize=10_000)


class TopicLog(DataSource):
    """``spark.readStream.format("topic_log").load(folder)`` with the options ``subscribe`` (topic names)
    or ``subscribePattern``, and ``startingOffsets`` (JSON: topic, partition, first offset).  Saved
    progress wins over ``startingOffsets``.  As in a topic, offsets below a partition's end are settled:
    messages that are added there later are taken for copies."""

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> TopicLogReader:
        return TopicLogReader(self.options)


def topic_log_stream(
    spark: SparkSession, folder: str, subscribe: str | None = None, subscribe_pattern: str | None = None,
    start: dict[tuple[str, int], int] | None = None,
) -> DataFrame:
    """The messages of a log folder as a stream, with key and value as bytes.

    ``start`` names the first offset to read of some (topic, partition) pairs; others are read from
    their earliest.  It only counts for a query without saved progress.
    """
    spark.dataSource.register(TopicLog)
    reader = spark.readStream.format("topic_log")
    first: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in (start or {}).items():
        first.setdefault(topic, {})[str(partition)] = offset
    options = {"subscribe": subscribe, "subscribePattern": subscribe_pattern, "startingOffsets": json.dumps(first)}
    for name, value in options.items():
        if value is not None:
            reader = reader.option(name, value)
    return reader.load(folder)
