"""A topic folder as a stream whose position is an offset in each topic partition.

Spark's file stream remembers which files it has read. This source remembers
offsets, as a message broker does: it starts at any offset, stops and resumes
inside a file, and its position can be committed for a consumer group.

Files are planned by the row groups' statistics, which tell the offsets of a
group that holds one topic partition; of others the position columns are read
once. So files should be sorted by partition and offset. Messages that are
added below a position already passed are not read.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Tasks get this module's classes with their code, so workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "topic_positions"
SCHEMA = "topic string, partition int, offset long, log_ts timestamp, value binary"


@dataclass
class RowGroup(InputPartition):
    """A row group, and for each topic partition the offsets wanted of it: from, up to."""

    path: str
    number: int
    wanted: dict[int, tuple[int, int]]


class TopicReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path, self.starts = options["path"], json.loads(options.get("starts", "{}"))
        self.files: dict[str, list[dict[int, tuple[int, int]]]] = {}

    def _look(self) -> None:
        """Notes the offsets of each row group of new files."""
        system, place = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(place)
        if found.type == fs.FileType.Directory:
            found = system.get_file_info(fs.FileSelector(place, recursive=True))
        for info in found if isinstance(found, list) else [found]:
            parts = info.path.removeprefix(place).split("/")
            hidden = any(part.startswith(("_", ".")) for part in parts)
            if info.type == fs.FileType.File and not hidden and info.path.endswith(".parquet") and info.path not in self.files:
                self.files[info.path] = _row_groups(pq.ParquetFile(system.open_input_file(info.path)))

    def _bounds(self) -> dict[str, list[int]]:
        self._look()
        bounds: dict[str, list[int]] = {}
        for groups in self.files.values():
            for group in groups:
                for partition, (low, high) in group.items():
                    old = bounds.get(str(partition), [low, high])
                    bounds[str(partition)] = [min(low, old[0]), max(high, old[1])]
        return bounds

    def initialOffset(self) -> dict:
        return {p: self.starts.get(p, low) for p, (low, _) in self._bounds().items()}

    def latestOffset(self) -> dict:
        return {p: max(high, self.starts.get(p, high)) for p, (_, high) in self._bounds().items()}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        self._look()
        planned = []
        for path, groups in self.files.items():
            for number, group in enumerate(groups):
                wanted = {}
                for partition, (low, high) in group.items():
                    # A topic partition that is new since the start is read from its first offset.
                    begin, stop = start.get(str(partition), low), end.get(str(partition), low)
                    if max(begin, low) < min(stop, high):
                        wanted[partition] = (begin, stop)
                if wanted:
                    planned.append(RowGroup(path, number, wanted))
        return planned

    def read(self, partition: RowGroup):
        system, _ = fs.FileSystem.from_uri(self.path)
        file = pq.ParquetFile(system.open_input_file(partition.path))
        for batch in file.iter_batches(batch_size=8192, row_groups=[partition.number], columns=["topic", "partition", "offset", "log_ts", "value"]):
            topic_partition, offset = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("partition", "offset"))
            keep = np.zeros(batch.num_rows, bool)
            for wanted, (low, high) in partition.wanted.items():
                keep |= (topic_partition == wanted) & (offset >= low) & (offset < high)
            batch = batch.filter(pa.array(keep))
            kinds = {"topic": pa.string(), "partition": pa.int32(), "offset": pa.int64(), "log_ts": pa.timestamp("us", "UTC"), "value": pa.binary()}
            yield pa.record_batch([batch.column(c).cast(kind) for c, kind in kinds.items()], names=list(kinds))


def _row_groups(file: pq.ParquetFile) -> list[dict[int, tuple[int, int]]]:
    """For each row group, the offsets of each topic partition in it: the first, and the one after the last."""
    names = [file.metadata.schema.column(i).name for i in range(file.metadata.num_columns)]
    found = []
    for number in range(file.num_row_groups):
        group = file.metadata.row_group(number)
        partition, offset = (group.column(names.index(c)).statistics for c in ("partition", "offset"))
        if partition and offset and partition.has_min_max and offset.has_min_max and partition.min == partition.max:
            found.append({partition.min: (offset.min, offset.max + 1)})
            continue
        rows = file.read_row_group(number, columns=["partition", "offset"])
        bounds = rows.group_by("partition").aggregate([("offset", "min"), ("offset", "max")])
        found.append({r["partition"]: (r["offset_min"], r["offset_max"] + 1) for r in bounds.to_pylist()})
    return found


class TopicPositions(DataSource):
    """``path`` is the folder or file, ``starts`` a JSON object from partition to first offset; others start at their smallest."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options)


def subscribe_from(spark: SparkSession, path: str, starts: dict[int, int]):
    """The topic at ``path`` as a stream from the given offsets; a restarted query goes on from its checkpoint."""
    spark.dataSource.register(TopicPositions)
    starts_text = json.dumps({str(partition): offset for partition, offset in starts.items()})
    return spark.readStream.format(FORMAT).option("starts", starts_text).load(path)
