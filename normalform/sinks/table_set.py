"""Tables that share a root folder and are committed together atomically."""

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from normalform.execution import run_concurrently
from normalform.operators.dedup import keep_last
from normalform.sinks.commits import CommitLog, parse_commit_number, new_folder_name
from normalform.storage import Location

# Compact a table's newest folders once its folder count exceeds this threshold.
MAX_FOLDERS = 16

# CSV follows PostgreSQL's COPY format: null is an empty field and an empty string is "". Spark
# would read both as null, so set the reader's nullValue to a sentinel that never occurs in data.
_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": {**_CSV, "maxRecordsPerFile": 2_000_000}}
_READ_OPTIONS = {"csv": {**_CSV, "multiLine": True, "nullValue": uuid.uuid4().hex}}


@dataclass(frozen=True)
class _Table:
    """Table storage metadata. If `key` is set, reads keep only the highest `version` per key."""

    schema: dict
    file_format: str = "parquet"
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    version: str | None = None

    def read(self, root: Location, matching: DataFrame | None = None) -> DataFrame:
        rows = root.spark.read.load(
            [f"{root.path}/{folder}" for folder in self.folders],
            self.file_format,
            StructType.fromJson(self.schema),
            **_READ_OPTIONS.get(self.file_format, {}),
        )
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi").select(
                *rows.columns
            )
        needs_dedup = self.key and len(self.folders) > 1
        return keep_last(rows, self.key, self.version) if needs_dedup else rows


class TableSet:
    """The tables under `root` as of the latest commit, stored in `<root>/<table>/<attempt>/`."""

    def __init__(self, spark: SparkSession, root: str):
        self._log = CommitLog(spark, root)
        self.root = self._log.root

    def names(self) -> list[str]:
        return list(self.begin().tables)

    def read(self, name: str) -> DataFrame:
        return self.begin().read(name)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables from a single consistent snapshot."""
        snapshot = self.begin()
        return {name: snapshot.read(name) for name in snapshot.tables}

    def folders(self) -> dict[str, list[str]]:
        """Return each table's current folders. Any others are from earlier or interrupted runs."""
        tables = self.begin().tables
        return {
            name: [(self.root / f).path for f in tables[name].folders]
            for name in tables
        }

    def listing(self) -> dict[str, tuple[Sequence[str], Sequence[str]]]:
        """Return each table's current and superseded folders, relative to the root.

        Superseded folders are safe to delete. Folders that may still be committed are excluded.
        """
        last_commit, record = self._log.latest()
        listing = {}
        for name, table in record.get("tables", {}).items():
            folders = (self.root / name).names()
            candidates = [
                f"{name}/{f}"
                for f in folders
                if 0 < parse_commit_number(f) <= last_commit
            ]
            listing[name] = table["folders"], [
                f for f in candidates if f not in table["folders"]
            ]
        return listing

    def begin(self, load_id: str | None = None, batch: int | None = None) -> "Load":
        """Start a load. Passing a `load_id` or a streaming `batch` ID makes it idempotent."""
        return Load(self._log, load_id, batch)

    def replace(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Replace the entire table set with `tables`."""
        load = self.begin()
        load.tables.clear()
        run_concurrently(
            lambda name: load.replace(name, tables[name], file_format), tables
        )
        load.commit()

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Initialize the set with copies of `tables` if it has no tables yet."""
        if not self.names():
            self.replace(tables)


class Load:
    """A transaction on a table set, with one change per table, visible only after `commit`.

    A load with an ID writes a checkpoint for each staged table. A retry after an interruption
    reuses those tables instead of rewriting them, and a retry after the commit is a no-op.

    A streaming micro-batch may be committed in multiple steps. Every step except the last is a
    load without a `batch` that records its progress in `reached`.
    """

    def __init__(self, log: CommitLog, load_id: str | None, batch: int | None):
        self._log = log
        self._after, record = log.latest()
        self.tables = {
            name: _Table(**table) for name, table in record.get("tables", {}).items()
        }

        committed_ids = record.get("loads", [])
        last_batch = record.get("batch", -1)
        self.is_committed = load_id in committed_ids or (
            batch is not None and batch <= last_batch
        )
        self.batch = last_batch if batch is None else batch
        self.reached = record.get("reached") if batch is None else None
        self._loads, self._notes = committed_ids, None
        if load_id is not None:
            digest = hashlib.sha256(load_id.encode()).hexdigest()[:16]
            self._loads = [*committed_ids, load_id]
            self._notes = log.root / f"_staged/{self._after + 1:012d}-{digest}"

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, including any change staged by this load.

        `matching` holds key values to filter on. The filter is applied before deduplication.
        """
        if name not in self.tables:
            raise KeyError(f"{self._log.root.path} has no table {name}")
        return self.tables[name].read(self._log.root, matching)

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        return self.read(name) if name in self.tables else like.limit(0)

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        self._stage(name, rows, _Table(rows.schema.jsonValue(), file_format))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append `rows` as a new folder. The append itself does not rewrite existing rows."""
        self._stage(
            name, rows, self.tables.get(name) or _Table(rows.schema.jsonValue())
        )

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], version: str
    ) -> None:
        """Upsert `rows`, which must be unique by `key`, superseding rows with a lower `version`.

        Uses merge-on-read, so the write cost depends only on `rows`: superseded rows are skipped
        at read time and dropped during compaction.
        """
        new_table = _Table(rows.schema.jsonValue(), key=key, version=version)
        self._stage(name, rows, self.tables.get(name) or new_table)

    def commit(self) -> None:
        if not self.is_committed:
            tables = {
                name: asdict(table) for name, table in sorted(self.tables.items())
            }
            record = {"tables": tables, "loads": self._loads, "batch": self.batch}
            self._log.publish({**record, "reached": self.reached}, self._after)
            self.is_committed = True

    def _stage(self, name: str, rows: DataFrame, table: _Table) -> None:
        if self.is_committed:
            return
        checkpoint = self._notes and self._notes / f"{name}.json"
        if checkpoint and checkpoint.exists():
            self.tables[name] = _Table(**json.loads(checkpoint.read_text()))
            return
        table = replace(table, folders=[*table.folders, self._write(name, rows, table)])
        if len(table.folders) > MAX_FOLDERS:
            table = self._merge_newest(name, table)
        if checkpoint:
            checkpoint.create(json.dumps(asdict(table)))
        self.tables[name] = table

    def _write(self, name: str, rows: DataFrame, table: _Table) -> str:
        expected_schema = StructType.fromJson(table.schema).simpleString()
        if rows.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{name} holds {expected_schema}, not {rows.schema.simpleString()}"
            )
        if table.file_format == "csv" and [field.nullable for field in rows.schema] == [
            True
        ]:
            raise ValueError(
                f"CSV would lose the nulls of {name}'s only column as empty lines"
            )
        folder = f"{name}/{new_folder_name(self._after)}"
        options = _WRITE_OPTIONS.get(table.file_format, {})
        rows.write.save(f"{self._log.root.path}/{folder}", table.file_format, **options)
        return folder

    def _merge_newest(self, name: str, table: _Table) -> _Table:
        """Compact the newest folders, skipping old ones larger than all later folders combined.

        This limits write amplification: a large folder is rewritten only once an equal amount of
        data has been added after it.
        """
        sizes = [(self._log.root / folder).size() for folder in table.folders]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted = replace(table, folders=table.folders[start:]).read(self._log.root)
        return replace(
            table, folders=[*table.folders[:start], self._write(name, compacted, table)]
        )
