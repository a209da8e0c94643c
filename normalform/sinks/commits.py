"""Commit log that tracks the current version of an output.

Spark cannot commit multiple tables atomically, so each run writes only to new folders and then
publishes a small, numbered commit record that references them. Readers follow the latest record,
so they never see an interrupted run, and a completed run replaces the previous one atomically.
Nothing is overwritten or deleted.
"""

import json
import re
import uuid
from bisect import bisect_left
from itertools import count

from pyspark.sql import SparkSession

from normalform.storage import Location


class CommitLog:
    """Commit log for the output folder `root`. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Location(spark, root)

    def latest(self) -> tuple[int, dict]:
        """Return the latest commit number and record, or (0, {}) if there are no commits."""
        # Commit numbers are consecutive, so use exponential search to avoid listing the many
        # records that a stream produces.
        bound = next(
            2**power for power in count() if not self._record(2**power).exists()
        )
        last = bisect_left(
            range(1, bound), True, key=lambda n: not self._record(n).exists()
        )
        return last, json.loads(self._record(last).read_text()) if last else {}

    def publish(self, record: dict, after: int) -> None:
        """Commit `record` on top of commit `after`. Raises if `after` is no longer the latest."""
        self._record(after + 1).create(json.dumps(record, indent=1))

    def _record(self, commit_number: int) -> Location:
        return self.root / f"_commits/{commit_number:012d}.json"


def new_folder_name(after: int) -> str:
    """Generate a unique folder name for an attempt at commit `after + 1`."""
    return f"v{after + 1:06d}-{uuid.uuid4().hex[:12]}"


def parse_commit_number(folder_name: str) -> int:
    """Return a folder's commit number, or 0 if it does not match the `new_folder_name` format."""
    match = re.fullmatch(r"v(\d+)-[0-9a-f]{12}", folder_name)
    return int(match[1]) if match else 0
