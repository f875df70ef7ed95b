"""A directory of small, sequentially numbered JSON records, where the latest record holds the current state."""

import json

from pyspark.sql import SparkSession

from hemline.sources.files import Folder


class Journal:
    """An append-only log in which each record is written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    def last(self) -> dict:
        """Return the latest record, including its ``entry_no``, or an empty dict if there is none."""
        file_name = self._folder.last_name("[0-9]*.json")
        return json.loads(self._folder.read_text(file_name)) if file_name else {}

    def add(self, record: dict, after: dict) -> None:
        """Append ``record`` as the entry following ``after``. Raises FileExistsError on a concurrent write conflict."""
        entry_no = after.get("entry_no", 0) + 1
        self._folder.create_text(
            f"{entry_no:012d}.json", json.dumps({**record, "entry_no": entry_no})
        )
