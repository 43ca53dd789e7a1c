"""Track the warehouse dates that have changed since the last mart refresh."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from barlake.sources.files import list_directory, read_text, touch, write_text


@dataclass(frozen=True)
class ChangeJournal:
    """A journal of changed dates. Each load writes an entry to the highest-numbered directory.

    Refreshing the marts rolls over to the next directory. Until then, entries stay pending, even across restarts.
    """

    spark: SparkSession
    path: str

    def record(self, dates: Collection[date]) -> None:
        if dates:
            write_text(
                self.spark,
                f"{self._folder()}/{uuid.uuid4().hex}",
                "\n".join(map(str, sorted(dates))),
            )

    def pending(self) -> set[date]:
        directory = self._folder()
        entries = (
            read_text(self.spark, f"{directory}/{name}")
            for name in list_directory(self.spark, directory)
        )
        return {date.fromisoformat(line) for entry in entries for line in entry.split()}

    def settle(self) -> None:
        touch(self.spark, f"{self._folder(ahead=1)}/opened")

    def _folder(self, ahead: int = 0) -> str:
        return f"{self.path}/{max(map(int, list_directory(self.spark, self.path)), default=0) + ahead}"
