"""Track the claim months whose summaries are stale."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from claimstrata.operators.partitions import Partition, normalize_partitions
from claimstrata.sources.filesystem import Document


class MonthManifest:
    """A persisted set of months pending refresh, populated by one job and consumed by another.

    Months are ISO dates. None represents claims without a parseable date, which need refreshing like any other
    partition; it is stored as a separate flag. Size is bounded by the number of months, regardless of claim volume.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._document = Document(spark, path)

    def months(self) -> list[str]:
        """Return the sorted pending months, excluding None. A missing or cleared manifest is empty."""
        return self._document.read().get("months", [])

    def read(self) -> list[Partition]:
        """Return the partitions to refresh: the pending months, followed by None if undated claims have changed."""
        manifest = self._document.read()
        return manifest.get("months", []) + ([None] if manifest.get("undated") else [])

    def add(self, months: Iterable[object]) -> None:
        """Add months, given as dates or ISO strings, to the pending set."""
        self._store(normalize_partitions([*self.read(), *months]))

    def clear(self, months: Iterable[object] | None = None) -> None:
        """Remove the given months, or all by default. Pass them explicitly to keep months another job has added."""
        pending = self.read()
        completed = set(pending if months is None else normalize_partitions(months))
        self._store([month for month in pending if month not in completed])

    def _store(self, months: list[Partition]) -> None:
        self._document.update(
            months=[month for month in months if month is not None],
            undated=None in months,
        )
