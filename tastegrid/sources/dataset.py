"""Dataset configuration: input table locations and review processing rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tastegrid.errors import InputError
from tastegrid.settings import CATEGORIES, POSITIVE_THRESHOLD, TRAIN_SHARE


@dataclass(frozen=True)
class ReviewRules:
    """Processing rules that must be consistent across all jobs reading the same reviews.

    A review is positive if its centred rating is above ``positive_threshold``. The earliest ``train_share`` fraction of
    reviews forms the train split. ``date_format`` is a Spark datetime pattern for date strings not formatted as
    ``yyyy-MM-dd HH:mm:ss``. A business is a restaurant if it has any of ``categories``.
    """

    positive_threshold: float = POSITIVE_THRESHOLD
    train_share: float = TRAIN_SHARE
    date_format: str | None = None
    categories: tuple[str, ...] = CATEGORIES

    def __post_init__(self) -> None:
        if not 0 < self.train_share <= 1:
            raise InputError("train_share must be above 0 and at most 1")


@dataclass(frozen=True)
class Dataset:
    """Input tables, each resolved to its path or DataFrame in ``tables`` or by default to ``<folder>/<name>.parquet``.

    ``columns`` maps canonical column names to source columns or JSON fields, e.g. ``{"reviews": {"rating": "stars"}}``.
    ``multiline_csv`` indicates whether quoted CSV fields contain newlines, which makes files unsplittable (one task per
    file). If unset, it is detected with one pass over the lines.
    """

    folder: str | None = None
    tables: Mapping[str, str | DataFrame] = field(default_factory=dict)
    rules: ReviewRules = ReviewRules()
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    multiline_csv: bool | None = None

    @classmethod
    def of(cls, data: "Tables") -> "Dataset":
        """Convert a folder path or table mapping to a Dataset with default rules. Return a Dataset unchanged."""
        if isinstance(data, cls):
            return data
        return cls(tables=data) if isinstance(data, Mapping) else cls(str(data))

    def renamed(self, name: str) -> Mapping[str, str]:
        return self.columns.get(name, {})

    def path(self, name: str) -> str | None:
        """Return the table's path, or None if it is a DataFrame or has no configured location."""
        source = self.tables.get(
            name, table_path(self.folder, name) if self.folder else None
        )
        return None if source is None or isinstance(source, DataFrame) else str(source)


Tables = str | Mapping[str, str | DataFrame] | Dataset


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
