"""The result type returned by jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

_MAX_DISPLAY_CHARS = 500


@dataclass(frozen=True)
class Report:
    """A job's output ``rows``, summary metrics (``figures``) and number of rows to display."""

    rows: DataFrame
    figures: Mapping[str, float | None] = field(default_factory=dict)
    rows_to_show: int = 0

    def show(self) -> None:
        """Print the first ``rows_to_show`` rows and the summary metrics."""
        if self.rows_to_show:
            self.rows.show(self.rows_to_show, truncate=_MAX_DISPLAY_CHARS)
        for name, value in self.figures.items():
            print(f"{name}: {value}")
