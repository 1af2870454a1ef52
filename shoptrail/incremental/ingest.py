"""Incremental ingestion of CSV files with source-specific column orders into one validated event table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.incremental.deliveries import MaintainedResult
from shoptrail.schema import BEHAVIOR_COLUMNS, BEHAVIOR_SCHEMA
from shoptrail.sources import behavior_csv
from shoptrail.sources.stored import DatedTable
from shoptrail.sources.text_files import with_header
from shoptrail.workspace import materialize, release_materialized

# Wildcard source that matches all files. Use it as the last key of `column_orders`.
ANY_SOURCE = ""

_LINE_STATUS_SCHEMA = "file_name string, status string, event_date date"


class IngestedEvents(MaintainedResult):
    """Ingest `text_files.stream_lines` batches as date-partitioned events, quarantining invalid non-blank lines.

    Column order comes from the header in a file's first line, falling back to `column_orders` (keyed by
    source folder name) and then to the default order. `attach_header` looks up the header for each
    line, like `text_files.with_header`.
    """

    recognises_repeats = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        column_orders: Mapping[str, Sequence[str]] | None = None,
        attach_header: Callable[..., DataFrame] = with_header,
    ):
        super().__init__(spark, folder)
        self._describe = attach_header
        self._layouts = {
            source: behavior_csv.build_column_layout(columns)
            for source, columns in (column_orders or {}).items()
        }
        self._accepted = DatedTable(
            spark,
            f"{folder}/accepted",
            f"{_LINE_STATUS_SCHEMA}, {BEHAVIOR_SCHEMA}",
            "event_date",
        )
        self._quarantine = DatedTable(
            spark,
            f"{folder}/quarantine",
            f"{_LINE_STATUS_SCHEMA}, line string",
            "event_date",
        )

    def result(self) -> DataFrame:
        """Return each stored line's file name and status, plus its event fields if the status is 'ok'."""
        lines = self._accepted.read().unionByName(
            self._quarantine.read(), allowMissingColumns=True
        )
        return lines.select("file_name", "status", *BEHAVIOR_COLUMNS, "event_date")

    def _take_in(self, lines: DataFrame, delivery: int) -> None:
        path = F.concat(F.lit(f"/{ANY_SOURCE}/"), "file_name")
        source_layouts = (
            F.when(path.contains(f"/{source}/"), layout)
            for source, layout in self._layouts.items()
        )
        layout = F.coalesce(
            "header", *source_layouts, behavior_csv.build_column_layout()
        )
        validated_df = materialize(
            behavior_csv.validate_lines(
                self._describe(lines, behavior_csv.header_layout), layout
            )
        )
        self._accepted.write(validated_df.filter(F.col("status") == "ok"), delivery)
        self._quarantine.write(
            validated_df.filter(~F.col("status").isin("ok", "blank")), delivery
        )
        release_materialized(validated_df)
