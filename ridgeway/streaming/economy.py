"""Incrementally update economic figures and their regression models as CSV deliveries arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets import economy
from ridgeway.runtime.scratch import write_snapshot
from ridgeway.sources.deliveries import read_deliveries
from ridgeway.sources.inputs import Input
from ridgeway.sources.tables import ECONOMY_FILES
from ridgeway.streaming.incremental import IncrementalJob, OutputTable


class EconomyFigures(IncrementalJob):
    """Upsert deliveries into a table of the latest figures per area and year."""

    source, arrival = ECONOMY_FILES, "file_id"

    FIGURES = OutputTable(
        "figures",
        "area_id bigint, year int, issued_at timestamp_ntz, file_no bigint, file_id bigint, line_no int, "
        + "".join(f"{name} double, " for name in economy.FIGURES)
        + "versions bigint",
        key=("area_id", "year"),
    )
    QUARANTINE = OutputTable(
        "quarantine", "file_id bigint, line_no int, line string, reason string"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        *,
        headers: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, output)
        self._headers = headers

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        records_df = economy.validate_year_keys(
            economy.parse_deliveries(rows, self._headers)
        )
        incoming_df = write_snapshot(
            economy.get_latest_revisions(economy.to_revisions(records_df))
        ).rows
        existing_df = self.read(self.FIGURES, incoming_df.select(*self.FIGURES.key))
        return {
            self.FIGURES: economy.get_latest_revisions(
                existing_df.unionByName(incoming_df)
            ),
            self.QUARANTINE: economy.get_rejected_records(records_df),
        }


class AreaModels(EconomyFigures):
    """Merge deliveries and refit the regression of GNP on employment for each affected area."""

    MODELS = OutputTable(
        "models",
        "area_id bigint, last_issued_at timestamp_ntz, n bigint, intercept double, slope double",
        key=("area_id",),
    )

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        changes = super().update(rows)
        updated_df = changes[self.FIGURES]
        existing_df = self.read(self.FIGURES, rows.select("area_id").distinct())
        figures_df = existing_df.join(
            updated_df, list(self.FIGURES.key), "left_anti"
        ).unionByName(updated_df)
        models = economy.fit_gnp_on_employment(
            figures_df, "area_id", last_issued_at="max(issued_at)"
        )
        coefficients_df = models.table.selectExpr(
            *("area_id", "last_issued_at", "n"),
            "IF(is_unique, intercept, NULL) AS intercept",
            "IF(is_unique, slopes[0], NULL) AS slope",
        )
        return {**changes, self.MODELS: coefficients_df}


def merge_deliveries(spark: SparkSession, source: Input, output: str) -> EconomyFigures:
    """Merge unprocessed CSV deliveries into the stored figures per area and year.

    Maintains `figures` and `quarantine`.
    """
    job = EconomyFigures(spark, output, headers=source.headers)
    job.merge(read_deliveries(spark, source))
    return job
