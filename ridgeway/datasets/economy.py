"""Economy dataset: yearly figures per area, delivered as CSV files and revised by later deliveries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ridgeway.functions.sql import named_exprs, literal
from ridgeway.operators.linear import LinearModels, fit_linear
from ridgeway.runtime.parallel import repartition_scan
from ridgeway.sources.deliveries import split_records

# Maps each column name to its default CSV header.
HEADERS = {
    "gnp_deflator": "GNP.deflator",
    "gnp": "GNP",
    "unemployed": "Unemployed",
    "armed_forces": "Armed.Forces",
    "population": "Population",
    "year": "Year",
    "employed": "Employed",
}
FIGURES = tuple(name for name in HEADERS if name != "year")

_IS_YEAR = "coalesce(row_key RLIKE " + literal(r"\A[0-9]{4}\z") + ", false)"


def parse_deliveries(
    files: DataFrame, header_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the delivered files into typed records, setting `reason` on rejected records.

    Entries in `header_overrides` take precedence over the default `HEADERS`.
    """
    return split_records(
        repartition_scan(files), {**HEADERS, **(header_overrides or {})}
    )


def validate_year_keys(records: DataFrame) -> DataFrame:
    """Mark records whose row key is not a four-digit year as rejected, preserving any existing `reason`."""
    return records.selectExpr(
        "* EXCEPT (reason)",
        f"coalesce(reason, IF({_IS_YEAR}, NULL, 'bad_key')) AS reason",
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    return records.where("reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reason"
    )


def to_revisions(records: DataFrame) -> DataFrame:
    """Convert each record that passed `validate_year_keys` into a revision keyed by area and year."""
    file_no_expr = "file_no" if "file_no" in records.columns else "file_id AS file_no"
    return records.where("reason IS NULL").selectExpr(
        *("area_id", "try_cast(row_key AS int) AS year"),
        *("issued_at", file_no_expr, "file_id", "line_no", *FIGURES, "1L AS versions"),
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest record (by issue time, file and line) and the revision count for each area and year.

    The output has the same schema as the input, so batches can be merged in any order.
    """
    sort_key = "issued_at, file_no, file_id, line_no"
    latest = revisions.groupBy("area_id", "year").agg(
        *named_exprs(
            record=f"max(struct({sort_key}, {', '.join(FIGURES)}))",
            versions="sum(versions)",
        )
    )
    return latest.select("area_id", "year", "record.*", "versions")


def get_current_figures(files: DataFrame) -> DataFrame:
    return get_latest_revisions(
        to_revisions(validate_year_keys(parse_deliveries(files)))
    )


def fit_gnp_on_employment(
    figures: DataFrame, *group_cols: str, **kwargs: str
) -> LinearModels:
    return fit_linear(figures, ["employed"], "gnp", group_cols, **kwargs)
