"""Queries on economic indicators delivered as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets import economy
from ridgeway.jobs.file_models import csv_regression
from ridgeway.jobs.intake import scan_deliveries
from ridgeway.jobs.regression import simple_regression
from ridgeway.operators.linear import CORRELATION
from ridgeway.operators.qr import fit_ill_conditioned
from ridgeway.runtime.parallel import repartition_scan
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.deliveries import infer_column_types
from ridgeway.sources.inputs import Input
from ridgeway.sources.tables import ECONOMY_FILES
from ridgeway.streaming.economy import AreaModels, merge_deliveries


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-formed records from all CSV files, with indicators parsed as numbers."""
    source = Input(ECONOMY_FILES.path(folder))
    return scan_deliveries(spark, source, scratch_path(spark, "deliveries")).read(
        "records"
    )


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV column's type and count its missing values, to detect files that would break a model."""
    return infer_column_types(repartition_scan(ECONOMY_FILES.read(spark, folder)))


def economy_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all CSV files into a stored table and return the latest indicators per area and year."""
    job = merge_deliveries(
        spark, Input(ECONOMY_FILES.path(folder)), scratch_path(spark, "figures")
    )
    return job.read(job.FIGURES).drop("issued_at", "file_no", "line_no")


def simple_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regress GNP on employment across all CSV files and evaluate the fitted line at 100 points."""
    source = Input(ECONOMY_FILES.path(folder))
    return simple_regression(spark, source, scratch_path(spark, "line")).read(
        "fitted_line"
    )


def ols_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Regress GNP on employment per area, using the latest record for each year."""
    latest_records = economy.get_current_figures(ECONOMY_FILES.read(spark, folder))
    model_exprs = {
        "intercept": "intercept",
        "slope": "slopes[0]",
        "corr": CORRELATION,
        "r2": "r2",
    }
    return economy.fit_gnp_on_employment(latest_records, "area_id").table.selectExpr(
        "area_id",
        "n",
        *(
            f"IF(is_unique, {expr}, NULL) AS {name}"
            for name, expr in model_exprs.items()
        ),
    )


def ols_collinear(spark: SparkSession, folder: str) -> DataFrame:
    """Regress employment on the other six indicators, which are highly collinear and poorly scaled."""
    records = economy.parse_deliveries(ECONOMY_FILES.read(spark, folder)).where(
        "reason IS NULL"
    )
    return fit_ill_conditioned(
        records, [name for name in economy.HEADERS if name != "employed"], "employed"
    )


def stream_area_models(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all CSV files and return each area's final regression model."""
    job = AreaModels(spark, scratch_path(spark, "area-models"))
    job.catch_up(ECONOMY_FILES.path(folder))
    return job.read(job.MODELS)


def csv_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regress unemployment on the GNP deflator and armed forces size, fitting one model per CSV file."""
    source = Input(ECONOMY_FILES.path(folder))
    output = scratch_path(spark, "file-models")
    coefficients = csv_regression(
        spark, source, output, "Unemployed", ["GNP.deflator", "Armed.Forces"]
    ).read("coefficients")
    return coefficients.select(
        "file_id", "term", "status", "n", "estimate", "std_error", "p_value", "r2"
    )
