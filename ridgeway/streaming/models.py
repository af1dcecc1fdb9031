"""Train, apply and monitor models incrementally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets import advertising, passengers, scores
from ridgeway.functions.sql import named_exprs
from ridgeway.operators.linear import fit_from_moments
from ridgeway.operators.metrics import ACCURACY, compute_confusion_matrix
from ridgeway.operators.moments import (
    MOMENT_COLUMNS,
    merged_moment_exprs,
    compute_moments,
)
from ridgeway.operators.preparation import drop_incomplete
from ridgeway.sources.tables import AD_RESULTS, PASSENGERS, SCORE_LOG
from ridgeway.streaming.incremental import IncrementalJob, OutputTable


class BrandModels(IncrementalJob):
    """Incrementally update each brand's sales model from new advertising results.

    Each brand's moments are stored with its coefficients, so updates never rescan historical results.
    """

    source, arrival = AD_RESULTS, "received_at"

    MODELS = OutputTable(
        "models",
        """brand_id bigint, n bigint, last_booked_at timestamp_ntz, intercept double, coef_tv double,
        coef_radio double, means array<double>, lows array<double>, highs array<double>, cov array<double>""",
        key=("brand_id",),
    )

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        columns = [*advertising.FEATURES, advertising.TARGET]
        batch_moments = compute_moments(
            drop_incomplete(rows, columns),
            columns,
            ["brand_id"],
            last_booked_at="max(booked_at)",
        )
        stored_models = self.read(
            self.MODELS, batch_moments.select("brand_id")
        ).selectExpr("brand_id", "struct(*) AS stored")
        joined = batch_moments.selectExpr("brand_id", "struct(*) AS arrived").join(
            stored_models, "brand_id", "left"
        )
        merged_moments = joined.selectExpr(
            "brand_id",
            "greatest(arrived.last_booked_at, stored.last_booked_at) AS last_booked_at",
            *merged_moment_exprs("arrived", "stored"),
        )
        models = fit_from_moments(
            merged_moments, advertising.FEATURES, advertising.TARGET, ["brand_id"]
        )
        coefficients = models.coefficient_columns("is_sound")
        return {
            self.MODELS: models.table.selectExpr(
                "brand_id", "last_booked_at", *coefficients, *MOMENT_COLUMNS
            )
        }


class DailyConfusion(IncrementalJob):
    """Maintain a confusion matrix and accuracy per classifier and scoring date."""

    source, arrival = SCORE_LOG, "received_at"

    DAYS = OutputTable(
        "days",
        "model_id bigint, day date, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double",
        key=("day", "model_id"),
    )

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        counts = compute_confusion_matrix(
            scores.classify_valid_scores(rows).selectExpr(
                "*", "date(scored_at) AS day"
            ),
            self.DAYS.key,
        )
        totals = self.accumulate(self.DAYS, counts)
        return {
            self.DAYS: totals.selectExpr(
                "* EXCEPT (accuracy)", f"{ACCURACY} AS accuracy"
            )
        }


class PassengerScoring(IncrementalJob):
    """Score new passenger records with stored coefficients and maintain expected survivor totals per line."""

    source, arrival = PASSENGERS, "passenger_id"

    SCORES = OutputTable(
        "scores",
        "passenger_id bigint, line_id bigint, probability double, predicted int",
    )
    LINES = OutputTable(
        "lines",
        "line_id bigint, n_scored bigint, predicted_survivors bigint, expected_survivors double",
        key=("line_id",),
    )
    QUARANTINE = OutputTable("quarantine", f"{PASSENGERS.schema}, reason string")

    def __init__(self, spark: SparkSession, output: str, coefficients: str):
        super().__init__(spark, output)
        self._coefficients = spark.read.schema("term string, estimate double").parquet(
            coefficients
        )
        self._fallback_reason = "'no_model'" if self._coefficients.isEmpty() else "NULL"

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        reason_expr = f"coalesce({passengers.scoring_rejection_reason(rows)}, {self._fallback_reason})"
        validated = rows.selectExpr("*", f"{reason_expr} AS reason")
        scored = passengers.score(validated.where("reason IS NULL"), self._coefficients)
        line_totals = scored.groupBy("line_id").agg(
            *named_exprs(
                n_scored="count(*)",
                predicted_survivors="sum(predicted)",
                expected_survivors="sum(probability)",
            )
        )
        return {
            self.SCORES: scored,
            self.LINES: self.accumulate(self.LINES, line_totals),
            self.QUARANTINE: validated.where("reason IS NOT NULL"),
        }
