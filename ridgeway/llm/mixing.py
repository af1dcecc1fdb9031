"""Mix sources to target weights by upsampling and downsampling their documents, in pure Spark SQL.

Sizes are summed per source, and each source is assigned a target size that determines its sampling rate. A document
is emitted `floor(rate)` times, plus once more if a hash of its id falls below the fractional part of the rate.

Size is measured in words (0 for null text). A null source is treated as its own group. Sources with no words or no
weight have rate 0. Duplicate rows are each counted and share the same random draw, as do rows with a null id. Empty
input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.sql import array, named_exprs, literal
from ridgeway.operators.combine import join_per_group_salted
from ridgeway.operators.ordering import assign_range_slices
from ridgeway.runtime.scratch import write_snapshot

# Broadcast the sources table up to this measured size; use a salted join above it.
MAX_BROADCAST_BYTES = 16 << 20

_SIZE = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture.

    `weights` is either a mapping from source to weight (0 for missing sources) or a sequence assigned round-robin
    to the sources in code point order, nulls last. The total budget is `share` times the corpus size. Each source
    is capped at `max_repeats` repetitions, and its excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mixture needs weights and a share that are not negative, and max_repeats of 1 or more"
            )


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, its source's `source_size`, `target` and `rate`, and `copies`.

    Other columns are ignored.
    """
    doc_sizes = write_snapshot(
        docs.selectExpr("doc_id", "source", f"{_SIZE} AS size")
    ).rows
    return _with_copy_counts(doc_sizes, doc_sizes, config).select(
        "row.*", "source_size", "target", "rate", "copies"
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Resample rows to match the configured mixture, leaving all columns unchanged."""
    with_copies = _with_copy_counts(
        docs, docs.selectExpr("source", f"{_SIZE} AS size"), config
    )
    return with_copies.selectExpr("row", "explode(array_repeat(0, copies))").select(
        "row.*"
    )


def _with_copy_counts(
    rows: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(*named_exprs(source_size="sum(size)"))
    sources = write_snapshot(
        _with_weights(totals, config.weights),
        size="coalesce(sum(source_size), 0)",
        bytes="64 * count(*) + coalesce(sum(octet_length(source)), 0)",
    )
    words_per_weight = _solve_words_per_weight(
        sources.rows, config.share * sources.measured["size"], config.max_repeats
    )
    target = f"least({literal(words_per_weight)} * weight, {config.max_repeats} * source_size)"
    # Wrap the join key in a struct, which is never null, to make the join null-safe.
    rates = sources.rows.selectExpr(
        "struct(source) AS key",
        "source_size",
        f"{target} AS target",
        "nvl(try_divide(target, source_size), 0) AS rate",
    )
    keyed = rows.selectExpr("struct(*) AS row", "struct(source) AS key", "doc_id")
    if sources.measured["bytes"] <= MAX_BROADCAST_BYTES:
        with_rates = keyed.join(F.broadcast(rates), "key")
    else:
        with_rates = join_per_group_salted(keyed, rates, ["key"], spread_by="doc_id")
    uniform_draw = (
        f"shiftrightunsigned(xxhash64({config.seed}L, bigint(doc_id)), 11) / pow(2, 53)"
    )
    return with_rates.selectExpr(
        "*", f"int(floor(rate)) + int({uniform_draw} < rate - floor(rate)) AS copies"
    )


def _with_weights(
    totals: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = totals.sparkSession.createDataFrame(
            pairs, "name string, weight double"
        )
        return (
            totals.join(weights_df, F.expr("source <=> name"), "left")
            .drop("name")
            .fillna(0.0, ["weight"])
        )
    ordered = assign_range_slices(
        totals.selectExpr("*", "source IS NULL AS unnamed"), ["unnamed", "source"]
    )
    ranked = ordered.with_running_sums(rank="1").rows
    weights_array = array(literal(float(weight)) for weight in weights)
    return ranked.selectExpr(
        "source",
        "source_size",
        f"{weights_array}[(rank - 1) % {len(weights)}] AS weight",
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_repeats: int
) -> float:
    """Return words per unit weight, redistributing `budget` among uncapped sources until no more reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = (
            f"{max_repeats} * source_size <= {literal(words_per_weight)} * weight"
        )
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(IF({is_capped}, {max_repeats} * source_size, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight
