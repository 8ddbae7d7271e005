"""Two small models that impute missing provider specialties and flag outlier amounts that pass validation.

Both are fitted with joins and integer aggregations, so they are deterministic and their
predictions do not depend on row order or partitioning.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwright.functions.numbers import is_finite
from feedwright.functions.sql import case_when, literal, named_columns
from feedwright.functions.text import empty_to_null, lower_case, trimmed
from feedwright.operators.joins import lookup_join
from feedwright.operators.ordering import get_latest_per_key
from feedwright.plans.claims.providers import get_current_providers
from feedwright.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

MIN_CLAIMS = 5
OUTLIER_FACTOR = 10

_SCORECARD_SCHEMA = "model STRING, metric STRING, test_rows BIGINT, test_score DOUBLE, baseline_score DOUBLE"
# Shares and logarithms are stored as fixed-point integers, in millionths.
_FIXED_POINT_SCALE = 1_000_000
# Additive smoothing: a pseudo-count of providers per specialty, spread uniformly over all codes.
_SMOOTHING = 0.5
# Amounts are binned in steps of half a percent, which bounds the memory used by an exact median.
_STEPS_PER_LOG = 200
# Claim count at which a provider's own price effect gets a weight of 0.5.
_SHRINKAGE_CLAIMS = 5


@dataclass(frozen=True)
class FitResult:
    """A model's predictions and its test set score, which is None if the test set is empty.

    ``baseline_score`` is the test set score of a constant predictor fitted on the same training rows.
    """

    predictions: DataFrame
    metric: str
    test_rows: int
    test_score: float | None
    baseline_score: float | None


def build_scorecard(fits: Mapping[str, FitResult]) -> DataFrame:
    """Return one row per named ``model``, to compare it with its constant baseline before use."""
    rows = [
        (name, fit.metric, fit.test_rows, fit.test_score, fit.baseline_score)
        for name, fit in fits.items()
    ]
    spark = next(iter(fits.values())).predictions.sparkSession
    return spark.createDataFrame(rows, _SCORECARD_SCHEMA)


def predict_specialties(claims: DataFrame, providers: DataFrame) -> FitResult:
    """Predict each provider's specialty from the procedure codes they bill. The metric is accuracy.

    The model is naive Bayes over each provider's code shares, so all providers have equal weight.
    Providers whose id ends in 0 or 5 form the test set. Training providers are scored leave-one-out,
    with their own claims subtracted from the model, to avoid label leakage.
    """
    code_counts = materialize(
        claims.filter("provider_npi IS NOT NULL AND procedure_code IS NOT NULL")
        .groupBy("provider_npi", "procedure_code")
        .agg(*named_columns(claims="count(*)"))
    )
    labels = checkpoint(_label_providers(code_counts, providers))
    code_shares = (
        lookup_join(code_counts, labels, "provider_npi")
        .filter("split IS NOT NULL")
        .selectExpr(
            "provider_npi",
            "procedure_code",
            "claim_count",
            "IF(split = 'train', label, NULL) AS taught",
            f"ceil(claims / claim_count * {_FIXED_POINT_SCALE}) AS share",
        )
    )
    class_code_mass = checkpoint(
        code_shares.filter("taught IS NOT NULL")
        .groupBy("procedure_code", *named_columns(candidate="taught"))
        .agg(*named_columns(mass="sum(share)"))
    )
    class_counts = (
        labels.filter("split = 'train'")
        .groupBy(*named_columns(candidate="label"))
        .agg(*named_columns(members="count(*)"))
    )
    majority_class = class_counts.orderBy(
        class_counts.members.desc(), "candidate"
    ).first()
    num_codes = class_code_mass.select("procedure_code").distinct().count()

    leave_one_out_mass = "(mass - IF(taught <=> candidate, share, 0))"
    gain_expr = f"share * log1p({leave_one_out_mass} / {_FIXED_POINT_SCALE} * {num_codes / _SMOOTHING}D)"
    likelihood_gains = (
        lookup_join(code_shares, class_code_mass, "procedure_code")
        .filter(f"{leave_one_out_mass} > 0")
        .groupBy("provider_npi", "claim_count", "taught", "candidate")
        .agg(
            *named_columns(
                gain=f"sum(CAST({gain_expr} AS BIGINT)) / {_FIXED_POINT_SCALE}"
            )
        )
    )
    leave_one_out_count = "(members - IF(taught <=> candidate, 1, 0))"
    scores = lookup_join(likelihood_gains, class_counts, "candidate").selectExpr(
        "provider_npi",
        "candidate",
        f"gain - ln({leave_one_out_count} + {_SMOOTHING}D) + ln({leave_one_out_count}) / claim_count AS score",
    )
    top_candidates = get_latest_per_key(
        scores, ["provider_npi"], ["score", "candidate"]
    )
    baseline_expr = literal(majority_class and majority_class.candidate)
    prediction_expr = f"coalesce(candidate, {baseline_expr}) AS predicted"
    predictions = labels.join(top_candidates, "provider_npi", "left").selectExpr(
        *labels.columns, prediction_expr
    )
    score_expr, baseline_score_expr = (
        f"IF({pred} = label, 1D, 0D)" for pred in ("predicted", baseline_expr)
    )
    return _evaluate_predictions(
        checkpoint(predictions), "accuracy", score_expr, baseline_score_expr
    )


def predict_amounts(claims: DataFrame) -> FitResult:
    """Predict each positive amount from its procedure code and provider, and flag high outliers.

    On a log scale, the prediction is the code's median plus the provider's median residual, shrunk
    towards zero. Medians are robust to the outliers being detected. Every fifth ``line_id`` goes
    to the test set, and the metric is mean absolute log error.
    """
    dataset = materialize(
        claims.filter(f"amount > 0 AND {is_finite('amount')}").selectExpr(
            "line_id",
            "IF(line_id % 5 = 0, 'test', 'train') AS split",
            "amount",
            "procedure_code",
            "provider_npi",
        )
    )
    train = dataset.filter("split = 'train'").selectExpr(
        "procedure_code",
        "provider_npi",
        f"CAST(rint(ln(amount) * {_STEPS_PER_LOG}) AS INT) AS step",
    )
    global_median = train.selectExpr("coalesce(floor(median(step)), 0)").first()[0]
    code_medians = checkpoint(
        train.filter("procedure_code IS NOT NULL")
        .groupBy("procedure_code")
        .agg(*named_columns(code_step="floor(median(step))"))
    )
    train_with_medians = lookup_join(
        train.filter("provider_npi IS NOT NULL"), code_medians, "procedure_code"
    )
    shrinkage_expr = f"count(code_step) / (count(code_step) + {_SHRINKAGE_CLAIMS})"
    provider_effects = checkpoint(
        train_with_medians.groupBy("provider_npi").agg(
            *named_columns(
                markup=f"median(step - code_step) * {shrinkage_expr}",
                usual_step="floor(median(step))",
            )
        )
    )
    # For a missing or unseen code, fall back to the provider's median amount.
    step_expr = (
        f"coalesce(code_step + coalesce(markup, 0), usual_step, {global_median})"
    )
    prediction_expr = (
        f"exp(least(greatest({step_expr} / {_STEPS_PER_LOG}D, -700D), 700D))"
    )
    predictions = (
        lookup_join(
            lookup_join(dataset, code_medians, "procedure_code"),
            provider_effects,
            "provider_npi",
        )
        .selectExpr(
            "line_id", "split", "amount", f"{prediction_expr} AS expected_amount"
        )
        .selectExpr("*", f"amount > {OUTLIER_FACTOR} * expected_amount AS suspect")
    )
    baseline_expr = literal(global_median / _STEPS_PER_LOG)
    score_expr, baseline_score_expr = (
        f"abs(ln(amount) - {pred})" for pred in ("ln(expected_amount)", baseline_expr)
    )
    return _evaluate_predictions(
        predictions, "mean_log_error", score_expr, baseline_score_expr
    )


def _label_providers(code_counts: DataFrame, providers: DataFrame) -> DataFrame:
    label_expr = empty_to_null(trimmed(lower_case("provider_specialty")))
    split_expr = case_when(
        [
            ("label IS NULL", "'unlabelled'"),
            ("right(provider_npi, 1) IN ('0', '5')", "'test'"),
        ],
        "'train'",
    )
    return (
        code_counts.groupBy("provider_npi")
        .agg(*named_columns(claim_count="sum(claims)"))
        .filter(f"claim_count >= {MIN_CLAIMS}")
        .join(get_current_providers(providers), "provider_npi", "left")
        .selectExpr("provider_npi", "claim_count", f"{label_expr} AS label")
        .selectExpr("*", f"{split_expr} AS split")
    )


def _evaluate_predictions(
    predictions: DataFrame, metric: str, score_expr: str, baseline_score_expr: str
) -> FitResult:
    test_set = predictions.filter("split = 'test'")
    test_rows, score, baseline = test_set.selectExpr(
        "count(*)", f"avg({score_expr})", f"avg({baseline_score_expr})"
    ).first()
    log.info(
        "Held-out %s: %s over %d rows, and %s for a constant guess",
        metric,
        score,
        test_rows,
        baseline,
    )
    return FitResult(predictions, metric, test_rows, score, baseline)
