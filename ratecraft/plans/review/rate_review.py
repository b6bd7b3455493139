"""End-to-end rate review pipeline with resumable stages."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from ratecraft.functions.columns import all_finite_positive
from ratecraft.functions.deviance import GAMMA, deviance_per_exposure
from ratecraft.operators import conformal, metrics, validation
from ratecraft.operators.binning import Bins
from ratecraft.operators.boosting import RatingCells, Trial
from ratecraft.operators.families import Response
from ratecraft.operators.growing import BoostSettings
from ratecraft.operators.guards import GateFailed, require_all
from ratecraft.operators.pricing import Limits, optimise
from ratecraft.operators.relativities import level_relativities
from ratecraft.operators.shapley import with_attributions
from ratecraft.operators.specification import FeatureSpec
from ratecraft.operators.splits import walk_forward_folds
from ratecraft.operators.trees import TreeEnsemble
from ratecraft.plans.inputs import accident_years
from ratecraft.plans.policies.preparation import (
    MODEL_FEATURES,
    feature_table,
    write_feature_table,
)
from ratecraft.plans.pricing.book import is_priceable
from ratecraft.plans.pricing.release import publish_rate_action
from ratecraft.plans.pricing.scenarios import frontier_scenarios, publish_frontier
from ratecraft.session import materialise, create_local_df
from ratecraft.sources import files
from ratecraft.sources.outputs import Run
from ratecraft.sources.tables import (
    POLICY_KEY,
    POLICY_MEASURES,
    fingerprint_inputs,
    read_table,
)

AUDIT_SCHEMA = """test_year int, n_training_rows bigint, n_test_rows bigint, n_calibration_rows bigint,
    mean_cv_deviance double, test_deviance double, generalisation_gap double, sev_rmse double, min_coverage double,
    balance_ratio double, verdict string, stopped boolean, expected_lr double, expected_retention double,
    enbp_violations bigint"""
_PROVENANCE_SCHEMA = """raw_version int, feature_version int, frequency_model string, severity_model string,
    settings string, validation_note string, failure string"""


def rate_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    n_trials: int = 20,
    limits: Limits = Limits(),
    redo_from: str | None = None,
) -> DataFrame:
    """Build tuned models, relativities, prediction intervals and prices from policy data, and return the audit row.

    Rerunning with the same ``out_dir``, ``run_date``, settings and input tables resumes after the last
    completed stage, or from the ``RateReview`` stage named by ``redo_from``. If a model needs
    refitting, the review stops before pricing. The audit row is always logged, even on failure, with
    the results collected so far.
    """
    inputs = fingerprint_inputs(spark, data_dir, "motor_policies", "pricing_book")
    settings = {
        "data_dir": data_dir,
        "inputs": inputs,
        "n_trials": n_trials,
        "limits": asdict(limits),
    }
    run = Run.start(spark, "rate_review", out_dir, run_date, **settings)
    review = RateReview(
        run, data_dir, n_trials, limits, facts={"review_settings": settings}
    )
    stages = {stage.__name__: stage for stage in review.stages()}
    if redo_from is not None and redo_from not in stages:
        raise ValueError(
            f"There is no stage {redo_from!r}; the stages are {list(stages)}"
        )
    try:
        for name, stage in stages.items():
            review.facts |= run.stage(
                name, stage, given=review.facts, redo=name == redo_from
            )
    except Exception as error:
        review.facts["failure"] = f"{type(error).__name__}: {error}"
        raise
    finally:
        audit = review.log_audit()
    return audit.select(*StructType.fromDDL(AUDIT_SCHEMA).names)


@dataclass
class RateReview:
    """Rate review stages. Each reads upstream outputs and returns ``facts`` for downstream stages and the audit log."""

    run: Run
    data_dir: str
    n_trials: int
    limits: Limits
    facts: dict

    def stages(self) -> list[Callable[[], dict]]:
        """Return the stages in execution order."""
        return [
            self.ingest,
            self.tune,
            self.train,
            self.score,
            self.explain,
            self.bound,
            self.gate,
            self.price,
        ]

    def ingest(self) -> dict:
        """Write the raw and feature tables, and hold out the latest accident year for testing."""
        versions = write_feature_table(self.run, self.data_dir)
        years = accident_years(feature_table(self.run).read())
        if not years or years[0] > years[-1] - 2:
            raise GateFailed(
                f"A review needs accident years to train, calibrate and test on, but has only {years}"
            )
        return versions | {"training_years": years[:-1], "test_year": years[-1]}

    def tune(self) -> dict:
        """Tune each model's hyperparameters on its last training year to avoid leaking the test year."""
        tuned_settings = {}
        for name, (cells, years) in self._training_sets.items():
            fits = cells.boost(
                validation.tuning_trials(
                    years, validation.search_settings(self.n_trials)
                )
            )
            self.run.publish(
                f"{name}_trials", validation.trial_table(self.run.spark, fits)
            )
            tuned_settings[f"{name}_settings"] = asdict(validation.best_settings(fits))
        return tuned_settings

    def train(self) -> dict:
        """Fit and save both models, and validate the frequency settings on walk-forward folds in the same passes."""
        spark = self.run.spark
        training_sets = self._training_sets
        settings = {
            name: BoostSettings(**self.facts[f"{name}_settings"])
            for name in training_sets
        }
        cells, years = training_sets["frequency"]
        # Exclude the last year: it was used for tuning, so its validation score would be optimistically biased.
        folds = walk_forward_folds(years[:-1])
        trials = [
            Trial(years, settings=settings["frequency"]),
            *validation.fold_trials(folds, settings["frequency"]),
        ]
        frequency_fit, *fold_fits = cells.boost(trials)
        self.run.publish(
            "validation_folds", validation.fold_table(spark, folds, fold_fits)
        )
        cells, years = training_sets["severity"]
        (severity_fit,) = cells.boost([Trial(years, settings=settings["severity"])])

        model_dir = f"models/{self.run.run_id}"
        feature_spec = FeatureSpec.load(spark, self.run.path("feature_spec.json"))
        feature_spec.save(spark, self.run.path(f"{model_dir}/feature_spec.json"))
        self.run.publish(
            f"{model_dir}/frequency", frequency_fit.model().to_table(spark)
        )
        self.run.publish(f"{model_dir}/severity", severity_fit.model().to_table(spark))
        return {
            **{f"{name}_model": f"{model_dir}/{name}" for name in training_sets},
            "n_training_rows": frequency_fit.n_train,
            "mean_cv_deviance": validation.mean_deviance(fold_fits),
            "validation_note": (
                None
                if folds
                else "too few years for a fold with a gap for unreported claims"
            ),
        }

    def score(self) -> dict:
        """Score the test year and evaluate both models on it."""
        scored = materialise(
            self._features([self.facts["test_year"]]).select(
                *POLICY_KEY,
                *POLICY_MEASURES,
                self._model("frequency").predict().alias("freq_pred"),
                self._model("severity").predict().alias("sev_pred"),
            )
        )
        require_all(
            scored,
            all_finite_positive(col("freq_pred") * col("sev_pred")),
            "a positive, finite pure premium",
        )
        self.run.publish("test_year_scores", scored)
        frequency_metrics = scored.agg(
            count("*").alias("n_test_rows"),
            deviance_per_exposure("claim_count", "freq_pred", "exposure_years").alias(
                "test_deviance"
            ),
            (
                F.sum("claim_count") / F.sum(col("freq_pred") * col("exposure_years"))
            ).alias("balance_ratio"),
        ).withColumn(
            "generalisation_gap", col("test_deviance") - self.facts["mean_cv_deviance"]
        )
        severity_metrics = metrics.severity_error_metrics(
            _with_severity(scored), "sev_pred", "claim_count", "incurred"
        )
        return frequency_metrics.first().asDict() | {
            "sev_rmse": severity_metrics.first().rmse
        }

    def explain(self) -> dict:
        """Derive relativities from the frequency model, using each feature's largest level as its base."""
        policies = self._features(self.facts["training_years"])
        cells = policies.groupBy(*MODEL_FEATURES).agg(
            F.sum("exposure_years").alias("years"), count("*").alias("n")
        )
        attributions = with_attributions(
            cells, self._model("frequency"), MODEL_FEATURES
        )
        levels = {name: col(name) for name in MODEL_FEATURES}
        self.run.publish(
            "relativities",
            level_relativities(
                attributions, levels, bases=None, exposure="years", count="n"
            ),
        )
        return {}

    def bound(self) -> dict:
        """Calibrate 90% severity intervals on the year before the test year, and flag the widest for referral."""
        score = conformal.ErrorScore(
            "pearson", GAMMA, actual="severity", point="sev_pred"
        )
        calibration_df = _with_severity(self._features([self.facts["test_year"] - 1]))
        calibration = conformal.calibrate(
            calibration_df.withColumn("sev_pred", self._model("severity").predict()),
            score,
            [0.9],
        )
        scored = self.run.read("test_year_scores")
        intervals = calibration.with_interval(scored.select("policy_id", "sev_pred"))
        # Under a Gamma score all intervals have the same relative width, so base referrals on absolute width.
        self.run.publish(
            "severity_intervals", conformal.with_referrals(intervals, relative_to=None)
        )
        coverage = conformal.decile_coverage(
            _with_severity(scored), {"pearson": calibration.covers(0.9)}, "sev_pred"
        )
        min_coverage = (
            self.run.publish("severity_coverage", coverage)
            .agg(F.min("coverage"))
            .first()[0]
        )
        return {"n_calibration_rows": calibration.n_rows, "min_coverage": min_coverage}

    def gate(self) -> dict:
        """Check the frequency model's calibration, rescale it if that is sufficient, and publish the pure premiums."""
        scored = self.run.read("test_year_scores")
        decomposition = metrics.decompose_deviance(
            scored, "freq_pred", "claim_count", "exposure_years"
        ).first()
        verdict = decomposition.verdict if decomposition else None
        frequency = col("freq_pred") * (
            self.facts["balance_ratio"] if verdict == "RECALIBRATE" else 1.0
        )
        premium_columns = {
            "freq_pred": frequency,
            "pure_premium": frequency * col("sev_pred"),
        }
        self.run.publish(
            "pure_premiums",
            scored.select("policy_id", "freq_pred", "sev_pred").withColumns(
                premium_columns
            ),
        )
        return {"verdict": verdict, "stopped": verdict == "REFIT"}

    def price(self) -> dict:
        """Optimise the book's prices and compute the efficient frontier, unless ``gate`` stopped the review."""
        if self.facts["stopped"]:
            return {}
        book = read_table(self.run.spark, self.data_dir, "pricing_book")
        action, *frontier = optimise(
            book.filter(is_priceable()), [self.limits, *frontier_scenarios(self.limits)]
        )
        publish_rate_action(self.run, book, action)
        publish_frontier(self.run, frontier)
        if not (action.feasible and action.converged):
            return {}
        n_violations = self.run.read("enbp_compliance").filter("not compliant").count()
        return {
            "expected_lr": action.loss_ratio,
            "expected_retention": action.retention,
            "enbp_violations": n_violations,
        }

    def log_audit(self) -> DataFrame:
        """Log the results collected so far as this run's audit row."""
        settings = {
            name: value
            for name, value in self.facts.items()
            if name.endswith("_settings")
        }
        audit_values = self.facts | {"settings": files.to_json(settings)}
        schema = f"{AUDIT_SCHEMA}, {_PROVENANCE_SCHEMA}"
        row = [audit_values.get(name) for name in StructType.fromDDL(schema).names]
        return self.run.log("audit_log", create_local_df(self.run.spark, [row], schema))

    def _features(self, years: list[int]) -> DataFrame:
        return (
            feature_table(self.run)
            .read(self.facts["feature_version"])
            .filter(col("accident_year").isin(years))
        )

    def _model(self, name: str) -> TreeEnsemble:
        return TreeEnsemble.from_table(self.run.read(self.facts[f"{name}_model"]))

    @cached_property
    def _training_sets(self) -> dict[str, tuple[RatingCells, list[int]]]:
        """Each model's rating cells and years. Severity holds out the year before the test year for calibration."""
        years = self.facts["training_years"]
        severity_years = [year for year in years if year < self.facts["test_year"] - 1]
        return {
            "frequency": (
                _build_cells_by_year(self._features(years), Response.frequency()),
                years,
            ),
            "severity": (
                _build_cells_by_year(
                    _with_severity(self._features(severity_years)), Response.severity()
                ),
                severity_years,
            ),
        }


def _build_cells_by_year(policies: DataFrame, response: Response) -> RatingCells:
    return RatingCells.of(
        policies, response, Bins.learn(policies, MODEL_FEATURES), col("accident_year")
    )


def _with_severity(policies: DataFrame) -> DataFrame:
    claims = policies.filter(all_finite_positive("claim_count", "incurred"))
    return claims.withColumn("severity", col("incurred") / col("claim_count"))
