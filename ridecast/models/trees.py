"""Tuning, fitting and scoring tree models.

Fits and their folds are Spark groups, so thousands of stations are trained in one job. A fit that
is too large for a single task is trained by ``sharded_trees``, which produces identical trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.columns import ROW_ORDER
from ridecast.functions.aggregates import error_metrics
from ridecast.models.examples import Examples, Predictor, from_matrix
from ridecast.models.fits import EncodedFits, Fits, FittedTables
from ridecast.models.sharded_trees import (
    PREDICTION_FIELDS,
    PROFILE_FIELD,
    ROUNDS_FIELD,
    grow_branches,
    grow_top_levels,
    deserialize_model,
    score_trees,
    make_unsplit_nodes,
)
from ridecast.models.tasks import (
    ExamplesFn,
    encoder_fields,
    value_or_raise,
    apply_per_part,
    apply_per_small_fit,
)
from ridecast.models.tree_growth import BRANCH, Trees
from ridecast.models.tree_learners import (
    Boosting,
    Candidate,
    Forest,
    FitProfile,
    select_candidates,
)
from ridecast.operators.split import FOLDS
from ridecast.storage.workspace import materialize

FOLD_SCORE_COLUMNS = tuple(f"r2_fold{fold}" for fold in range(1, FOLDS + 1))

# Task startup costs about as much as refitting one station's best candidate, so batch the refits.
_LEAST_ROWS_TO_REFIT = 40_000


@dataclass(frozen=True)
class TreeModel:
    """A tree learner and its hyperparameter candidates, tuned per fit if there are several."""

    learner: Forest | Boosting
    candidates: tuple[Candidate, ...]

    @property
    def min_train_rows(self) -> int:
        return FOLDS if len(self.candidates) > 1 else 1

    def predict(self, fits: Fits) -> DataFrame:
        """Tune if there are several candidates, fit on all training rows and score the holdout."""
        return _select_single_prediction(self._score(self._tuned(fits)), fits.key)

    def fit(self, fits: Fits) -> FittedTables:
        """Fit ``models`` with their selected ``candidate``; a forest's trees go in ``branches``."""
        fits = self._tuned(fits).training()
        learner = self.learner
        candidates = self.candidates
        encoder_schema = encoder_fields(fits)
        is_forest = isinstance(learner, Forest)

        def fit_model(training: Examples) -> dict:
            profile = FitProfile.of_rows(training, learner.max_bins)
            fit = training.fit
            rounds = list(
                learner.fit(training, profile, select_candidates(candidates, fit))
            )
            branches = [[tree] for tree in rounds] if is_forest else []
            if is_forest:
                root_values = np.array([tree.value[0] for tree in rounds])
                rounds = [make_unsplit_nodes(BRANCH, root_values)]
            model = {**{x: fit[x] for x in encoder_schema}, "profile": profile}
            model["candidate"] = fit.get("candidate", 1)
            return {
                "branch": [None, *range(len(branches))],
                "rounds": [rounds, *branches],
                **{
                    name: [value] + [None] * len(branches)
                    for name, value in model.items()
                },
            }

        fields = f"branch int, {ROUNDS_FIELD}, {', '.join(encoder_schema.values())}, {PROFILE_FIELD}, candidate int"
        fitted = materialize(self._per_small_fit(fits, fit_model, fields))
        models = fitted.where("branch IS NULL").drop("branch")
        branches = fitted.where("branch IS NOT NULL").drop(
            *encoder_schema, "profile", "candidate"
        )
        if (large_fits := fits.encoded_large()) is not None:
            top_levels, large_branches = self.grow_large(fits, large_fits)
            candidate_col = (
                F.col("candidate") if "candidate" in fits.settings else F.lit(1)
            )
            models = models.union(
                top_levels.encoders.withColumn("candidate", candidate_col)[
                    models.columns
                ]
            )
            branches = branches.union(large_branches) if is_forest else branches
        return (
            {"models": models, "branches": branches}
            if is_forest
            else {"models": models}
        )

    def score(
        self, fitted: FittedTables, df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        models = EncodedFits.to_score(df, key, fitted["models"])
        scored = score_trees(
            models, fitted.get("branches"), self.learner, self.candidates
        )
        return _select_single_prediction(scored, key)

    def predictor(self) -> Predictor:
        """Return a prediction function. Only valid for boosting, whose model is a single row."""
        learner = self.learner
        candidates = self.candidates

        def predict(examples: Examples) -> np.ndarray:
            (profile, rounds), selected = deserialize_model(
                examples.fit
            ), select_candidates(candidates, examples.fit)
            return learner.predict(
                iter(rounds), profile, profile.codes(examples), selected
            )[:, 0]

        return predict

    def cross_validate(self, fits: Fits) -> DataFrame:
        """Compute r2 per candidate and fold. Flag the best mean; ties go to the first candidate."""
        fold_metrics = (
            self._score(fits.folds())
            .withColumn(
                "candidate", F.expr(f"explode(sequence(1, {len(self.candidates)}))")
            )
            .withColumn("predicted", F.expr("predictions[candidate - 1]"))
            .groupBy(*fits.key, "candidate", "fold")
            .agg(*error_metrics(), F.max("seconds").alias("seconds"))
            .repartition(*fits.key)
        )
        score_exprs = (
            F.expr(f"max(IF(fold = {fold}, nanvl(r2, NULL), NULL)) AS {name}")
            for fold, name in enumerate(FOLD_SCORE_COLUMNS, start=1)
        )
        rank_window = Window.partitionBy(*fits.key).orderBy(
            F.desc_nulls_last("mean_r2"), "candidate"
        )
        return (
            fold_metrics.groupBy(*fits.key, "candidate")
            .agg(*score_exprs, F.sum("seconds").alias("seconds"))
            .withColumn(
                "mean_r2", F.expr(f"({' + '.join(FOLD_SCORE_COLUMNS)}) / {FOLDS}")
            )
            .withColumn("is_best", F.row_number().over(rank_window) == 1)
        )

    def refit(self, fits: Fits, scores: DataFrame) -> DataFrame:
        """Fit the best ``cross_validate`` candidates on all training rows and score the holdout."""
        return _select_single_prediction(
            self._score(_select_best_candidates(fits, scores)), fits.key
        )

    def settings(self) -> list[Column]:
        """Return columns that look up the hyperparameters for each row's ``candidate`` number."""
        dtypes = {"trees": "int", "max_depth": "int", "learning_rate": "double"}
        return [
            F.element_at(F.lit(list(values)), F.col("candidate"))
            .cast(dtypes[name])
            .alias(name)
            for name, values in zip(Candidate._fields, zip(*self.candidates))
        ]

    def _tuned(self, fits: Fits) -> Fits:
        return (
            _select_best_candidates(fits, self.cross_validate(fits))
            if len(self.candidates) > 1
            else fits
        )

    def _per_small_fit(self, fits: Fits, func: ExamplesFn, fields: str) -> DataFrame:
        min_task_rows = _LEAST_ROWS_TO_REFIT if "candidate" in fits.settings else 1
        return apply_per_small_fit(
            fits, func, fields, len(self.candidates) > 1, min_task_rows
        )

    def _score(self, fits: Fits) -> DataFrame:
        """Return holdout ``predictions`` for each fit's ``candidate``, or for all if it is unset."""
        learner = self.learner
        candidates = self.candidates

        def fit_and_score(examples: Examples) -> dict:
            training = examples.training
            holdout = examples.holdout
            profile = FitProfile.of_rows(training, learner.max_bins)
            codes = profile.codes(holdout)
            selected = select_candidates(candidates, examples.fit)
            predictions = learner.fit_and_predict(training, profile, selected, codes)
            return {**holdout.identity(), "predictions": from_matrix(predictions)}

        small_fit_predictions = self._per_small_fit(
            fits, fit_and_score, PREDICTION_FIELDS
        )
        if (large_fits := fits.encoded_large()) is None:
            return small_fit_predictions
        top_levels, branches = self.grow_large(fits, large_fits)
        holdout = top_levels.where("is_holdout")
        return small_fit_predictions.union(
            score_trees(holdout, branches, learner, candidates)
        )

    def grow_large(
        self, fits: Fits, large_fits: EncodedFits
    ) -> tuple[EncodedFits, DataFrame | None]:
        model_args = (self.learner, self.candidates)
        tasks = fits.tasks()
        fitted = grow_top_levels(large_fits, *model_args, fits.sizes.task_cells, tasks)
        top_levels = replace(large_fits, encoders=fitted)
        if isinstance(self.learner, Boosting):
            return top_levels, None
        return top_levels, materialize(grow_branches(top_levels, *model_args, tasks))


def _select_best_candidates(fits: Fits, scores: DataFrame) -> Fits:
    best_candidates = scores.where("is_best").select(*fits.key, "candidate", "seconds")
    return fits.among(materialize(best_candidates))


def _select_single_prediction(scored: DataFrame, key: Sequence[str]) -> DataFrame:
    return scored.selectExpr(
        *key, *ROW_ORDER, "actual", "predictions[0] AS predicted", "seconds", "error"
    )


def compute_error_curve(fits: Fits, model: TreeModel) -> DataFrame:
    """Compute ``train_mse`` and ``holdout_mse`` after each round of an untuned boosted model."""
    (candidate,), learner = model.candidates, model.learner

    def evaluate_stages(
        examples: Examples, profile: FitProfile, rounds: Iterator[Trees]
    ) -> dict:
        label = examples.label
        split_masks = np.stack([examples.is_training, ~examples.is_training])
        stages = learner.stages(
            rounds, profile, profile.codes(examples), candidate.learning_rate
        )
        sums = [
            [*split_masks @ np.square(label - stage), *split_masks.sum(axis=1)]
            for stage in stages
        ]
        return {"round_no": range(len(sums)), "sums": from_matrix(np.array(sums))}

    def fit_and_evaluate(examples: Examples) -> dict:
        profile = FitProfile.of_rows(examples.training, learner.max_bins)
        return evaluate_stages(
            examples, profile, learner.fit(examples.training, profile, [candidate])
        )

    fields = "round_no int, sums array<double>"
    error_sums = apply_per_small_fit(fits, fit_and_evaluate, fields)
    if (large_fits := fits.encoded_large()) is not None:
        shards = model.grow_large(fits, large_fits)[0].in_shards(fits.tasks())
        shard_sums = apply_per_part(
            shards,
            lambda shard: evaluate_stages(shard, *deserialize_model(shard.fit)),
            fields,
        )
        error_sums = error_sums.union(shard_sums.drop("shard"))
    return error_sums.groupBy(*fits.key, value_or_raise("round_no")).agg(
        F.expr("sum(sums[0]) / sum(sums[2]) AS train_mse"),
        F.expr("try_divide(sum(sums[1]), sum(sums[3])) AS holdout_mse"),
    )
