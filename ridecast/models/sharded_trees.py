"""Distributed tree training for fits too large for one task, and scoring with stored trees.

Each Spark job aggregates one tree level's histograms for all large fits. Forests do this only for
the top levels: once a node's rows fit in one task, it becomes a branch, a subtree that is trained
in that task and stored as a separate row. Both paths produce the same trees as single-task training.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import PASSAGES, ROW_ORDER
from ridecast.models.examples import ROW_FIELDS, Examples, from_matrix, to_matrix
from ridecast.models.fits import EncodedFits
from ridecast.models.stepping import iterate_until_done
from ridecast.models.tasks import (
    apply_per_group,
    apply_per_part,
    apply_per_part_cogrouped,
)
from ridecast.models.tree_growth import (
    BRANCH,
    GROWING,
    LEAF,
    BinnedRows,
    Splits,
    Trees,
    find_best_splits,
    compute_node_values,
)
from ridecast.models.tree_learners import (
    Boosting,
    Candidate,
    Forest,
    FitProfile,
    ordered_feature_mask,
    select_candidates,
)

PROFILE_FIELD = (
    "profile struct<thresholds: array<array<double>>, fills: array<double>,"
    " mean: double, lowest: double, highest: double, quantum: double>"
)
ROUNDS_FIELD = (
    "rounds array<struct<feature: array<int>, low: array<int>, high: array<int>,"
    " value: array<double>>>"
)
PREDICTION_FIELDS = f"{ROW_FIELDS}, predictions array<double>"

_ENTRIES_PER_BATCH = 2**19

# Matches forests where every root is a branch and all trees fit in one task (about 100 MB).
_SCORE_AS_WHOLE_FOREST = (
    f"coalesce(forall(get(rounds, 0).feature, x -> x = {BRANCH})"
    f" AND train_rows * size(get(rounds, 0).feature) <= {2**22}, false)"
)


def make_unsplit_nodes(node_type: int | np.ndarray, values: np.ndarray) -> Trees:
    return Trees(
        np.full(len(values), node_type), *np.zeros((2, len(values)), int), values
    )


def deserialize_model(fit: Mapping[str, Any]) -> tuple[FitProfile, list[Trees]]:
    return FitProfile(**fit["profile"]), [Trees.of(trees) for trees in fit["rounds"]]


def _with_profiles(
    fits: EncodedFits, learner: Forest | Boosting, candidates: Sequence[Candidate]
) -> EncodedFits:
    """Add each fit's profile, computed from daily training aggregates, and initial root nodes."""
    key = list(fits.key)
    numeric_cols = fits.features.numeric
    label = F.col(PASSAGES).cast("double")
    daily_stats_df = (
        fits.rows.where("NOT is_holdout")
        .groupBy(*key, "date", *numeric_cols)
        .agg(
            F.array(F.count("*"), F.sum(label), F.min(label), F.max(label)).alias(
                "tally"
            )
        )
    )

    def init_model(daily_stats: pa.Table, fit: Mapping[str, Any]) -> dict:
        feature_matrix = np.column_stack(
            [daily_stats[name].to_numpy() for name in numeric_cols]
        ).astype(float)
        row_counts, label_sums, label_mins, label_maxes = to_matrix(
            daily_stats["tally"].combine_chunks()
        ).T
        label_stats = label_sums.sum(), label_mins.min(), label_maxes.max()
        round_sizes = learner.round_sizes(select_candidates(candidates, fit))
        return {
            "profile": [
                FitProfile.of_days(
                    feature_matrix, row_counts, label_stats, learner.max_bins
                )
            ],
            "rounds": [
                [
                    make_unsplit_nodes(GROWING, np.zeros(size))
                    for size in round_sizes[:1]
                ]
            ],
        }

    profiles_df = apply_per_group(
        daily_stats_df,
        fits.encoders,
        key,
        init_model,
        f"{PROFILE_FIELD}, {ROUNDS_FIELD}",
    )
    initial_state_df = profiles_df.withColumn(
        "done", F.expr("error IS NOT NULL OR size(rounds) = 0")
    )
    return replace(
        fits, encoders=fits.encoders.drop("seconds").join(initial_state_df, key)
    )


def grow_top_levels(
    fits: EncodedFits,
    learner: Forest | Boosting,
    candidates: Sequence[Candidate],
    max_cells_per_task: int,
    num_tasks: int,
) -> DataFrame:
    """Return the encoders with ``profile`` and ``rounds``, leaving forest branches untrained."""
    features = fits.features
    has_branches = isinstance(learner, Forest)

    def compute_histograms(shard: Examples) -> np.ndarray:
        profile, (*previous_rounds, trees) = deserialize_model(shard.fit)
        codes = profile.codes(shard)
        is_growing = trees.feature == GROWING
        binned = BinnedRows(codes, profile.splits(features, shard.fit["vocabulary"]))
        targets = learner.targets(
            shard, profile, previous_rounds, select_candidates(candidates, shard.fit)
        )
        left_sums = 0.0
        batch_size = _ENTRIES_PER_BATCH // trees.roots + 1
        for offset in range(0, len(shard), batch_size):
            batch = Examples(shard.table.slice(offset, batch_size), shard.fit)
            weights = learner.weights(batch, range(trees.roots))
            nodes = trees.descend(codes[offset : offset + batch_size])
            entries = np.nonzero(is_growing[nodes] & (weights > 0))
            histogram_idx = (is_growing.cumsum() - 1)[nodes[entries]]
            row_idx = offset + entries[1]
            stats = weights[entries] * (1 + 1j * targets[row_idx])
            left_sums = left_sums + binned.left_sums(
                histogram_idx, row_idx, stats, is_growing.sum()
            )
        return left_sums.ravel()

    def split_level(fit: Mapping[str, Any], histograms: np.ndarray) -> dict:
        (profile, (*previous_rounds, trees)), fit_candidates = deserialize_model(
            fit
        ), select_candidates(candidates, fit)
        growing_nodes = np.flatnonzero(trees.feature == GROWING)
        left_sums = histograms.reshape(2, len(growing_nodes), -1)
        best_splits, child_stats = find_best_splits(
            left_sums, learner.min_leaf_rows, learner.penalty
        )
        within_task_limit = child_stats[0] * fit["length"] <= max_cells_per_task
        child_types = np.where(has_branches & within_task_limit, BRANCH, GROWING)
        if trees.depths()[-1] + 1 == learner.depth_for(fit_candidates):
            child_types = LEAF
        values = compute_node_values(left_sums[:, :, 0], learner.penalty, profile.mean)
        split_nodes = profile.splits(features, fit["vocabulary"]).trees(
            [best_splits], [values]
        )
        for column, update in zip(trees, split_nodes):
            column[growing_nodes] = update
        child_nodes = make_unsplit_nodes(
            child_types, compute_node_values(child_stats, learner.penalty)
        )
        rounds = [*previous_rounds, Trees(*map(np.append, trees, child_nodes))]
        if GROWING not in child_nodes.feature:
            next_round_sizes = learner.round_sizes(fit_candidates)[len(rounds) :][:1]
            rounds += [
                make_unsplit_nodes(GROWING, np.zeros(size)) for size in next_round_sizes
            ]
        return {"rounds": rounds, "done": GROWING not in rounds[-1].feature}

    return iterate_until_done(
        _with_profiles(fits, learner, candidates),
        compute_histograms,
        split_level,
        num_tasks,
    )


def _reshard_for_forest(fits: EncodedFits) -> EncodedFits:
    """Reduce the shard size for operations that replicate each row once per tree."""
    num_trees_sql = "size(get(rounds, 0).feature) - 2 * size(filter(get(rounds, 0).feature, x -> x >= 0))"
    return fits.sharded_for(copies=F.expr(num_trees_sql))


def _get_branch_entries(
    top_levels: Trees, codes: np.ndarray, sample_mask: np.ndarray | bool = True
) -> tuple[tuple, dict]:
    """Return the (tree, row) indices that reach a branch, and their input columns for it."""
    nodes = top_levels.descend(codes)
    tree_idx, row_idx = np.nonzero((top_levels.feature[nodes] == BRANCH) & sample_mask)
    branch_ids = nodes[tree_idx, row_idx]
    columns = {
        "branch": branch_ids,
        "depth": top_levels.depths()[branch_ids],
        "codes": from_matrix(codes[row_idx]),
    }
    return (tree_idx, row_idx), columns


def _levels_left(max_depth: int | None, entries: pa.Table) -> int | None:
    return (
        None if max_depth is None else max(max_depth - entries["depth"][0].as_py(), 0)
    )


def grow_branches(
    partial_models: EncodedFits,
    learner: Forest,
    candidates: Sequence[Candidate],
    num_tasks: int,
) -> DataFrame:
    """Train the subtree for each fit and ``branch``, returned as the only element of ``rounds``."""
    key = [*partial_models.key, "branch"]
    ordered_mask = ordered_feature_mask(partial_models.features)

    def route_to_branches(shard: Examples) -> dict:
        profile, (top_levels,) = deserialize_model(shard.fit)
        weights = learner.weights(shard, range(top_levels.roots))
        entries, columns = _get_branch_entries(
            top_levels, profile.codes(shard), weights > 0
        )
        max_depths = pa.repeat(
            learner.depth_for(select_candidates(candidates, shard.fit)), len(entries[1])
        )
        labels = learner.targets(shard, profile)[entries[1]]
        return {
            **columns,
            "max_depth": max_depths,
            "weight": weights[entries],
            "label": labels,
        }

    def grow_subtree(entries: pa.Table, fit: Mapping[str, Any]) -> dict:
        codes = to_matrix(entries["codes"].combine_chunks())
        binned = BinnedRows(codes, Splits.of(codes.max(axis=0) + 1, ordered_mask))
        labels = entries["label"].to_numpy()
        weights = entries["weight"].to_numpy()
        tree = binned.grow(
            labels, weights[None], _levels_left(fit["max_depth"], entries)
        )
        return {"rounds": [[tree]]}

    entry_fields = "branch int, depth int, codes array<int>, max_depth int, weight double, label double"
    entries_df = apply_per_part(
        _reshard_for_forest(partial_models)
        .where("NOT is_holdout")
        .in_shards(num_tasks),
        route_to_branches,
        entry_fields,
    )
    return apply_per_group(
        entries_df.repartition(num_tasks, *key), None, key, grow_subtree, ROUNDS_FIELD
    )


def _score_whole_forests(
    models: EncodedFits,
    branches_df: DataFrame,
    learner: Forest,
    candidates: Sequence[Candidate],
) -> DataFrame:
    """Score each shard with a copy of the full forest to avoid replicating rows per tree."""
    shards, key = models.in_shards(), list(models.key)
    trees_df = branches_df.join(shards.encoders.select(*shards.key), key)

    def score_shard(shard: Examples, branches: pa.Table) -> dict:
        if errors := branches["error"].drop_null().to_pylist():
            raise ArithmeticError(max(errors))
        profile = FitProfile(**shard.fit["profile"])
        fit_candidates = select_candidates(candidates, shard.fit)
        sorted_trees = (
            branches["rounds"][idx][0]
            for idx in branches["branch"].to_numpy().argsort()
        )
        rounds = (
            Trees(*(tree[name].values.to_numpy() for name in Trees._fields))
            for tree in sorted_trees
        )
        predictions = learner.predict(
            rounds, profile, profile.codes(shard), fit_candidates
        )
        return {**shard.identity(), "predictions": from_matrix(predictions)}

    return apply_per_part_cogrouped(
        shards, trees_df, score_shard, PREDICTION_FIELDS
    ).drop("shard")


def score_trees(
    models: EncodedFits,
    branches_df: DataFrame | None,
    learner: Forest | Boosting,
    candidates: Sequence[Candidate],
) -> DataFrame:
    """Return ``predictions`` per row, adding any branch corrections to the top levels' output."""

    def score_top_levels(shard: Examples) -> dict:
        (profile, rounds), fit_candidates = deserialize_model(
            shard.fit
        ), select_candidates(candidates, shard.fit)
        predictions = learner.predict(
            iter(rounds), profile, profile.codes(shard), fit_candidates
        )
        return {**shard.identity(), "predictions": from_matrix(predictions)}

    def route_to_branches(shard: Examples) -> dict:
        profile, (top_levels,) = deserialize_model(shard.fit)
        (tree_idx, row_idx), columns = _get_branch_entries(
            top_levels, profile.codes(shard)
        )
        candidate_ids = pa.repeat(shard.fit.get("candidate"), len(row_idx))
        id_columns = {
            name: column.take(row_idx) for name, column in shard.identity().items()
        }
        return {**columns, **id_columns, "tree": tree_idx, "candidate": candidate_ids}

    def compute_corrections(entries: pa.Table, branch: Mapping[str, Any]) -> dict:
        tree = Trees.of(branch["rounds"][0])
        codes = to_matrix(entries["codes"].combine_chunks())
        (first_entry,) = entries.select(["tree", "candidate"]).slice(0, 1).to_pylist()
        corrections = [
            (
                tree.value[
                    tree.descend(codes, _levels_left(candidate.max_depth, entries))
                ]
                - tree.value[0]
            )
            * ((first_entry["tree"] < candidate.trees) / candidate.trees)
            for candidate in select_candidates(candidates, first_entry)
        ]
        id_columns = {name: entries[name] for name in (*ROW_ORDER, "actual")}
        return {**id_columns, "predictions": from_matrix(np.vstack(corrections).T)}

    if branches_df is None:
        return apply_per_part(
            models.in_shards(), score_top_levels, PREDICTION_FIELDS
        ).drop("shard")
    whole_forests = replace(
        models, encoders=models.encoders.where(_SCORE_AS_WHOLE_FOREST)
    )
    models = replace(
        models, encoders=models.encoders.where(f"NOT {_SCORE_AS_WHOLE_FOREST}")
    )
    whole_forest_scores_df = _score_whole_forests(
        whole_forests, branches_df, learner, candidates
    )
    if models.encoders.isEmpty():
        return whole_forest_scores_df
    shards = _reshard_for_forest(models).in_shards()
    key = list(models.key)
    entry_fields = f"branch int, depth int, codes array<int>, {ROW_FIELDS}, tree int, candidate int"
    entries_df = apply_per_part(shards, route_to_branches, entry_fields).where(
        "error IS NULL"
    )
    branches_df = branches_df.join(models.encoders.select(*key), key, "left_semi")
    corrections_df = apply_per_group(
        entries_df,
        branches_df,
        [*key, "branch"],
        compute_corrections,
        PREDICTION_FIELDS,
    )
    partial_scores_df = (
        apply_per_part(shards, score_top_levels, PREDICTION_FIELDS)
        .drop("shard")
        .union(corrections_df.drop("branch"))
    )
    sum_sql = "transform(get(parts, 0), (x, n) -> reduce(parts, 0D, (sum, part) -> sum + part[n]))"
    branch_errors_df = branches_df.groupBy(*key).agg(
        F.max("error").alias("branch_error")
    )
    return (
        partial_scores_df.groupBy(*key, *ROW_ORDER, "actual")
        .agg(
            F.collect_list("predictions").alias("parts"),
            F.max("seconds").alias("seconds"),
            F.max("error").alias("error"),
        )
        .join(models.encoders.select(*key, "profile.lowest", "profile.highest"), key)
        .join(branch_errors_df, key, "left")
        .selectExpr(
            *key,
            *ROW_ORDER,
            "actual",
            f"transform({sum_sql}, x -> least(greatest(x, lowest), highest)) AS predictions",
            "seconds",
            "coalesce(error, branch_error) AS error",
        )
        .union(whole_forest_scores_df)
    )
