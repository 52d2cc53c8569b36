"""Run configuration for building the feature table and selecting model features."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from ridecast.columns import (
    ALL_FEATURES,
    FEATURE_COLUMNS,
    PRODUCTS,
    TEAMS,
    WEATHER,
    FeatureSet,
)
from ridecast.functions.aggregates import IQR_FACTOR
from ridecast.functions.names import ENTRANCE_WORDS
from ridecast.schemas import InputError

# Columns that backtests add alongside the features; team columns must not collide with them.
_RESERVED_COLUMNS = frozenset("""
    actual bucket candidate error fold holdout_rows holdout_start is_holdout length model place
    predicted row_hash run_id seconds seed shard shards shared subset tally test_size train_rows
    """.split())


@dataclass(frozen=True)
class RunOptions:
    """Feature options for a run.

    ``teams`` must hold normalized names. If ``numeric`` is None, models use all weather features
    and event flags.
    """

    entrance_words: Sequence[str] = ENTRANCE_WORDS
    products: Sequence[str] = PRODUCTS
    iqr_factor: float = IQR_FACTOR
    teams: Sequence[str] = TEAMS
    numeric: Sequence[str] | None = None
    categorical: Sequence[str] = ALL_FEATURES.categorical

    def __post_init__(self) -> None:
        used_names = {*FEATURE_COLUMNS, *_RESERVED_COLUMNS} - set(TEAMS)
        for team, column in self.team_columns.items():
            if column in used_names:
                raise InputError(f"Team {team!r} is named like another column")
            used_names.add(column)
        unknown = set(self.features.numeric) - set(self._all_numeric)
        if unknown := unknown | set(self.categorical) - set(ALL_FEATURES.categorical):
            raise InputError(f"Unknown features: {', '.join(sorted(unknown))}")

    @property
    def team_columns(self) -> dict[str, str]:
        """Map each team to its flag column name, which is also its feature name."""
        slugs = {team: re.sub(r"[^a-z0-9]", "_", team) for team in self.teams}
        return {
            team: slug if slug[:1].isalpha() else f"home_{slug}"
            for team, slug in slugs.items()
        }

    @property
    def _all_numeric(self) -> tuple[str, ...]:
        team_cols = self.team_columns.values()
        return (*WEATHER, "is_bank_holiday", *team_cols, "schools_open", "is_ramadan")

    @property
    def features(self) -> FeatureSet:
        numeric = self._all_numeric if self.numeric is None else self.numeric
        return FeatureSet(
            tuple(dict.fromkeys(numeric)), tuple(dict.fromkeys(self.categorical))
        )


DEFAULT_OPTIONS = RunOptions()
