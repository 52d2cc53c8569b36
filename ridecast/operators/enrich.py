"""Weather, event and calendar features.

Features are computed once per distinct date, then added to the panel with a single join.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.columns import FEATURE_COLUMNS, MEASURES, TEAMS, WEATHER, WEATHER_NAMES
from ridecast.functions.aggregates import IQR_FACTOR
from ridecast.functions.dates import date_parts
from ridecast.functions.names import team_name
from ridecast.operators.outliers import aggregate_network_totals, find_normal_dates
from ridecast.sources.tables import Calendars
from ridecast.storage.workspace import materialize

# Normalized team name -> flag column name.
TEAM_COLUMNS: Mapping[str, str] = {team: team for team in TEAMS}


def weather_by_date(weather: DataFrame) -> DataFrame:
    """Deduplicate weather to one ``reading`` per date, with a ``rows`` count and ``conflict`` flag.

    NaN and infinite values are treated as null, and nulls compare as equal.
    """
    finite_exprs = (
        f"IF(abs({x}) < double('inf'), {x}, NULL) AS {WEATHER_NAMES[x]}"
        for x in MEASURES
    )
    return (
        weather.where("datetime IS NOT NULL")
        .selectExpr("datetime AS date", f"struct({', '.join(finite_exprs)}) AS values")
        .groupBy("date")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("min(values) AS reading"),
            F.expr("min(values) != max(values) AS conflict"),
        )
    )


def weather_conflicts(weather: DataFrame) -> DataFrame:
    """Return the dates with conflicting weather rows, whose weather features are left null."""
    return weather_by_date(weather).where("conflict").select("date", "rows")


def join_weather(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the six weather columns, which are null for missing or conflicting readings."""
    readings = (
        weather_by_date(weather).where("NOT conflict").select("date", "reading.*")
    )
    return days.join(readings, "date", "left")


def flag_school_days(days: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``schools_open``: 1 if the date falls within any school term, bounds inclusive.

    Terms are exploded by year, which turns the range check into a hash join and keeps even an
    open-ended term small. Segments with the same start date are reduced to the longest one, so a
    year has at most one segment per day.
    """
    term_segments = (
        terms.where("start_date <= end_date")
        .selectExpr(
            "*", "explode(sequence(year(start_date), year(end_date))) AS term_year"
        )
        .groupBy(
            "term_year",
            F.expr("greatest(start_date, make_date(term_year, 1, 1)) AS opens"),
        )
        .agg(F.expr("max(end_date) AS closes"))
    )
    date = F.col("date").outer()
    bounds = (F.col("opens"), F.col("closes"))
    in_term = term_segments.where(
        (F.year(date) == F.col("term_year")) & date.between(*bounds)
    ).exists()
    return days.withColumn("schools_open", in_term.cast("int"))


def home_matches(football: DataFrame) -> DataFrame:
    """Return the ``date`` and normalized home ``team`` of each match with a non-null home team."""
    return football.where("home IS NOT NULL").select(
        "date", team_name("home").alias("team")
    )


def flag_events(
    days: DataFrame, calendars: Calendars, teams: Mapping[str, str] = TEAM_COLUMNS
) -> DataFrame:
    """Add 0/1 columns for holidays, each team's home matches, school terms and Ramadan."""
    events = (
        home_matches(calendars.football)
        .selectExpr("date", "'football' AS calendar", "team")
        .union(calendars.holidays.selectExpr("date", "'holidays'", "NULL"))
        .union(calendars.ramadan.selectExpr("date", "'ramadan'", "NULL"))
    )
    flag_conditions = {
        "is_bank_holiday": F.expr("calendar = 'holidays'"),
        **{column: F.expr("team") == team for team, column in teams.items()},
        "is_ramadan": F.expr("calendar = 'ramadan'"),
    }
    event_flags = (
        events.withColumns(flag_conditions)
        .groupBy("date")
        .agg(
            *(
                F.expr(f"max(CAST(`{flag}` AS INT)) AS `{flag}`")
                for flag in flag_conditions
            )
        )
    )
    flagged = days.join(event_flags, "date", "left").fillna(0, list(flag_conditions))
    return flag_school_days(flagged, calendars.school)


def day_features(
    days: DataFrame,
    weather: DataFrame,
    calendars: Calendars,
    teams: Mapping[str, str] = TEAM_COLUMNS,
) -> DataFrame:
    """Add every date-level feature to a table of distinct dates."""
    return join_weather(flag_events(days, calendars, teams), weather).select(
        *days.columns,
        *WEATHER,
        "is_bank_holiday",
        *teams.values(),
        "schools_open",
        "is_ramadan",
        *(part.alias(name) for name, part in date_parts().items()),
    )


def build_normal_day_features(
    df: DataFrame,
    weather: DataFrame,
    calendars: Calendars,
    teams: Mapping[str, str] = TEAM_COLUMNS,
    iqr_factor: float = IQR_FACTOR,
) -> DataFrame:
    """Materialize date-level features, excluding dates whose network total is a low outlier."""
    days = find_normal_dates(aggregate_network_totals(df), iqr_factor)
    return materialize(day_features(days, weather, calendars, teams))


def build_features(
    panel: DataFrame,
    weather: DataFrame,
    calendars: Calendars,
    teams: Mapping[str, str] = TEAM_COLUMNS,
    iqr_factor: float = IQR_FACTOR,
) -> DataFrame:
    """Build the feature table, using one join to drop low-outlier dates and enrich the rest.

    The panel is read twice, so materialize it first.
    """
    return panel.join(
        build_normal_day_features(panel, weather, calendars, teams, iqr_factor), "date"
    )


def enrich_all_dates(
    df: DataFrame, weather: DataFrame, calendars: Calendars
) -> DataFrame:
    """Add the date-level features to every row, including those on low-outlier dates."""
    days = day_features(df.select("date").distinct(), weather, calendars)
    return df.join(materialize(days), "date")


def build_features_with_station_weather(
    panel: DataFrame, station_weather: DataFrame, calendars: Calendars
) -> DataFrame:
    """Build the feature table using weather data with one row per ``station`` and ``datetime``."""
    days = flag_events(
        find_normal_dates(aggregate_network_totals(panel)), calendars
    ).withColumns(date_parts())
    readings = station_weather.withColumnsRenamed({"datetime": "date", **WEATHER_NAMES})
    return (
        panel.join(materialize(days), "date")
        .join(readings, ["station", "date"], "left")
        .select(*FEATURE_COLUMNS)
    )


def home_flags_by_team(days: DataFrame, football: DataFrame) -> DataFrame:
    """Return one row with an ``is_home`` flag per date and home team in the schedule.

    The number of dates is bounded by the calendar, so they are collected into a single array and
    exploded per team. The teams stay distributed.
    """
    matches = home_matches(football)
    all_dates = days.agg(F.collect_set("date")).scalar()
    team_dates = (
        matches.select("team")
        .distinct()
        .withColumn("dates", all_dates)
        .select(F.explode("dates").alias("date"), "team")
    )
    home_flags = matches.distinct().withColumn("is_home", F.lit(1))
    return team_dates.join(home_flags, ["date", "team"], "left").fillna(0, ["is_home"])


def discover_teams(football: DataFrame) -> dict[str, str]:
    """A flag column for every home team, as many as ``spark.sql.pivotMaxValues`` allows."""
    return team_columns(
        sorted(home_matches(football).groupBy().pivot("team").count().columns)
    )


def team_columns(teams: Sequence[str]) -> dict[str, str]:
    """Map normalized team names to unique, sanitized column names that collide with no feature."""
    used_names = set(FEATURE_COLUMNS) - set(TEAMS)
    columns = {}
    for team in teams:
        column = re.sub(r"[^a-z0-9]", "_", team)
        while column in used_names or not column[:1].isalpha():
            column = f"home_{column}"
        used_names.add(column)
        columns[team] = column
    return columns
