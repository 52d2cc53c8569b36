"""Column names and domain values shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

ENTRANCE = "station_poi_desc_cd"
PASSAGES = "number_of_passage"

FARE = ("transfer_type", "transaction_type_desc", "product_kind")
ENTRANCE_KEY = ("transition_date", *FARE, ENTRANCE)
PANEL_KEY = ("date", *FARE, "station")
PANEL_COLUMNS = (*PANEL_KEY, PASSAGES)

# Sort order within a station. Determines fold boundaries and breaks ties between neighbours.
ROW_ORDER = ("date", *FARE)

# Passenger fare products. Staff passes and similar products are excluded from forecasts.
PRODUCTS = ("INDIRIMLI1", "INDIRIMLI2", "TAM", "UCRETSIZ")

# Normalized names of the teams that have a home-match feature column.
TEAMS = ("fenerbahce", "besiktas", "galatasaray")

# Weather measures: input column name -> feature column name.
WEATHER_NAMES = {
    "precip": "precip",
    "wind_spd": "wind_spd",
    "temp": "temperature",
    "rh": "relative_humidity",
    "clouds": "clouds",
    "snow": "snow",
}
MEASURES = tuple(WEATHER_NAMES)
WEATHER = tuple(WEATHER_NAMES.values())

FLAGS = ("is_bank_holiday", *TEAMS, "schools_open", "is_ramadan")
DATE_PARTS = ("day_of_week", "month", "year")
FEATURE_COLUMNS = (*PANEL_COLUMNS, *WEATHER, *FLAGS, *DATE_PARTS)


@dataclass(frozen=True)
class FeatureSet:
    """Feature table columns used to train a model.

    Each feature is either a fare attribute or a station-day attribute. All numeric features are
    at the station-day level.
    """

    numeric: tuple[str, ...] = (*WEATHER, *FLAGS)
    categorical: tuple[str, ...] = (*DATE_PARTS, *FARE, "station")

    def __post_init__(self) -> None:
        if not self.numeric or not self.categorical:
            raise ValueError(
                "A model needs at least one numeric and one categorical feature"
            )

    @property
    def of_fare(self) -> tuple[str, ...]:
        """The categorical features that describe the fare."""
        return tuple(name for name in self.categorical if name in FARE)

    @property
    def of_day(self) -> tuple[str, ...]:
        """The categorical features shared by all rows with the same station and date."""
        return tuple(name for name in self.categorical if name not in FARE)


ALL_FEATURES = FeatureSet()
