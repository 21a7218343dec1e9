"""Estimate the fine-particle (PM2.5) level of a station report from its other pollutants."""

import sys
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_non_negative
from tillstream.models.saved import SavedModel
from tillstream.operators.air_readings import MICROGRAMS
from tillstream.storage import checkpoint_dataframe

GASES = ("no2", "so2", "o3", "co")
POLLUTANTS = ("pm10", "pm25", *GASES)

# L2 regularization strength, for features and a label with unit variance.
_RIDGE_PENALTY = 0.0025


def _level(pollutant: str) -> Column:
    valid_measurements = F.filter(
        "measurements",
        lambda m: (m.pollutant == pollutant)
        & (m.unit == MICROGRAMS)
        & is_non_negative(m.reading),
    )
    count = F.array_size(valid_measurements)
    return F.when(
        count > 0,
        F.aggregate(
            valid_measurements, F.lit(0.0), lambda acc, m: acc + m.reading / count
        ),
    )


def average_pollutant_levels(reports: DataFrame) -> DataFrame:
    """Return the mean valid reading of each pollutant as ``<pollutant>_level``, for reports that have PM10."""
    levels = [_level(pollutant).alias(f"{pollutant}_level") for pollutant in POLLUTANTS]
    return reports.select("report_id", *levels).where("pm10_level IS NOT NULL")


def _scaled_level(pollutant: str, scales: dict[str, float]) -> Column:
    return F.zeroifnull(F.col(f"{pollutant}_level")) / scales[pollutant]


def _build_features(scales: dict[str, float]) -> dict[str, Column]:
    """Build the feature columns. Few stations measure every gas, so nulls become 0 and set a missing indicator."""
    levels = {
        pollutant: _scaled_level(pollutant, scales) for pollutant in ("pm10", *GASES)
    }
    return levels | {
        f"no_{gas}": F.col(f"{gas}_level").isNull().cast("double") for gas in GASES
    }


@dataclass(frozen=True)
class FineParticleModel(SavedModel):
    """Ridge regression on the output of :func:`average_pollutant_levels`.

    Levels are divided by ``scales``, the maximum values seen in training. This prevents overflow
    and makes the fit independent of the unit.
    """

    intercept: float
    weights: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, levels: DataFrame) -> Self:
        """Train on the reports that have a PM2.5 level. If there are none, the model predicts 0."""
        labelled_df = checkpoint_dataframe(levels.where("pm25_level IS NOT NULL"))
        max_levels = labelled_df.select(
            [F.max(f"{pollutant}_level") for pollutant in POLLUTANTS]
        ).first()
        scales = {
            pollutant: level or 1.0 for pollutant, level in zip(POLLUTANTS, max_levels)
        }
        features = _build_features(scales)
        training_df = labelled_df.select(
            array_to_vector(F.array(*features.values())).alias("features"),
            _scaled_level("pm25", scales).alias("label"),
        )
        mean, stddev = training_df.select(F.avg("label"), F.stddev_pop("label")).first()
        if not stddev:
            return cls(mean or 0.0, dict.fromkeys(features, 0.0), scales)
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY * stddev).fit(
            training_df
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist())),
            scales,
        )

    def score(self, levels: DataFrame) -> DataFrame:
        """Return each report's measured PM levels with a finite, non-negative ``pm25_estimate``."""
        terms = (
            self.weights[name] * feature
            for name, feature in _build_features(self.scales).items()
        )
        estimate = F.nanvl(
            (self.intercept + sum(terms)) * self.scales["pm25"], F.lit(0.0)
        )
        clamped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(sys.float_info.max))
        return levels.select(
            "report_id", "pm10_level", "pm25_level", clamped.alias("pm25_estimate")
        )
