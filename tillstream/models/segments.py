"""Customer segmentation with k-means on log-transformed, standardised purchase features."""

import sys
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.models.saved import SavedModel

FEATURES = ("line_count", "avg_quantity", "sales_amount")

_SEEDS = range(5)
# k-means can converge to a poor local optimum. Try more seeds while the unexplained variance ratio exceeds this.
_SILHOUETTE_THRESHOLD = 0.3
# A smaller standard deviation is treated as floating-point noise on a constant feature.
_EPSILON = 1e-12


def _log_features() -> list[Column]:
    return [F.log(F.least(F.col(name), F.lit(sys.float_info.max))) for name in FEATURES]


@dataclass(frozen=True)
class SegmentModel(SavedModel):
    """Scales features as ``(log(feature) - mean) * factor`` and uses the nearest centroid's index as the segment."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, num_segments: int = 4) -> Self:
        """Train on one row per customer. ``profiles`` is scanned several times, so persist it first."""
        log_features = _log_features()
        num_customers, means, stddevs = profiles.select(
            F.count("*"),
            F.array(*[F.zeroifnull(F.avg(feature)) for feature in log_features]),
            F.array(*[F.zeroifnull(F.stddev_pop(feature)) for feature in log_features]),
        ).first()
        factors = [1 / stddev if stddev > _EPSILON else 0.0 for stddev in stddevs]
        base_model = cls(means, factors, centres=[[0.0] * len(FEATURES)])
        total_sum_of_squares = num_customers * sum(factor > 0 for factor in factors)
        if not total_sum_of_squares:
            return base_model

        training_df = profiles.select(
            array_to_vector(F.array(*base_model._point())).alias("features")
        )
        models = []
        for seed in _SEEDS:
            models.append(
                KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(training_df)
            )
            if (
                models[-1].summary.trainingCost
                <= _SILHOUETTE_THRESHOLD * total_sum_of_squares
            ):
                break
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return replace(
            base_model,
            centres=sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a ``segment`` column for known or unseen customers, in a batch or streaming DataFrame."""
        point = self._point()
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )
        return profiles.withColumn(
            "segment",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )

    def _point(self) -> list[Column]:
        return [
            (feature - mean) * factor
            for feature, mean, factor in zip(_log_features(), self.means, self.factors)
        ]
