"""K-means clustering of patients by their blood counts."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
)

from labstrata.clinical.observations import (
    blood_count_mean_exprs,
    filter_blood_count_exams,
)
from labstrata.hospital import PATIENT_ID
from labstrata.models.store import StoredModel
from labstrata.sources.scratch import materialize

ANALYTES = ("hemoglobina", "hematocrito", "leucocitos", "neutrofilos")

# k-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LabProfileModel(StoredModel):
    """K-means centroids over standardized, log-transformed analyte values.

    Attributes:
        scaling: mean and standard deviation of the logarithm of each non-constant analyte.
        centres: the centroids, each with one coordinate per analyte in `scaling`.
    """

    scaling: dict[str, list[float]]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, clusters: int, seed: int = 0
    ) -> "LabProfileModel":
        """Fit the feature scaling and at most `clusters` centroids."""
        summary = profiles.agg(
            *(
                array(avg(log(name)), stddev_pop(log(name))).alias(name)
                for name in ANALYTES
            ),
            array(*(F.min(name) < F.max(name) for name in ANALYTES)).alias("varies"),
        ).first()
        scaling = {
            name: summary[name]
            for name, has_variance in zip(ANALYTES, summary.varies)
            if has_variance
        }
        if not scaling:
            return cls({}, [[]])
        features = profiles.select(
            array_to_vector(array(*_standardized_features(scaling))).alias("features")
        )
        model = KMeans(
            k=clusters, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS
        ).fit(features)
        return cls(
            scaling, sorted(centroid.tolist() for centroid in model.clusterCenters())
        )

    def cluster(self) -> Column:
        """Return the index of the nearest centroid, computed from the analyte columns."""
        features = _standardized_features(self.scaling)
        distances = array(
            *(
                sum(((x - c) ** 2 for x, c in zip(features, centroid)), lit(0.0))
                for centroid in self.centres
            )
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def build_patient_profiles(exams: DataFrame) -> DataFrame:
    """Average each analyte's positive values per patient, dropping patients missing any analyte."""
    blood_counts = filter_blood_count_exams(exams, ANALYTES).filter(col("value") > 0)
    return (
        blood_counts.groupBy(PATIENT_ID).agg(*blood_count_mean_exprs(ANALYTES)).dropna()
    )


def cluster_patients(exams: DataFrame, folder: str, clusters: int = 5) -> DataFrame:
    """Fit and save the model, then assign each patient to the nearest `cluster`."""
    profiles = materialize(build_patient_profiles(exams))
    model = LabProfileModel.fit(profiles, clusters)
    model.save(exams.sparkSession, folder)
    return profiles.withColumn("cluster", model.cluster())


def _standardized_features(scaling: dict[str, list[float]]) -> list[Column]:
    return [(log(name) - mean) / stddev for name, (mean, stddev) in scaling.items()]
