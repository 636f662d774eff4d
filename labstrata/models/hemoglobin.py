"""Hemoglobin imputation from other red-cell measurements taken on the same day."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, percentile_approx, try_divide, when

from labstrata.clinical.observations import COLLECTION_DATE, build_blood_panels
from labstrata.hospital import PATIENT_ID
from labstrata.models.store import StoredModel
from labstrata.sources.scratch import materialize

# Two estimates are inconsistent if they differ by more than this fraction of the median hemoglobin.
MAX_DISAGREEMENT = 0.3


@dataclass(frozen=True)
class HemoglobinModel(StoredModel):
    """A weighted average of two ratio estimates. The defaults follow hematology's rule of three.

    Attributes:
        per_hematocrit, per_erythrocyte: median hemoglobin per unit of each measurement.
        typical: median hemoglobin; if the estimates disagree, the one closer to it is used.
        erythrocyte_weight: weight of the erythrocyte estimate when the two agree.
    """

    per_hematocrit: float = 1 / 3
    per_erythrocyte: float = 3.0
    typical: float = 13.5
    erythrocyte_weight: float = 0.0

    @classmethod
    def fit(cls, panels: DataFrame) -> "HemoglobinModel":
        """Fit the ratios as medians, which are robust to data entry errors, then fit the weight
        by least squares on the days when all three measurements agree."""
        medians = panels.agg(
            *(
                percentile_approx(value, 0.5).alias(name)
                for name, value in {
                    "per_hematocrit": try_divide("hemoglobina", "hematocrito"),
                    "per_erythrocyte": try_divide("hemoglobina", "eritrocitos"),
                    "typical": col("hemoglobina"),
                }.items()
            )
        ).first()
        model = cls(
            **{
                name: value
                for name, value in medians.asDict().items()
                if value is not None
            }
        )
        from_hematocrit, from_erythrocytes = model._estimates()
        residual = col("hemoglobina") - from_hematocrit
        diff = from_erythrocytes - from_hematocrit
        consistent_panels = panels.filter(
            model._is_small(residual) & model._is_small(diff)
        )
        weight = consistent_panels.agg(
            try_divide(F.sum(residual * diff), F.sum(diff * diff))
        ).first()[0]
        return replace(model, erythrocyte_weight=min(max(weight or 0.0, 0.0), 1.0))

    def estimate(self) -> Column:
        """Estimate hemoglobin from `hematocrito` and `eritrocitos`, one of which may be null."""
        from_hematocrit, from_erythrocytes = self._estimates()
        diff = from_erythrocytes - from_hematocrit
        erythrocytes_closer = F.abs(from_erythrocytes - self.typical) < F.abs(
            from_hematocrit - self.typical
        )
        return (
            when(self._is_small(diff), from_hematocrit + self.erythrocyte_weight * diff)
            .when(erythrocytes_closer, from_erythrocytes)
            .otherwise(coalesce(from_hematocrit, from_erythrocytes))
        )

    def _estimates(self) -> tuple[Column, Column]:
        return (
            col("hematocrito") * self.per_hematocrit,
            col("eritrocitos") * self.per_erythrocyte,
        )

    def _is_small(self, difference: Column) -> Column:
        return F.abs(difference) <= MAX_DISAGREEMENT * abs(self.typical)


def impute_hemoglobin(exams: DataFrame, learn_before: date, folder: str) -> DataFrame:
    """Train on the days before `learn_before`, save the model, and impute missing values on all days."""
    panels = build_blood_panels(exams, ["hemoglobina", "hematocrito", "eritrocitos"])
    panels = materialize(
        panels.dropna(how="all", subset=["hematocrito", "eritrocitos"])
    )
    model = HemoglobinModel.fit(panels.filter(col(COLLECTION_DATE) < learn_before))
    model.save(exams.sparkSession, folder)
    return panels.select(
        PATIENT_ID,
        COLLECTION_DATE,
        col("hemoglobina").alias("observed"),
        model.estimate().alias("estimate"),
    ).withColumn("filled", coalesce("observed", "estimate"))
