"""An additive model with one effect per factor level, such as a truck, mechanic or route ID.

The number of effects grows with the number of IDs, so they are stored in a table rather than an in-memory vector.
Factors are fitted sequentially, with one aggregation each: a level's effect is the difference between its observed
mean and the mean predicted by the preceding factors. Effects of rare levels shrink toward 0, and unseen levels get 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.skew import splittable
from haulhouse.sources.layer import Layer, TablePart
from haulhouse.sources.schema import Field, table
from haulhouse.sources.scratch import materialize_with_metrics

# Each factor's effects are stored as one table part. The overall mean is stored in the layer's metadata (`marks`).
EFFECTS = table(
    "effects",
    Field("factor", "string"),
    Field("level", "bigint"),
    Field("effect", "double"),
    key_width=2,
)


@dataclass(frozen=True)
class Family:
    """A link function (`score`) and its inverse (`mean`), which define the scale on which effects are additive."""

    score: Callable[[Column], Column]
    mean: Callable[[Column], Column]


def _log_odds(share: Column) -> Column:
    """Compute the logit, adding an epsilon to keep it finite when `share` is 0 or 1."""
    return F.ln((share + 1e-9) / (1 - share + 1e-9))


LINEAR = Family(score=lambda mean: mean, mean=lambda score: score)
LOGISTIC = Family(score=_log_odds, mean=lambda score: 1 / (1 + F.exp(-score)))


def aggregate_labels(examples: DataFrame, label: Column, *keys: str) -> DataFrame:
    """Compute the sufficient statistics for fitting: the row count (`rows`) and label sum (`total`) per key."""
    return examples.groupBy(*keys).agg(
        F.sum(label).alias("total"), F.count("*").alias("rows")
    )


@dataclass(frozen=True)
class EffectsModel:
    """An additive model over integer `factors`, ordered from coarsest to finest.

    `prior_rows` controls shrinkage: each level gets that many pseudo-observations at its expected mean.
    """

    family: Family
    factors: tuple[str, ...]
    prior_rows: int

    def fit(self, label_stats: DataFrame, layer: Layer) -> None:
        """Fit the model on aggregated labels and save it to `layer`, replacing any existing model."""
        train_df = label_stats.select(*self.factors, "total", "rows")
        train_df, totals = materialize_with_metrics(
            train_df, "training", total=F.sum("total"), rows=F.sum("rows")
        )
        overall_mean = totals["total"] / totals["rows"] if totals["rows"] else None
        expected = F.sum(F.col("rows") * F.col("prediction")) / F.sum("rows")
        observed = (F.sum("total") + expected * self.prior_rows) / (
            F.sum("rows") + self.prior_rows
        )
        parts: list[TablePart] = []
        for factor in self.factors:
            effects = (
                self._predict(
                    train_df.dropna(subset=factor), layer, parts, overall_mean
                )
                .groupBy(F.lit(factor).alias("factor"), F.col(factor).alias("level"))
                .agg(
                    (self.family.score(observed) - self.family.score(expected)).alias(
                        "effect"
                    )
                )
            )
            parts.append(layer.stage(EFFECTS, EFFECTS.conform(effects), factor))
        layer.publish(parts, layer.parts(EFFECTS), overall_mean=overall_mean)

    def predict(self, df: DataFrame, layer: Layer) -> DataFrame:
        """Add a `prediction` column using the saved model. Predictions are null if the training data was empty."""
        return self._predict(
            df, layer, layer.parts(EFFECTS), layer.marks.get("overall_mean")
        )

    def _predict(
        self,
        df: DataFrame,
        layer: Layer,
        parts: list[TablePart],
        overall_mean: float | None,
    ) -> DataFrame:
        joined = splittable(df)
        score = self.family.score(F.lit(overall_mean).cast("double"))
        for part in parts:
            effects = layer.read(EFFECTS, [part]).selectExpr(
                f"level AS {part.name}", f"effect AS _{part.name}"
            )
            joined = joined.join(effects, part.name, "left")
            score += F.expr(f"coalesce(_{part.name}, 0)")
        return joined.select(*df.columns, self.family.mean(score).alias("prediction"))
