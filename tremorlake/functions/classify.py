"""Scales for bucketing depths and magnitudes into labelled categories."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tremorlake.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class BucketScale:
    """Labelled buckets defined by strictly increasing edges, with inclusive lower bounds."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("a scale needs one label more than it has edges")
        if list(self.edges) != sorted(set(self.edges)):
            raise ValueError("the edges of a scale must rise strictly")

    def label(self, value: ColumnOrName, if_null: str | None = None) -> Column:
        """Return the label of the bucket containing `value`, or `if_null` for nulls."""
        value = as_column(value)
        label_expr = when(value.isNull(), lit(if_null))
        for edge, label in zip(self.edges, self.labels):
            label_expr = label_expr.when(value < edge, label)
        return label_expr.otherwise(self.labels[-1])


# Hypocentre depth in kilometres.
DEPTH_BANDS = BucketScale((70, 300), ("shallow", "intermediate", "deep"))
# Magnitude buckets for descriptive classes, alert levels and topic viewer labels.
MAGNITUDE_CLASSES = BucketScale(
    (2.5, 4, 5, 6, 7), ("micro", "minor", "light", "moderate", "strong", "major")
)
ALERT_LEVELS = BucketScale((5, 6, 7), ("green", "yellow", "orange", "red"))
SIGNIFICANCE_LABELS = BucketScale((5, 7), ("", "SIGNIFICANT", "MAJOR EVENT"))
