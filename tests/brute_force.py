"""Reference implementations in pandas and NumPy for results that can't be expressed in SQL."""

import numpy as np
import pandas as pd

from tests.samples import odd_tables
from tremorlake.sources.inputs import QUAKE_REPORTS, ZONE_ANCHORS

POINT_COLUMNS = ["latitude", "longitude", "depth_km", "mag"]


def archive() -> pd.DataFrame:
    return pd.DataFrame(odd_tables()[QUAKE_REPORTS])


def zone_anchor_points() -> np.ndarray:
    return (
        pd.DataFrame(odd_tables()[ZONE_ANCHORS])
        .sort_values("zone_id")[POINT_COLUMNS]
        .to_numpy()
    )


def valid_earthquakes(reports: pd.DataFrame) -> pd.DataFrame:
    quakes = reports[reports.event_type == "earthquake"].dropna(subset=POINT_COLUMNS)
    return quakes.fillna({"net": "unknown"}).reset_index(drop=True)


def current(reports: pd.DataFrame) -> pd.DataFrame:
    ordered = reports.sort_values(["updated_ms", "report_id"], na_position="first")
    return ordered.dropna(subset="event_id").drop_duplicates("event_id", keep="last")


def parse_timestamps(texts: pd.Series) -> pd.Series:
    is_iso_format = texts.fillna("").str.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    )
    return pd.to_datetime(texts.where(is_iso_format), format="ISO8601", errors="coerce")


def squared_distances(points, other_points) -> np.ndarray:
    return (
        (np.asarray(points)[:, None, :] - np.asarray(other_points)[None, :, :]) ** 2
    ).sum(axis=2)


def nearest_centre_indices(points, centres) -> np.ndarray:
    return squared_distances(points, centres).argmin(axis=1)


def silhouette_scores(points, labels) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared distances."""
    labels = np.asarray(labels)
    scores = []
    for distances, cluster in zip(squared_distances(points, points), labels):
        n_peers = (labels == cluster).sum() - 1
        intra = distances[labels == cluster].sum() / max(n_peers, 1)
        inter = min(
            distances[labels == label].mean() for label in set(labels) - {cluster}
        )
        scores.append(
            (inter - intra) / max(inter, intra) if n_peers and inter != intra else 0
        )
    return np.array(scores)


def anomaly_thresholds(events: pd.DataFrame, group_col: str) -> pd.Series:
    magnitudes = events.groupby(group_col).mag
    return magnitudes.transform("mean") + 2 * magnitudes.transform("std")


def accuracy(actual: pd.Series, predicted: pd.Series) -> tuple[float, float, float]:
    """Return RMSE, R-squared and MAE."""
    errors = (actual - predicted).to_numpy()
    r2 = 1 - (errors**2).sum() / ((actual - actual.mean()) ** 2).sum()
    return np.sqrt((errors**2).mean()), r2, np.abs(errors).mean()
