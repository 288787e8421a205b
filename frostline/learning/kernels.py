"""Dense linear algebra kernels that run inside Spark tasks on groups of bounded size."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this fraction of the sum of squares, cancellation makes a one-pass variance unreliable.
_ILL_CONDITIONED_THRESHOLD = 1e-4
_HOURS_PER_CHUNK = 256
_CELLS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class _Cells:
    """Sparse (COO) indices of a sensor-by-hour matrix, ordered by sensor, with 0-based hours."""

    sensor_count: int
    row: np.ndarray
    column: np.ndarray

    @classmethod
    def of(cls, sensors: pd.DataFrame) -> "_Cells":
        """Build the indices from the ``hours`` array column."""
        _, column = np.unique(_concat_arrays(sensors["hours"]), return_inverse=True)
        row = np.repeat(np.arange(len(sensors)), sensors["hours"].map(len))
        return cls(len(sensors), row, column)

    def matrices(self, *value_arrays: np.ndarray) -> Iterator[np.ndarray]:
        """For each chunk of hours, yield one dense sensor-by-hour matrix per input array, with 0
        for missing values. Chunking keeps the matrix size independent of the number of hours.
        """
        order = np.argsort(self.column, kind="stable")
        chunk_ids, chunk_columns = np.divmod(self.column[order], _HOURS_PER_CHUNK)
        bounds = (
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
            if len(order)
            else []
        )
        for start, end in zip(bounds, bounds[1:]):
            cell_indices = order[start:end]
            dense = np.zeros(
                (len(value_arrays), self.sensor_count, chunk_columns[end - 1] + 1)
            )
            dense[:, self.row[cell_indices], chunk_columns[start:end]] = [
                values[cell_indices] for values in value_arrays
            ]
            yield dense


def _concat_arrays(arrays: pd.Series) -> np.ndarray:
    return np.concatenate(arrays.tolist())


def solve_block(sensors: pd.DataFrame) -> pd.DataFrame:
    """Solve for the bias ``correction`` that zeroes each ``residual``, holding sensors outside the
    block fixed. Uses the normal equations with the hourly levels eliminated."""
    cells = _Cells.of(sensors)
    normal_matrix = np.diag(sensors["hours"].map(len).to_numpy() + 1.0)
    for (weights,) in cells.matrices(_concat_arrays(sensors["company"]) ** -0.5):
        normal_matrix -= weights @ weights.T
    correction = np.linalg.solve(normal_matrix, sensors["residual"].to_numpy())
    return sensors.drop(columns=["hours", "company"]).assign(correction=correction)


def find_tile_components(
    tile: pd.DataFrame, min_correlation: float, min_hours: int
) -> pd.DataFrame:
    """Label each sensor with the smallest id in its connected component within the tile.

    A tile compares sensors whose ``block`` is ``row_block`` with those in ``column_block``.
    """
    tile = tile.sort_values("sensor_id", ignore_index=True)
    rows = np.flatnonzero(tile["block"] == tile["row_block"])
    columns = np.flatnonzero(tile["block"] == tile["column_block"])
    adjacency = _find_correlated_pairs(tile, rows, columns, min_correlation, min_hours)

    roots = np.arange(len(tile))
    for row, neighbour_mask in zip(rows, adjacency, strict=True):
        roots_to_merge = np.unique(
            np.append(roots[columns[neighbour_mask]], roots[row])
        )
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    root_ids = tile["sensor_id"].to_numpy()[roots]
    return tile[["location", "sensor_id", "blocks"]].assign(root=root_ids)


def _find_correlated_pairs(
    tile: pd.DataFrame,
    rows: np.ndarray,
    columns: np.ndarray,
    min_correlation: float,
    min_hours: int,
) -> np.ndarray:
    """Return a ``rows`` by ``columns`` mask of sensor pairs correlated over their shared hours."""
    cells = _Cells.of(tile)
    values = _concat_arrays(tile["values"])
    # Centring on the median makes a constant series exactly zero and is robust to error codes.
    medians = pd.Series(values).groupby(cells.row).quantile(0.5, interpolation="lower")
    sums = np.zeros((6, len(rows), len(columns)))
    # Pairs whose sums overflow fail the stability check and are recomputed below.
    with np.errstate(over="ignore", invalid="ignore"):
        centred = values - medians.reindex(cells.row).to_numpy()
        for matrix, present in cells.matrices(centred, np.ones(len(values))):
            x, has_x, y, has_y = (
                matrix[rows],
                present[rows],
                matrix[columns],
                present[columns],
            )
            left_factors, right_factors = (has_x, x, has_x, x * x, has_x, x), (
                has_y,
                has_y,
                y,
                has_y,
                y * y,
                y,
            )
            for total, left, right in zip(
                sums, left_factors, right_factors, strict=True
            ):
                total += left @ right.T
        shared_hours, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
        count = np.maximum(shared_hours, 1)
        sum_sq_dev_x = sum_xx - sum_x**2 / count
        sum_sq_dev_y = sum_yy - sum_y**2 / count
        covariance = sum_xy - sum_x * sum_y / count
        is_correlated = covariance >= min_correlation * np.sqrt(sum_sq_dev_x) * np.sqrt(
            sum_sq_dev_y
        )
    is_stable = (sum_sq_dev_x > _ILL_CONDITIONED_THRESHOLD * sum_xx) & (
        sum_sq_dev_y > _ILL_CONDITIONED_THRESHOLD * sum_yy
    )

    is_candidate = (shared_hours >= max(min_hours, 1)) & (sum_xx != 0) & (sum_yy != 0)
    left, right = np.nonzero(is_candidate & ~is_stable)
    batch_size = _CELLS_PER_CHUNK // (tile["hours"].map(len).max() + 1) + 1
    for start in range(0, len(left), batch_size):
        pairs = left[start : start + batch_size], right[start : start + batch_size]
        correlations = _compute_pairwise_correlations(
            cells, values, rows[pairs[0]], columns[pairs[1]]
        )
        is_correlated[pairs] = correlations >= min_correlation
    return is_candidate & is_correlated


def _compute_pairwise_correlations(
    cells: _Cells, values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Pearson correlation of sensor pairs that share at least one hour. Numerically
    stable for values of any magnitude; returns NaN where either series is constant."""
    row_offsets = np.searchsorted(cells.row, np.arange(cells.sensor_count + 1))
    sizes = np.diff(row_offsets)[left]
    pair_ids = np.repeat(np.arange(len(left)), sizes)
    left_indices = np.arange(len(pair_ids)) + np.repeat(
        row_offsets[left] - np.cumsum(sizes) + sizes, sizes
    )
    keys = cells.row << 32 | cells.column
    lookup_keys = right[pair_ids] << 32 | cells.column[left_indices]
    right_indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    is_match = keys[right_indices] == lookup_keys
    pair_ids = pair_ids[is_match]
    pair_starts = np.searchsorted(pair_ids, np.arange(len(left)))

    def standardize(series: np.ndarray) -> np.ndarray:
        series = series / np.maximum.reduceat(np.abs(series), pair_starts)[pair_ids]
        series -= series[pair_starts][pair_ids]
        series -= (np.add.reduceat(series, pair_starts) / np.bincount(pair_ids))[
            pair_ids
        ]
        return series / np.sqrt(np.add.reduceat(series * series, pair_starts))[pair_ids]

    with np.errstate(invalid="ignore", divide="ignore"):
        x = standardize(values[left_indices[is_match]])
        y = standardize(values[right_indices[is_match]])
    return np.add.reduceat(x * y, pair_starts)
