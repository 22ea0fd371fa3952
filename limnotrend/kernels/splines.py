"""Thin-plate spline trends, with smoothness selected by restricted maximum likelihood (REML).

The model has an intercept, a linear term and a nonlinear term (Wood 2003, 2011). In the nonlinear term's
eigenbasis each component shrinks independently, and the optimal linear penalty (Marra and Wood 2011) has a
closed form. Only one smoothing parameter remains, so a grid search finds the global optimum.

Inputs have one row per series in a stack. Working arrays have shape (series, smoothing parameters, points).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_GRID_SIZES = (33, 9, 9)
_EPSILON = 1e-30
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-3
# Minimum penalty weight on the integrated squared second derivative, with time in its original units.
_MIN_CURVATURE_WEIGHT = 1e-4


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right)[..., None]


def build_penalised_basis(times: np.ndarray, n_basis: int) -> np.ndarray:
    """Build the nonlinear part of a thin-plate basis of ``n_basis`` functions, as rows with an identity penalty."""
    is_knot = np.diff(times, prepend=np.nan) != 0
    knots = times[is_knot].reshape(len(times), 1, -1)
    x = (knots - knots.mean(axis=-1, keepdims=True)) / np.ptp(
        knots, axis=-1, keepdims=True
    )
    eigvals, eigvecs = np.linalg.eigh(np.abs(x - x.mT) * (x - x.mT) ** 2)
    top_k = np.argsort(-np.abs(eigvals))[:, None, :n_basis]
    eigvals = np.take_along_axis(eigvals[:, None], top_k, -1)
    eigvecs = np.take_along_axis(eigvecs, top_k, -1)
    constraints = np.concatenate([np.ones_like(x), x], axis=1) @ eigvecs
    null_space = np.linalg.qr(constraints.mT, mode="complete").Q[..., 2:]
    scaled_null_space = null_space.mT * eigvals
    basis = np.linalg.solve(
        np.linalg.cholesky(scaled_null_space @ null_space),
        scaled_null_space @ eigvecs.mT,
    )
    return np.take_along_axis(basis, is_knot.cumsum(axis=1)[:, None] - 1, -1)


def _centre_and_weight(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (rows - _dot(rows, weights) / weights.sum(axis=-1, keepdims=True)) * np.sqrt(
        weights
    )


class _Spectrum(NamedTuple):
    weights: np.ndarray
    count: np.ndarray
    axes: np.ndarray
    freedom: np.ndarray
    line: np.ndarray

    @classmethod
    def of(cls, times: np.ndarray, weights: np.ndarray, n_basis: int) -> "_Spectrum":
        """Compute the eigenbasis of each series, once per distinct pattern of times and weights."""
        patterns = np.hstack([times - times[:, :1], weights])
        _, first, inverse = np.unique(
            patterns.view(f"V{patterns[0].nbytes}"),
            return_index=True,
            return_inverse=True,
        )
        times = times[first]
        weights = weights[first, None]
        basis = _centre_and_weight(build_penalised_basis(times, n_basis), weights)
        eigvals, eigvecs = np.linalg.eigh(basis.mT @ basis)
        eigvals = np.maximum(eigvals, _EPSILON)
        eigvals[:, : 2 - n_basis] = 0.0
        line = (
            _centre_and_weight(
                (times / np.ptp(times, axis=1, keepdims=True))[:, None], weights
            )
            @ eigvecs
        )
        return cls(
            weights,
            weights.sum(axis=-1, keepdims=True),
            eigvecs,
            eigvals[:, None],
            line,
        ).take(inverse.ravel())

    def take(self, indexer: np.ndarray) -> "_Spectrum":
        return self._make(field[indexer] for field in self)

    def coordinates(self, values: np.ndarray) -> np.ndarray:
        """Project deviations from the weighted mean onto the eigenbasis."""
        return _centre_and_weight(values, self.weights) @ self.axes

    def deviations(self, coordinates: np.ndarray) -> np.ndarray:
        """Transform eigenbasis coordinates back to deviations from the weighted mean."""
        return coordinates @ self.axes.mT / np.sqrt(self.weights)

    def best(
        self,
        evaluate: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        min_lambda: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the lowest-criterion fit from a coarse-to-fine grid search of smoothing parameters >= ``min_lambda``.

        ``evaluate`` receives the shrinkage (fraction of each component removed) per smoothing parameter. It returns
        the criterion, excluding the curvature log determinant, and the fits.
        """
        # The search range spans almost no smoothing to an almost linear fit.
        low = (
            np.log(
                self.freedom.min(
                    axis=-1,
                    keepdims=True,
                    where=self.freedom > _EPSILON,
                    initial=np.inf,
                )
            )
            - 7
        )
        high = np.log(self.freedom[..., -1:]) + 12
        low, floor = (
            (low, -np.inf)
            if min_lambda is None
            else (np.log(min_lambda), np.log(min_lambda))
        )
        for grid_size in _GRID_SIZES:
            step = (high - low) / (grid_size - 1)
            shrinkage = 1 / (
                1 + self.freedom * np.exp(-low - step * np.arange(grid_size)[:, None])
            )
            criterion, fits = evaluate(shrinkage)
            criterion -= np.log(shrinkage).sum(axis=-1, keepdims=True)
            best_index = np.where(np.isnan(criterion), np.inf, criterion).argmin(
                axis=1, keepdims=True
            )
            low, high = (
                np.maximum(low + (best_index - 1) * step, floor),
                low + (best_index + 1) * step,
            )
        return np.take_along_axis(fits, best_index, axis=1)

    def shrink(
        self, values: np.ndarray, shrinkage: np.ndarray, scale: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fit penalised least squares with the optimal penalty on the linear term.

        Returns the residuals, the total penalty and the linear term's log determinant.
        """
        target = self.coordinates(values)
        covariance = _dot(shrinkage, target * self.line)
        unpenalised_slope = covariance / _dot(shrinkage, self.line**2)
        explained = np.maximum(unpenalised_slope * covariance, _EPSILON)
        if scale is None:
            scale = (_dot(shrinkage, target**2) - explained) / (self.count - 2)
        slope_shrinkage = np.clip(scale / explained, _EPSILON, 1.0)
        detrended = target - unpenalised_slope * (1 - slope_shrinkage) * self.line
        residuals = shrinkage * detrended
        penalty = _dot(
            residuals, detrended - residuals
        ) + explained * slope_shrinkage * (1 - slope_shrinkage)
        return residuals, penalty, -np.log(slope_shrinkage)


def fit_gaussian_trend(
    times: np.ndarray, values: np.ndarray, n_basis: int
) -> np.ndarray:
    """Fit a trend to each series, assuming Gaussian errors."""
    spectrum = _Spectrum.of(times, np.ones_like(times), n_basis)
    value_range = np.ptp(values, axis=1, keepdims=True)

    def evaluate(shrinkage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residuals, penalty, log_det = spectrum.shrink(
            (values / value_range)[:, None], shrinkage
        )
        return (spectrum.count - 1) * np.log(
            _dot(residuals, residuals) + penalty + _EPSILON
        ) + log_det, residuals

    return values - value_range * spectrum.deviations(spectrum.best(evaluate))[:, 0]


def gamma_deviance(
    log_ratio: np.ndarray, counts: np.ndarray, log_gap: np.ndarray
) -> np.ndarray:
    """Compute the Gamma deviance over all rows from log(mean / fit) and log(mean) - mean(log) at each time."""
    return 2 * (
        _dot(np.expm1(log_ratio) - log_ratio, counts)
        + _dot(np.maximum(log_gap, 0.0), counts)
    )


def correct_gamma_bias(
    trend: np.ndarray, means: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Correct the intercept of a Gamma fit so that the ratio of observed to fitted values averages exactly 1."""
    return trend * np.average(means / trend, axis=-1, weights=counts, keepdims=True)


def fit_gamma_trend(
    times: np.ndarray,
    means: np.ndarray,
    counts: np.ndarray,
    log_gap: np.ndarray,
    n_basis: int,
) -> np.ndarray:
    """Fit a trend to each series, assuming Gamma errors and a log link."""
    spectrum = _Spectrum.of(times, counts, n_basis)
    fit = spectrum.best(
        lambda shrinkage: _run_fisher_scoring(
            spectrum, np.log(means)[:, None], log_gap[:, None], shrinkage
        )
    )
    return correct_gamma_bias(np.exp(fit[:, 0]), means, counts)


def _run_fisher_scoring(
    spectrum: _Spectrum, log_y: np.ndarray, log_gap: np.ndarray, shrinkage: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Fisher scoring for each smoothing parameter in the grid. Fits that do not converge are NaN.

    Convergence is checked per series, so a fit does not depend on the other series in the stack.
    """
    residuals, penalty, criteria = spectrum.shrink(log_y, shrinkage)
    fits = log_y - spectrum.deviations(residuals)
    scale = (
        _dot(residuals, residuals) + penalty + 2 * _dot(log_gap, spectrum.weights)
    ) / spectrum.count
    active, current, damping, last_step = (
        np.arange(len(log_y)),
        fits.copy(),
        np.ones_like(scale),
        np.zeros_like(fits),
    )
    for _ in range(_MAX_ITERATIONS):
        count = spectrum.count
        working_response = current + np.expm1(log_y - current)
        residuals, penalty, log_det = spectrum.shrink(
            working_response, shrinkage, scale
        )
        fit = working_response - spectrum.deviations(residuals)
        penalised_deviance = (
            gamma_deviance(log_y - fit, spectrum.weights, log_gap) + penalty + _EPSILON
        )
        # Maximum likelihood estimate of the scale, using Stirling's series for the log-gamma function.
        scale = (
            2
            * penalised_deviance
            / (
                count
                - 1
                + np.sqrt((count - 1) ** 2 + 2 * count * penalised_deviance / 3)
            )
        )
        criteria[active] = (
            penalised_deviance / scale
            + (count - 1) * np.log(scale)
            + count * scale / 6
            + log_det
        )

        # Outliers make undamped scoring overshoot, so cap the step size and reduce it when the direction reverses.
        step = fit - current
        step_size = np.abs(step).max(axis=-1, keepdims=True)
        damping = np.where(
            _dot(step, last_step) < 0, damping * 0.7, np.minimum(damping * 1.2, 1.0)
        )
        current += step * (damping / np.maximum(step_size, 1.0))
        unconverged = (
            step_size > _TOLERANCE * np.ptp(log_y, axis=-1, keepdims=True) + 1e-11
        )
        fits[active], still_active = np.where(
            unconverged, np.nan, fit
        ), unconverged.any(axis=(1, 2))
        if not still_active.any():
            break
        spectrum = spectrum.take(still_active)
        active, log_y, log_gap, shrinkage, current, scale, damping, last_step = (
            array[still_active]
            for array in (
                active,
                log_y,
                log_gap,
                shrinkage,
                current,
                scale,
                damping,
                step,
            )
        )
    return criteria, fits


def fit_covariate_trend(
    times: np.ndarray,
    means: np.ndarray,
    counts: np.ndarray,
    covariate: np.ndarray,
    scatter: np.ndarray,
    n_basis: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return fitted values at the observed covariate values, and the covariate effect. Only curvature is penalised.

    ``scatter`` holds the sums of products xx, xy and yy of the covariate and value, centred on their per-time means.
    A covariate that is constant or collinear with time has zero effect.

    With duplicate rows the likelihood is unbounded as the curve approaches interpolation, so
    the smoothing parameter has a lower bound.
    """
    spectrum = _Spectrum.of(times, counts, n_basis)
    line = spectrum.line
    x = spectrum.coordinates(covariate[:, None])
    y = spectrum.coordinates(means[:, None])
    xx, xy, yy = scatter[..., None, None]
    covariate_rss = _dot(x, x) + xx - _dot(line, x) ** 2 / _dot(line, line)
    has_effect = (
        covariate_rss > 1e-12 * _dot(x, x) + 1e-24 * _dot(covariate**2, counts)[:, None]
    )

    def evaluate(shrinkage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        line_info = _dot(shrinkage, line**2)
        x_resid, y_resid = (
            column - line * (_dot(shrinkage, line * column) / line_info)
            for column in (x, y)
        )
        x_info = np.where(has_effect, _dot(shrinkage, x_resid**2) + xx, 1.0)
        effect = has_effect * (_dot(shrinkage, x_resid * y_resid) + xy) / x_info
        partial_resid = y_resid - effect * x_resid
        penalised_rss = np.maximum(
            _dot(shrinkage, partial_resid**2) + yy - 2 * effect * xy + effect**2 * xx,
            _EPSILON,
        )
        criterion = (spectrum.count - 2 - has_effect) * np.log(penalised_rss) + np.log(
            line_info * x_info
        )
        return criterion, np.concatenate([effect, shrinkage * partial_resid], axis=-1)

    # Rescale the bound: the basis normalises time by the series span and omits the thin-plate kernel's 1/12 factor.
    fit = spectrum.best(
        evaluate, _MIN_CURVATURE_WEIGHT * 12 / np.ptp(times, axis=1)[:, None, None] ** 3
    )
    return means - spectrum.deviations(fit[..., 1:])[:, 0], fit[:, 0, :1]
