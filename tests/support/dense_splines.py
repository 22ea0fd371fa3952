"""Reference thin-plate spline trend fits, using dense matrices and a grid search over the penalty weights."""

import itertools
import math

import numpy as np


def _model(times: np.ndarray, basis_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix [intercept, linear term, smooth terms] and the smooth terms' curvature penalty."""
    knots = np.unique(times)
    x = (knots - knots.mean()) / knots.std()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.abs(x[:, None] - x[None, :]) ** 3 / 12
    )
    top_indices = np.argsort(-np.abs(eigenvalues))[:basis_size]
    u = eigenvectors[:, top_indices]
    d = np.diag(eigenvalues[top_indices])
    z = np.linalg.svd(np.column_stack([np.ones_like(x), x]).T @ u)[2][2:].T
    columns = np.column_stack([x, u @ d @ z])[np.searchsorted(knots, times)]
    return (
        np.column_stack([np.ones(len(times)), columns - columns.mean(axis=0)]),
        z.T @ d @ z,
    )


def _penalty(
    curvature: np.ndarray,
    n_unpenalised: int,
    log_curvature: float,
    log_linear: float | None = None,
):
    """Return the total penalty matrix and its log pseudo-determinant, up to an additive constant."""
    leading_diag = [0.0] * n_unpenalised + (
        [] if log_linear is None else [math.exp(log_linear)]
    )
    penalty = np.diag(leading_diag + [0.0] * len(curvature))
    penalty[len(leading_diag) :, len(leading_diag) :] = (
        math.exp(log_curvature) * curvature
    )
    return penalty, len(curvature) * log_curvature + (log_linear or 0.0)


def _search(criterion, n_weights: int):
    axes = [np.arange(-14.0, 19.0, 1.0), np.arange(-12.0, 17.0, 2.0)][:n_weights]
    best = min(itertools.product(*axes), key=lambda point: criterion(*point)[0])
    for step in (1.0, 0.5, 0.25, 0.12, 0.06):
        candidates = itertools.product(
            *[(centre - step, centre, centre + step) for centre in best]
        )
        best = min(candidates, key=lambda point: criterion(*point)[0])
    return criterion(*best)[1]


def _gaussian(
    design: np.ndarray,
    y: np.ndarray,
    curvature: np.ndarray,
    n_unpenalised: int,
    n_weights: int,
) -> np.ndarray:
    def criterion(*log_weights):
        penalty, log_det = _penalty(curvature, n_unpenalised, *log_weights)
        normal_matrix = design.T @ design + penalty
        beta = np.linalg.solve(normal_matrix, design.T @ y)
        penalised_rss = ((y - design @ beta) ** 2).sum() + beta @ penalty @ beta
        return (len(y) - n_unpenalised) * math.log(penalised_rss) + np.linalg.slogdet(
            normal_matrix
        )[1] - log_det, beta

    return _search(criterion, n_weights)


def fit_gaussian_trend(times: np.ndarray, y: np.ndarray) -> np.ndarray:
    design, curvature = _model(times, len(np.unique(times)) - 2)
    return design @ _gaussian(design, y, curvature, 1, 2)


def fit_covariate_trend(
    times: np.ndarray, y: np.ndarray, covariate: np.ndarray
) -> np.ndarray:
    design, curvature = _model(times, len(np.unique(times)) - 1)
    if np.ptp(covariate) == 0:
        return design @ _gaussian(design, y, curvature, 2, 1)
    return (
        design
        @ _gaussian(
            np.column_stack([covariate - covariate.mean(), design]), y, curvature, 3, 1
        )[1:]
    )


def fit_min_penalty_covariate_trend(
    times: np.ndarray, y: np.ndarray, covariate: np.ndarray
) -> np.ndarray:
    """Fit the covariate trend with the curvature penalty weight fixed at 0.0001, for time measured in years."""
    design, curvature = _model(times, len(np.unique(times)) - 1)
    full_design = np.column_stack([covariate - covariate.mean(), design])
    penalty = _penalty(curvature, 3, math.log(1e-4 / np.unique(times).std() ** 3))[0]
    return (
        design
        @ np.linalg.solve(full_design.T @ full_design + penalty, full_design.T @ y)[1:]
    )


def fit_gamma_trend(
    times: np.ndarray,
    y: np.ndarray,
    basis_size: int | None = None,
    observed: bool = False,
) -> np.ndarray:
    """Fit a gamma trend with a log link.

    The Laplace approximation uses the observed information if ``observed`` is set, otherwise the expected information.
    """
    design, curvature = _model(times, basis_size or len(np.unique(times)) - 2)
    shapes = np.exp(np.arange(-2.0, 14.0, 0.02))
    saturated_loglik = (
        shapes * np.log(shapes)
        - shapes
        - np.array([math.lgamma(shape) for shape in shapes])
    )

    def criterion(*log_weights):
        penalty, log_det = _penalty(curvature, 1, *log_weights)
        beta = np.linalg.solve(design.T @ design + penalty, design.T @ np.log(y))
        for _ in range(30):
            ratio = y / np.exp(design @ beta)
            step = np.linalg.solve(
                design.T * ratio @ design + penalty,
                design.T @ (ratio - 1) - penalty @ beta,
            )
            step_size = np.abs(design @ step).max()
            beta += step / max(step_size, 1.0)
            if step_size < 1e-6:
                break
        penalised_deviance = (
            2 * (ratio - 1 - np.log(ratio)).sum() + beta @ penalty @ beta
        )
        profile = (
            penalised_deviance * shapes - 2 * len(y) * saturated_loglik + np.log(shapes)
        ).min()
        information = design.T * (ratio if observed else 1.0) @ design
        return profile + np.linalg.slogdet(information + penalty)[1] - log_det, beta

    return np.exp(design @ _search(criterion, 2))


def _build_b_spline_basis(x: np.ndarray, basis_size: int) -> np.ndarray:
    """Build a cubic B-spline basis on uniform knots using the Cox-de Boor recursion."""
    knot_offsets = (x - x.min())[:, None] / np.ptp(x) * (basis_size - 3) - np.arange(
        -3, basis_size + 1
    )
    basis = 1.0 * ((knot_offsets >= 0) & (knot_offsets < 1))
    for degree in (1, 2, 3):
        left_offsets = knot_offsets[:, : basis.shape[1] - 1]
        basis = (
            left_offsets * basis[:, :-1] + (degree + 1 - left_offsets) * basis[:, 1:]
        ) / degree
    return basis[:, :basis_size]


def adaptive_trend(times: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit a trend by penalising the B-spline coefficients directly, tuning the six weights by coordinate search."""
    n = len(times)
    design = _build_b_spline_basis(times, n)
    differences = np.diff(np.eye(n), n=2, axis=0)
    linear = np.linspace(-1, 1, n)
    penalty_basis = _build_b_spline_basis(np.arange(n - 2.0), 5)

    def criterion(log_weights):
        precision = penalty_basis @ np.exp(log_weights[1:])
        penalty = differences.T * precision @ differences + math.exp(
            log_weights[0]
        ) * np.outer(linear, linear)
        normal_matrix = design.T @ design + penalty
        predictor = np.log(y)
        solver = np.linalg.solve(normal_matrix, design.T)
        for _ in range(15):
            beta = solver @ (predictor + y / np.exp(predictor) - 1)
            predictor = design @ beta
        penalised_deviance = (
            2 * (y / np.exp(predictor) - 1 - np.log(y) + predictor).sum()
            + beta @ penalty @ beta
        )
        log_det = (
            np.linalg.slogdet(normal_matrix)[1]
            - np.log(precision).sum()
            - log_weights[0]
        )
        return (n - 1) * math.log(penalised_deviance) + log_det, np.exp(predictor)

    best = np.zeros(6)
    for step in [0.5] * 40 + [0.1] * 10:
        for axis in np.eye(6):
            candidates = np.clip(
                [best, best - step * axis, best + step * axis], -20, 18
            )
            best = min(candidates, key=lambda point: criterion(point)[0])
    return criterion(best)[1]


def fit_robust_trend(
    times: np.ndarray, y: np.ndarray, covariate: np.ndarray, dof: float = 3.0
) -> np.ndarray:
    """Fit a robust trend by iteratively reweighted least squares, with one design matrix row per observation.

    Each reweighting is followed by a full search over the penalty weights.
    """
    trend_design, curvature = _model(times, len(np.unique(times)) - 1)
    design = np.column_stack([covariate - covariate.mean(), trend_design])
    y_median = np.median(y)
    mean, scale = np.ones(len(y)), 0.01
    for _ in range(12):
        residuals = y / y_median - mean
        sqrt_weights = np.sqrt((dof + 1) / (dof + residuals**2 / scale)) * mean
        weighted_design, working_response = (
            design * sqrt_weights[:, None],
            (np.log(mean) + residuals / mean) * sqrt_weights,
        )
        information, moments = (
            weighted_design.T @ weighted_design,
            working_response @ weighted_design,
        )

        def criterion(*log_weights):
            penalty, log_det = _penalty(curvature, 2, *log_weights)
            beta = np.linalg.solve(information + penalty, moments)
            variance = (working_response @ working_response - moments @ beta) / (
                len(y) - 2
            )
            score = (
                (len(y) - 2) * math.log(variance)
                + np.linalg.slogdet(information + penalty)[1]
                - log_det
            )
            return score, (beta, variance)

        beta, scale = _search(criterion, 2)
        mean = np.exp(design @ beta)
    return (
        y_median
        * np.exp(trend_design @ beta[1:])[np.unique(times, return_index=True)[1]]
    )
