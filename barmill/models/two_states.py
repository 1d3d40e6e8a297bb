"""A hidden Markov model with a low and a high state, fitted with the Baum-Welch algorithm (Rabiner 1989)."""

import warnings

import numpy as np

_CONVERGENCE_TOLERANCE = 1e-4
_RIDGE = 1e-3

# Transition pseudocounts, which discourage rapid state switching when there are few observations.
_PRIOR_TRANSITION_COUNTS = np.array([[19.0, 1.0], [1.0, 19.0]])

# Clip each observation's log-odds to this magnitude, so that a single outlier can't trigger a regime change.
_EVIDENCE_LIMIT = 4.0


def _log_odds(observations: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each observation's clipped log-likelihood ratio for the second state, given the posterior ``weights``.

    The states are Gaussians with a shared covariance; otherwise the wider one would absorb outliers in both tails.
    """
    means = weights.T @ observations / weights.sum(axis=0)[:, None]
    deviations = observations[:, None] - means
    covariance = np.einsum("ns,nsa,nsb->ab", weights, deviations, deviations) / len(
        observations
    )
    direction = np.linalg.solve(
        covariance + _RIDGE * np.eye(len(covariance)), means[1] - means[0]
    )
    return np.clip(
        (observations - means.mean(axis=0)) @ direction,
        -_EVIDENCE_LIMIT,
        _EVIDENCE_LIMIT,
    )


def _forward_backward(
    log_odds: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior state probabilities at each time step and the expected transition counts."""
    likelihood = np.column_stack([np.ones(len(log_odds)), np.exp(log_odds)])
    forward = likelihood.copy()
    backward = likelihood.copy()
    for t in range(1, len(likelihood)):
        forward[t] *= forward[t - 1] @ transition_matrix / forward[t - 1].sum()
        backward[-t - 1] *= transition_matrix @ backward[-t] / backward[-t].sum()
    gamma = forward * backward / likelihood
    xi = forward[:-1, :, None] * transition_matrix * backward[1:, None, :]
    return gamma / gamma.sum(axis=1, keepdims=True), (
        xi / xi.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)


def high_state_probability(series: np.ndarray, max_passes: int = 100) -> np.ndarray:
    """Return the probability of the higher-valued state for each row of the time-ordered ``series``.

    A row with a NaN is treated as missing, and its state is inferred from its neighbours. If the fit hasn't
    converged after ``max_passes`` iterations, the last estimate is returned with a warning.
    """
    is_observed = ~np.isnan(series).any(axis=1)
    centred = series[is_observed] - series[is_observed].mean(axis=0)
    standardized = centred / np.where(
        np.ptp(centred, axis=0) > 0, centred.std(axis=0), np.inf
    )
    row_sums = standardized.sum(axis=1)
    log_odds = np.zeros(len(series))
    posteriors = np.zeros((len(series), 2))
    transition_counts = np.zeros((2, 2))
    log_odds[is_observed] = np.clip(row_sums, -_EVIDENCE_LIMIT, _EVIDENCE_LIMIT)
    for _ in range(max_passes):
        smoothed = transition_counts + _PRIOR_TRANSITION_COUNTS
        prev_posteriors = posteriors
        posteriors, transition_counts = _forward_backward(
            log_odds, smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        if np.abs(posteriors - prev_posteriors).max() < _CONVERGENCE_TOLERANCE:
            break
        log_odds[is_observed] = _log_odds(standardized, posteriors[is_observed])
    else:
        warnings.warn(
            f"The two states haven't settled after {max_passes} passes.",
            RuntimeWarning,
            stacklevel=2,
        )
    return posteriors[:, np.argmax(row_sums @ posteriors[is_observed])]
