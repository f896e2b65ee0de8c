"""Gradient descent optimiser for fitting small models on size-limited samples."""

from collections.abc import Callable

import numpy as np

_MOMENTUM = 0.9
_SECOND_MOMENT_DECAY = 0.99


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    lr: float,
    l1: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay and a proximal step for the L1 penalty."""
    params = initial_params.astype(float)
    m = np.zeros(len(initial_params))
    v = np.zeros(len(initial_params))
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        m += (1 - _MOMENTUM) * (grad - m)
        v += (1 - _SECOND_MOMENT_DECAY) * (grad**2 - v)
        step_size = (
            lr
            * (1 - (step - 1) / steps)
            / (np.sqrt(v / (1 - _SECOND_MOMENT_DECAY**step)) + l1 + 1e-8)
        )
        params -= step_size * m / (1 - _MOMENTUM**step)
        params = np.sign(params) * np.maximum(np.abs(params) - step_size * l1, 0)
    return params
