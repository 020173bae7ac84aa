"""The Adam optimiser (Kingma and Ba, ICLR 2015)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates the parameters in place. Gradients far below ``epsilon`` are not scaled up."""

    def __init__(self, parameters: Sequence[np.ndarray], epsilon: float):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._epsilon = epsilon
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_correction1 = 1 - _MEAN_DECAY**self._steps
        bias_correction2 = 1 - _SQUARE_DECAY**self._steps
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._states, gradients, strict=True
        ):
            exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient * gradient - exp_avg_sq)
            param -= (
                learning_rate
                / bias_correction1
                * exp_avg
                / (np.sqrt(exp_avg_sq / bias_correction2) + self._epsilon)
            )
