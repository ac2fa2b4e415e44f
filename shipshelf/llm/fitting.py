"""An L-BFGS optimizer for fitting small linear models on samples of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps weights to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective, size: int, iterations: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a smooth convex function of ``size`` weights with L-BFGS, starting from zero."""
    weights = np.zeros(size)
    loss, gradient = objective(weights)
    history = deque(maxlen=8)
    for _ in range(iterations):
        direction = -_lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(weights + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        if loss - new_loss <= tolerance * max(loss, 1) or step @ gradient_delta <= 0:
            break
        history.append((step, gradient_delta))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
