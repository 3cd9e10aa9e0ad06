"""Optimizer update rules with their published default hyperparameters.

Each rule takes the gradient, two state buffers that it updates in place, and the 1-based step number. It returns the
update direction before learning rate scaling. When training several networks at once, each argument has one row per
network.
"""

import numpy as np

_MOMENTUM, _DECAY, _EPSILON = 0.9, 0.999, 1e-8


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, decay: float
) -> np.ndarray:
    average += (1 - decay) * (value - average)
    return average


def _bias_correction(
    decay: float, step: int | np.ndarray, like: np.ndarray
) -> np.ndarray:
    """Return the bias correction divisor for a zero-initialised moving average, in the dtype of `like`."""
    return np.asarray(1 - decay**step, like.dtype)


def _sgd(gradient, _first, _second, _step):
    return gradient


def _rmsprop(gradient, _first, second, _step):
    return gradient / (
        np.sqrt(_update_moving_average(second, gradient**2, 0.99)) + _EPSILON
    )


def _adagrad(gradient, _first, second, _step):
    second += gradient**2
    return gradient / (np.sqrt(second) + 1e-10)


def _adadelta(gradient, first, second, _step):
    direction = gradient * np.sqrt(
        (first + 1e-6) / (_update_moving_average(second, gradient**2, 0.9) + 1e-6)
    )
    _update_moving_average(first, direction**2, 0.9)
    return direction


def _bias_corrected_rms(gradient, second, step):
    return (
        np.sqrt(
            _update_moving_average(second, gradient**2, _DECAY)
            / _bias_correction(_DECAY, step, second)
        )
        + _EPSILON
    )


def _adam(gradient, first, second, step):
    corrected_mean = _update_moving_average(
        first, gradient, _MOMENTUM
    ) / _bias_correction(_MOMENTUM, step, first)
    return corrected_mean / _bias_corrected_rms(gradient, second, step)


def _adamax(gradient, first, second, step):
    np.maximum(_DECAY * second, np.abs(gradient) + _EPSILON, out=second)
    return (
        _update_moving_average(first, gradient, _MOMENTUM)
        / _bias_correction(_MOMENTUM, step, first)
        / second
    )


def _nadam(gradient, first, second, step):
    momentum_term = (
        _MOMENTUM
        * _update_moving_average(first, gradient, _MOMENTUM)
        / _bias_correction(_MOMENTUM, step + 1, first)
    )
    gradient_term = (
        (1 - _MOMENTUM) * gradient / _bias_correction(_MOMENTUM, step, gradient)
    )
    return (momentum_term + gradient_term) / _bias_corrected_rms(gradient, second, step)


OPTIMIZERS = {
    "sgd": _sgd,
    "rmsprop": _rmsprop,
    "adagrad": _adagrad,
    "adadelta": _adadelta,
    "adam": _adam,
    "adamax": _adamax,
    "nadam": _nadam,
}
