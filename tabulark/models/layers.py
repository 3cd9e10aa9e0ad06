"""Forward and backward passes for neural network layers."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np


class Activation(NamedTuple):
    """An activation function and its derivative, which takes both the input and the output."""

    value: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(x, -80)))


def _approximate_normal_cdf(x: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF with the smooth formula commonly used for GELU."""
    return _sigmoid(1.5957691216 * x * (1 + 0.044715 * x * x))


def _gelu_derivative(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    cdf = _approximate_normal_cdf(x)
    return cdf + y * (1 - cdf) * 1.5957691216 * (1 + 3 * 0.044715 * x * x)


ACTIVATIONS = {
    "identity": Activation(lambda x: x, lambda x, y: 1),
    "relu": Activation(lambda x: np.maximum(x, 0), lambda x, y: x > 0),
    "elu": Activation(
        lambda x: np.maximum(x, np.exp(np.minimum(x, 0)) - 1),
        lambda x, y: np.minimum(y, 0) + 1,
    ),
    "relu6": Activation(lambda x: np.clip(x, 0, 6), lambda x, y: (x > 0) & (x < 6)),
    "gelu": Activation(lambda x: x * _approximate_normal_cdf(x), _gelu_derivative),
    "softplus": Activation(lambda x: np.logaddexp(0, x), lambda x, y: _sigmoid(x)),
    "softsign": Activation(
        lambda x: x / (1 + np.abs(x)), lambda x, y: (1 - np.abs(y)) ** 2
    ),
    "tanh": Activation(np.tanh, lambda x, y: 1 - y * y),
    "sigmoid": Activation(_sigmoid, lambda x, y: y * (1 - y)),
    "hardsigmoid": Activation(
        lambda x: np.clip(x / 6 + 0.5, 0, 1),
        lambda x, y: (np.abs(x) < 3) / x.dtype.type(6),
    ),
}

_POOL_CORNERS = ((0, 0), (0, 1), (1, 0), (1, 1))
# Identical patches can give outputs that differ by floating-point error; pooling still treats them as tied.
_POOL_TIE_TOLERANCE = 1e-13
_VALUES_PER_BAND = 100_000


class Dense:
    """One forward pass of a fully connected layer, with state cached for backpropagation."""

    def __init__(self, inputs: np.ndarray, weight: np.ndarray, bias: np.ndarray):
        self.shape = inputs.shape
        self.flat = inputs.reshape(len(inputs), -1)
        self.weight = weight
        self.outputs = self.flat @ weight.T + bias

    def backward(
        self, grad_output: np.ndarray, needs_input_grad: bool, needs_weight_grad: bool
    ) -> tuple:
        """Return the gradients of the inputs and of (weight, bias). Each is None unless requested."""
        return (
            (
                np.matmul(
                    grad_output, self.weight, out=np.empty_like(self.flat)
                ).reshape(self.shape)
                if needs_input_grad
                else None
            ),
            (
                (grad_output.T @ self.flat, grad_output.sum(axis=0))
                if needs_weight_grad
                else None
            ),
        )


class StackedDense:
    """`Dense` batched over several networks. The first axis of every array indexes the network."""

    def __init__(self, inputs: np.ndarray, weight: np.ndarray, bias: np.ndarray):
        self.inputs = inputs
        self.weight = weight
        self.outputs = inputs @ weight.mT + bias[:, None]

    def backward(
        self, grad_output: np.ndarray, needs_input_grad: bool, needs_weight_grad: bool
    ) -> tuple:
        """Return the gradients for each network. See `Dense.backward`."""
        return (
            grad_output @ self.weight if needs_input_grad else None,
            (
                (grad_output.mT @ self.inputs, grad_output.sum(axis=1))
                if needs_weight_grad
                else None
            ),
        )


def corner_kernels(weight: np.ndarray) -> np.ndarray:
    """Embed the 3x3 kernels in the 4x4 receptive field of a pooling window, once for each corner of the window."""
    kernels = np.zeros((len(_POOL_CORNERS), *weight.shape[:2], 4, 4), weight.dtype)
    for kernel, (row, column) in zip(kernels, _POOL_CORNERS):
        kernel[:, :, row : row + 3, column : column + 3] = weight
    return kernels


class ConvolutionAndPool:
    """One forward pass of zero-padded 3x3 cross-correlation and 2x2 max pooling, with state cached for backpropagation.

    Each image row is stored with its two horizontal shifts, so three consecutive rows form the patches of the middle
    one (Cho and Brand, "MEC: memory-efficient convolution", 2017). Even and odd columns are stored separately and the
    batch axis is innermost, so pooling compares long contiguous runs of memory. Patches and unpooled values are
    materialized for one band of rows at a time, so they stay in the CPU cache.
    """

    def __init__(self, inputs: np.ndarray, weight: np.ndarray, bias: np.ndarray):
        n, _, height, width = self.shape = inputs.shape
        self.weight = weight
        self.kind = np.result_type(inputs, weight)
        self.columns = _padded_columns(inputs)
        self.band = min(
            2 * math.ceil(_VALUES_PER_BAND / (2 * len(weight) * width * n)), height
        )
        self.choices = []
        kernels = weight.transpose(0, 2, 3, 1).reshape(len(weight), -1)
        pooled = np.empty((len(weight), height // 2, width // 2 * n), self.kind)
        biases = np.repeat(bias[:, None], pooled.shape[2], axis=1)
        for start, patches in self._patches():
            left, right = kernels @ patches
            is_right = _exceeds_with_tolerance(right, left)
            np.maximum(left, right, out=left)
            upper, lower = left[::2], left[1::2]
            self.choices.append((_exceeds_with_tolerance(lower, upper), is_right))
            pooled[:, start // 2 : (start + self.band) // 2] = (
                np.maximum(upper, lower) + biases
            ).swapaxes(0, 1)
        self.outputs = pooled.reshape(-1, height // 2, width // 2, n).transpose(
            3, 0, 1, 2
        )

    def backward(
        self, grad_output: np.ndarray, needs_input_grad: bool, needs_weight_grad: bool
    ) -> tuple:
        """Backpropagate, routing each pooling window's gradient to its first maximum in row-major order."""
        n, channels, height, width = self.shape
        grad_pooled = np.ascontiguousarray(grad_output.transpose(1, 2, 3, 0)).reshape(
            len(self.weight), height // 2, -1
        )
        grad_input = (
            np.empty((channels, height, width, n), self.kind)
            if needs_input_grad
            else None
        )
        grad_kernels = np.zeros((3, 3, channels, len(self.weight)), self.kind)
        flipped = (
            self.weight[:, :, ::-1].transpose(3, 1, 2, 0).reshape(3 * channels, -1)
        )
        patch_iter = self._patches()
        for grad_band, start, grad_windows in self._unpooled(grad_pooled):
            if needs_weight_grad:
                _, patches = next(patch_iter)
                grad_kernels += (
                    (patches @ grad_band.mT)
                    .sum(axis=(0, 1))
                    .reshape(grad_kernels.shape)
                )
            if needs_input_grad:
                _accumulate_shift_gradients(
                    flipped @ grad_windows,
                    grad_input[:, start : start + grad_windows.shape[1]],
                )
        return (
            grad_input.transpose(3, 0, 1, 2) if needs_input_grad else None,
            (
                (grad_kernels.transpose(3, 2, 0, 1), grad_pooled.sum(axis=(1, 2)))
                if needs_weight_grad
                else None
            ),
        )

    def _patches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each band's start row and its patches by column parity and row. The next band overwrites the buffer."""
        n, channels, height, width = self.shape
        row_buffer = np.empty(
            (2, self.band + 2, 3, channels, width // 2 * n), self.kind
        )
        patches = _sliding_line_windows(
            row_buffer.reshape(2, self.band + 2, 3 * channels, -1)
        )
        for start in range(0, height, self.band):
            odd, even = self.columns[:, start : start + self.band + 2]
            left, right = row_buffer[:, : len(odd)].swapaxes(1, 2)
            left[0] = odd[..., :-n]
            left[1] = right[0] = even[..., :-n]
            left[2] = right[1] = odd[..., n:]
            right[2] = even[..., n:]
            yield start, patches[:, : len(odd) - 2]

    def _unpooled(
        self, grad_pooled: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield each band's unpooled gradient, a start row, and the three-row gradient windows from that row onward.

        A band's last row needs the row below it, so it is deferred to the next band, which carries over two rows.
        """
        height = self.shape[2]
        row_buffer = np.zeros(
            (2, self.band + 3, len(grad_pooled), grad_pooled.shape[2]), self.kind
        )
        grad_windows = _sliding_line_windows(row_buffer)
        for start, (is_lower, is_right) in zip(
            range(0, height, self.band), self.choices
        ):
            n_rows = len(is_right)
            is_first = start == 0
            is_last = start + self.band >= height
            grad_pooled_band = np.ascontiguousarray(
                grad_pooled[:, start // 2 : (start + n_rows) // 2].swapaxes(0, 1)
            )
            grad_pairs = np.empty(is_right.shape, self.kind)
            grad_band = row_buffer[:, 2 : 2 + n_rows]
            _route_pool_gradient(
                grad_pooled_band, is_lower, grad_pairs[::2], grad_pairs[1::2]
            )
            _route_pool_gradient(grad_pairs, is_right, *grad_band)
            if is_last:
                row_buffer[:, 2 + n_rows] = 0
            yield grad_band, start - 1 + is_first, grad_windows[
                :, int(is_first) : n_rows + is_last
            ]
            for rows in row_buffer:
                rows[:2] = rows[n_rows : n_rows + 2]


def _padded_columns(images: np.ndarray) -> np.ndarray:
    """Zero-pad the images and split them into odd and even columns, each laid out as (row, channel, column * image)."""
    n, channels, height, width = images.shape
    columns = np.empty((2, height + 2, channels, width // 2 + 1, n), images.dtype)
    columns[:, 0] = columns[:, -1] = columns[0, :, :, 0] = columns[1, :, :, -1] = 0
    source = images.transpose(2, 1, 3, 0)
    target = columns[:, 1:-1]
    if source.strides[-1] == source.itemsize:
        source = _pack_last_axis(source)
        target = _pack_last_axis(target)
    target[0, :, :, 1:], target[1, :, :, :-1] = source[:, :, 1::2], source[:, :, ::2]
    return columns.reshape(2, height + 2, channels, -1)


def _pack_last_axis(values: np.ndarray) -> np.ndarray:
    """View the last axis as a single element, which is much faster to copy than a short row of numbers."""
    return values.view(f"V{values.shape[-1] * values.itemsize}")[..., 0]


def _sliding_line_windows(buffer: np.ndarray) -> np.ndarray:
    """Return a three-row sliding window view of a contiguous buffer with one matrix per column parity and image row."""
    n_parities, height, n_rows, n_columns = buffer.shape
    return np.ndarray(
        (n_parities, height - 2, 3 * n_rows, n_columns),
        buffer.dtype,
        buffer,
        strides=buffer.strides,
    )


def _exceeds_with_tolerance(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Test `values > reference`. The tie tolerance only applies to float64, since float32 would round it away."""
    return values > (
        reference + _POOL_TIE_TOLERANCE if reference.dtype == np.float64 else reference
    )


def _route_pool_gradient(
    grad_output: np.ndarray,
    is_second: np.ndarray,
    grad_first: np.ndarray,
    grad_second: np.ndarray,
) -> None:
    np.multiply(grad_output, is_second, out=grad_second)
    np.subtract(grad_output, grad_second, out=grad_first)


def _accumulate_shift_gradients(
    grad_shifts: np.ndarray, grad_input: np.ndarray
) -> None:
    """Fill each row of `grad_input` with the summed gradients of its horizontal shifts."""
    channels, n_rows, _, n = grad_input.shape
    left, right = grad_shifts.reshape(2, n_rows, 3, channels, -1, n).swapaxes(1, 2)
    even, odd = left[1] + right[0], left[2] + right[1]
    # Zero the padding gradients so the other two shifts can safely be added across channel boundaries.
    left[0, :, :, 0] = right[2, :, :, -1] = 0
    even.reshape(n_rows, -1)[:, n:] += right[2].reshape(n_rows, -1)[:, :-n]
    odd.reshape(n_rows, -1)[:, :-n] += left[0].reshape(n_rows, -1)[:, n:]
    target = _pack_last_axis(grad_input).swapaxes(0, 1)
    target[..., ::2], target[..., 1::2] = _pack_last_axis(even), _pack_last_axis(odd)
