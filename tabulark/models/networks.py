"""Small feed-forward networks for training and inference: convolution blocks, hidden layers and an output layer."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tabulark.functions.arrow import in_slices, to_lists, to_matrix
from tabulark.models.layers import ACTIVATIONS, ConvolutionAndPool, Dense, StackedDense

# Rows are processed in slices of about this many input values, so the layers' intermediate buffers stay in cache.
_VALUES_PER_SLICE = 200_000
_LAYER_BY_WEIGHT_AXES = {2: Dense, 3: StackedDense, 4: ConvolutionAndPool}


@dataclass(frozen=True)
class Architecture:
    """Layer configuration of a regressor (one output) or softmax classifier. Images are (channels, height, width)."""

    input_shape: tuple[int, ...]
    outputs: int
    conv_channels: tuple[int, ...] = ()
    hidden: tuple[int, ...] = ()
    activation: str = "relu"

    @property
    def slice_rows(self) -> int:
        return math.ceil(_VALUES_PER_SLICE / math.prod(self.input_shape))

    def layer_shapes(self) -> dict[str, tuple[int, ...]]:
        """Map each layer name to its weight shape, output dimension first."""
        shapes, (channels, *spatial_dims) = {}, self.input_shape
        for layer_number, out_channels in enumerate(self.conv_channels, 1):
            if any(dim % 2 for dim in spatial_dims):
                raise ValueError(
                    f"images of shape {self.input_shape} cannot be halved {layer_number} times"
                )
            shapes[f"conv{layer_number}"] = (out_channels, channels, 3, 3)
            channels, spatial_dims = out_channels, [dim // 2 for dim in spatial_dims]
        widths = [channels * math.prod(spatial_dims), *self.hidden, self.outputs]
        for layer_number, (n_in, n_out) in enumerate(zip(widths, widths[1:]), 1):
            shapes[f"fc{layer_number}" if self.hidden else "fc"] = (n_out, n_in)
        return shapes

    def tensor_shapes(self) -> dict[str, tuple[int, ...]]:
        """Map each trainable tensor name to its shape, in the order of the flat parameter vector."""
        layers = self.layer_shapes().items()
        return {
            f"{name}.{suffix}": s
            for name, shape in layers
            for suffix, s in (("weight", shape), ("bias", shape[:1]))
        }


@dataclass(frozen=True)
class Network:
    """An architecture, its flat parameter vector, and the mean and scale of each input feature or channel."""

    design: Architecture
    parameters: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def untrained(
        cls, architecture: Architecture, mean: np.ndarray, scale: np.ndarray, seed: int
    ) -> "Network":
        """Initialise a network with weights and biases drawn uniformly within +/- 1 / sqrt(fan_in)."""
        rng = np.random.default_rng(seed)
        layer_params = []
        for n_out, *input_dims in architecture.layer_shapes().values():
            layer_params.append(
                rng.uniform(-1, 1, n_out * (math.prod(input_dims) + 1))
                / math.sqrt(math.prod(input_dims))
            )
        return cls(
            architecture,
            np.concatenate(layer_params).astype(np.float32),
            np.ones(0),
            np.ones(0),
        ).scaled_by(mean, scale)

    @classmethod
    def from_tensors(
        cls, architecture: Architecture, tensors: Mapping[str, np.ndarray]
    ) -> "Network":
        """Build a network from named tensors, validating them against the architecture."""
        trainable = architecture.tensor_shapes()
        for name, shape in (
            trainable
            | dict.fromkeys(["input.mean", "input.scale"], architecture.input_shape[:1])
        ).items():
            if name not in tensors:
                raise ValueError(f"tensor {name} is missing")
            if tensors[name].shape != shape:
                raise ValueError(
                    f"tensor {name} has shape {tensors[name].shape}, but the design needs {shape}"
                )
        parameters = np.concatenate([tensors[name].ravel() for name in trainable])
        return cls(
            architecture, parameters, tensors["input.mean"], tensors["input.scale"]
        )

    def tensors(self) -> dict[str, np.ndarray]:
        """Return all tensors by name. Trainable tensors are views of `parameters`."""
        tensors, start = {}, 0
        for name, shape in self.design.tensor_shapes().items():
            tensors[name] = self.parameters[start : start + math.prod(shape)].reshape(
                shape
            )
            start += math.prod(shape)
        return tensors | {"input.mean": self.mean, "input.scale": self.scale}

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the (weight, bias) pair of each layer."""
        *trainable, _, _ = self.tensors().values()
        return list(zip(trainable[::2], trainable[1::2]))

    def scaled_by(self, mean: np.ndarray, scale: np.ndarray) -> "Network":
        """Return a copy with the given input statistics, cast to float32 to match their saved precision."""
        return replace(
            self, mean=np.asarray(mean, np.float32), scale=np.asarray(scale, np.float32)
        )

    def in_precision(self, dtype: type) -> "Network":
        """Return a copy that computes in the given floating-point dtype."""
        return replace(self, parameters=self.parameters.astype(dtype))

    def standardize(self, raw_inputs: np.ndarray) -> np.ndarray:
        """Standardise raw rows and convert them to the network's input shape and dtype."""
        values = raw_inputs.reshape(len(raw_inputs), len(self.mean), -1).astype(
            self.parameters.dtype
        )
        values -= self.mean[:, None]
        values /= self.scale[:, None]
        return values.reshape(len(raw_inputs), *self.design.input_shape)

    def slices(self, n_rows: int) -> Iterator[slice]:
        """Split `n_rows` rows into slices, one per forward pass."""
        step = self.design.slice_rows
        return (slice(start, start + step) for start in range(0, n_rows, step))

    def run(self, inputs: np.ndarray) -> "ForwardPass":
        """Run a forward pass on standardised inputs."""
        return ForwardPass(self.layers(), self.design.activation, inputs)

    def outputs(self, raw_inputs: np.ndarray) -> np.ndarray:
        """Compute the final layer's outputs for any number of raw rows."""
        return np.concatenate(
            [
                self.run(self.standardize(raw_inputs[rows])).outputs
                for rows in self.slices(len(raw_inputs))
            ]
        )


class ForwardPass:
    """A forward pass with an activation between layers. Caches intermediate values for backpropagation."""

    def __init__(
        self,
        layers: Sequence[tuple[np.ndarray, np.ndarray]],
        activation: str,
        inputs: np.ndarray,
    ):
        self.activation = ACTIVATIONS[activation]
        self.inputs = []
        self.steps = []
        for weight, bias in layers:
            self.inputs.append(
                self.activation.value(self.steps[-1].outputs) if self.steps else inputs
            )
            self.steps.append(
                _LAYER_BY_WEIGHT_AXES[weight.ndim](self.inputs[-1], weight, bias)
            )
        self.outputs = self.steps[-1].outputs

    def input_gradient(self, gradient: np.ndarray) -> np.ndarray:
        """Backpropagate the output gradient to each row's inputs."""
        for layer_index in reversed(range(len(self.steps))):
            gradient, _ = self._backward(layer_index, gradient, True, False)
        return gradient

    def parameter_gradient(self, gradient: np.ndarray) -> np.ndarray:
        """Backpropagate the output gradient to the parameters, summing over rows."""
        param_grads = []
        for layer_index in reversed(range(len(self.steps))):
            gradient, (weight_grad, bias_grad) = self._backward(
                layer_index, gradient, layer_index > 0, True
            )
            param_grads += [bias_grad, weight_grad.reshape(*bias_grad.shape[:-1], -1)]
        return np.concatenate(param_grads[::-1], axis=-1)

    def _backward(
        self,
        layer_index: int,
        gradient: np.ndarray,
        needs_input_grad: bool,
        needs_param_grads: bool,
    ) -> tuple:
        gradient, param_grads = self.steps[layer_index].backward(
            gradient, needs_input_grad, needs_param_grads
        )
        if layer_index:
            gradient = gradient * self.activation.slope(
                self.steps[layer_index - 1].outputs, self.inputs[layer_index]
            )
        return gradient, param_grads


def compute_network_outputs(
    networks: Sequence[Network], raw_inputs: np.ndarray
) -> list[np.ndarray]:
    """Compute each network's `outputs` for the same rows.

    If all networks share their preprocessing and start with a convolution of the same shape, such as checkpoints of
    one training run, the images are preprocessed once and the first layers are fused into one wide convolution.
    """
    if len(networks) < 2 or not all(
        _can_share_preprocessing(network, networks[0]) for network in networks
    ):
        return [network.outputs(raw_inputs) for network in networks]
    all_layers = [network.layers() for network in networks]
    all_outputs = [[] for _ in networks]
    weight, bias = map(np.concatenate, zip(*(layers[0] for layers in all_layers)))
    for rows in networks[0].slices(len(raw_inputs)):
        pooled = ConvolutionAndPool(
            networks[0].standardize(raw_inputs[rows]), weight, bias
        ).outputs
        for network, layers, feature_maps, outputs in zip(
            networks, all_layers, np.split(pooled, len(networks), axis=1), all_outputs
        ):
            activation = network.design.activation
            outputs.append(
                ForwardPass(
                    layers[1:], activation, ACTIVATIONS[activation].value(feature_maps)
                ).outputs
            )
    return list(map(np.concatenate, all_outputs))


def _can_share_preprocessing(left: Network, right: Network) -> bool:
    first_layer_specs = {
        (net.design.input_shape, net.design.conv_channels[:1], net.parameters.dtype)
        for net in (left, right)
    }
    same_scaling = np.array_equal(left.mean, right.mean) and np.array_equal(
        left.scale, right.scale
    )
    return (
        bool(left.design.conv_channels) and len(first_layer_specs) == 1 and same_scaling
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log-probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def compute_losses_and_gradients(
    outputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's loss and its gradient, using squared error for one output and cross-entropy otherwise."""
    if outputs.shape[1] == 1:
        errors = outputs - targets[:, None].astype(outputs.dtype)
        return errors[:, 0] ** 2, 2 * errors
    log_probs = log_softmax(outputs)
    true_class = (np.arange(len(targets)), targets)
    gradient = np.exp(log_probs)
    # Compute p - 1 as the negated sum of the other probabilities to avoid catastrophic cancellation near p = 1.
    gradient[true_class] = 0
    gradient[true_class] = -gradient.sum(axis=1)
    return -log_probs[true_class], gradient


def predictions(networks: Sequence[Network], features: Column | str) -> Column:
    """Return an array column of each regressor's prediction, computed in double precision."""
    float64_networks = [network.in_precision(np.float64) for network in networks]

    def predict(column: pa.Array) -> pa.Array:
        outputs = [network.outputs(to_matrix(column)) for network in float64_networks]
        return to_lists(np.hstack([np.zeros((len(column), 0)), *outputs]))

    return in_slices(predict, "array<double>", features, rows=10_000)


def log_probabilities(network: Network, pixels: Column | str) -> Column:
    """Return an array column of a classifier's per-class log-probabilities, computed in double precision."""
    float64_network = network.in_precision(np.float64)

    def classify(column: pa.Array) -> pa.Array:
        return to_lists(log_softmax(float64_network.outputs(to_matrix(column))))

    return in_slices(classify, "array<double>", pixels, rows=1_000)
