"""Layer shapes and forward and backward passes for the two small neural networks that `training` fits."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Layers = list[np.ndarray]
# Maps the loss gradient at the output logits to the input gradient, followed by one gradient per weight or bias array.
Backward = Callable[[np.ndarray], Layers]


@dataclass(frozen=True)
class Perceptron:
    """A multilayer perceptron with one ReLU hidden layer and a softmax output, or a single sigmoid for two classes.

    A row's first `inputs` entries are numeric features. Each remaining entry is an index into `indicators` one-hot
    inputs, or -1 for none, so a categorical feature takes one entry regardless of its cardinality.
    """

    inputs: int
    hidden: int
    classes: int
    indicators: int = 0

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each weight matrix and bias."""
        outputs = 1 if self.classes == 2 else self.classes
        return [
            (self.inputs + self.indicators, self.hidden),
            (self.hidden,),
            (self.hidden, outputs),
            (outputs,),
        ]

    def run(self, layers: Layers, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Run the forward pass, returning each row's class probabilities and the backward function."""
        hidden_weights, hidden_bias, output_weights, output_bias = layers
        numeric = inputs[:, : self.inputs]
        category_idx = inputs[:, self.inputs :].T.astype(np.intp)
        pre_activations = numeric @ hidden_weights[: self.inputs] + hidden_bias
        if self.indicators:
            mask = (category_idx >= 0)[..., None].repeat(self.hidden, axis=2)
            pre_activations += (
                hidden_weights.take(self.inputs + category_idx, axis=0) * mask
            ).sum(axis=0)
        activations = np.maximum(pre_activations, 0)
        # A sigmoid is equivalent to a two-class softmax with the first logit fixed at 0.
        logits = np.zeros((len(inputs), self.classes))
        logits[:, -len(output_bias) :] = activations @ output_weights + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))

        def backward(grad_logits: np.ndarray) -> Layers:
            grad_output = grad_logits[:, -len(output_bias) :]
            grad_hidden = grad_output @ output_weights.T * (activations > 0)
            grad_weights = numeric.T @ grad_hidden
            if self.indicators:
                flat_idx = category_idx.clip(0)[..., None] * self.hidden + np.arange(
                    self.hidden
                )
                grad_onehot = np.bincount(
                    flat_idx.ravel(),
                    (grad_hidden * mask).ravel(),
                    self.indicators * self.hidden,
                )
                grad_weights = np.vstack(
                    [grad_weights, grad_onehot.reshape(-1, self.hidden)]
                )
            layer_grads = (
                grad_weights,
                grad_hidden.sum(axis=0),
                activations.T @ grad_output,
                grad_output.sum(axis=0),
            )
            return [grad_hidden @ hidden_weights[: self.inputs].T, *layer_grads]

        return exp_logits / exp_logits.sum(axis=1, keepdims=True), backward


@dataclass(frozen=True)
class ConvolutionalNetwork:
    """A 1D convolution with ReLU, max pooling of size 2, and a binary `Perceptron` head."""

    inputs: int
    filters: int
    width: int
    hidden: int

    @property
    def _pairs(self) -> int:
        return (self.inputs - self.width + 1) // 2

    @property
    def _head(self) -> Perceptron:
        return Perceptron(self._pairs * self.filters, self.hidden, 2)

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shape of each weight matrix and bias."""
        return [(self.width, self.filters), (self.filters,), *self._head.shapes]

    def run(self, layers: Layers, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Run the forward pass, returning each row's class probabilities and the backward function."""
        kernels, bias, *head_layers = layers
        positions = np.arange(2 * self._pairs)[:, None] + np.arange(self.width)
        patches = inputs[:, positions].reshape(-1, self.width)
        conv_output = (patches @ kernels + bias).reshape(-1, 2, self.filters)
        pooled = np.maximum(np.maximum(conv_output[:, 0], conv_output[:, 1]), 0)
        probabilities, head_backward = self._head.run(
            head_layers, pooled.reshape(len(inputs), -1)
        )

        def backward(grad_logits: np.ndarray) -> Layers:
            grad_pooled, *head_grads = head_backward(grad_logits)
            grad_max = grad_pooled.reshape(pooled.shape) * (pooled > 0)
            grad_first = grad_max * (conv_output[:, 0] >= conv_output[:, 1])
            grad_conv = np.stack([grad_first, grad_max - grad_first], axis=1).reshape(
                -1, self.filters
            )
            return [None, patches.T @ grad_conv, grad_conv.sum(axis=0), *head_grads]

        return probabilities, backward


Network = Perceptron | ConvolutionalNetwork


def as_layers(network: Network, weights: np.ndarray) -> Layers:
    """Return the network's weight matrices and biases as views of a flat weight vector."""
    ends = np.cumsum([np.prod(shape) for shape in network.shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(weights, ends[:-1]), network.shapes)
    ]


def initial_weights(network: Network, seed: int) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases as one flat vector."""
    rng = np.random.default_rng(seed)
    bounds = [
        np.sqrt(6 / sum(shape)) if len(shape) == 2 else 0.0 for shape in network.shapes
    ]
    return np.concatenate(
        [
            rng.uniform(-bound, bound, shape).ravel()
            for bound, shape in zip(bounds, network.shapes)
        ]
    )
