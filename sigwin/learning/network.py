"""Temporal convolutional autoencoder, applied row by row in Spark tasks.

Tensors are named ``<block>.<layer>.<kind>``, and their shapes determine all layer widths. Signals are never batched,
so a result does not depend on which other signals are processed with it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np

from sigwin.learning.layers import ResidualBlock, BlockChain, Layer, Tape, Tensors

# Dilations of the two convolutions in each of the four encoder and decoder blocks.
DILATIONS = ((1, 1), (2, 4), (8, 16), (32, 64))

_CHUNK_STEPS = 1536


@dataclass(frozen=True)
class Architecture:
    """Encoder settings that cannot be inferred from the tensor shapes.

    ``hierarchical`` has one head after the second block and one after the fourth; ``multiscale`` has one head on both;
    ``single`` has one head on the fourth only. A ``causal`` encoder never reads future time steps.
    """

    heads: Literal["hierarchical", "multiscale", "single"] = "hierarchical"
    causal: bool = False

    @property
    def head_inputs(self) -> dict[str, tuple[str, ...]]:
        """The blocks whose mean-pooled outputs feed each head, with the heads in embedding order."""
        return {
            "hierarchical": {"head2": ("enc4",), "head1": ("enc2",)},
            "multiscale": {"head1": ("enc2", "enc4")},
            "single": {"head1": ("enc4",)},
        }[self.heads]


class Encoder:
    """Encodes a signal of any length as an embedding vector. Raises ``KeyError`` if a tensor is missing.

    Blocks compute in single precision. Raw pixel values nearly cancel in the first block, which causes most of the
    embedding's rounding error, so ``precise`` runs that block in double precision.
    """

    def __init__(
        self,
        tensors: Tensors,
        architecture: Architecture = Architecture(),
        precise: bool = True,
    ) -> None:
        self.chain = BlockChain(
            [
                ResidualBlock(
                    tensors,
                    f"enc{i}",
                    dilations,
                    architecture.causal,
                    np.float64 if precise and i == 1 else np.float32,
                )
                for i, dilations in enumerate(DILATIONS, start=1)
            ]
        )
        self.heads = [
            (Layer(tensors, {f"{head}.linear": [0]}, f"{head}.bn", np.float64), blocks)
            for head, blocks in architecture.head_inputs.items()
        ]
        self.pooled_blocks = {name for _, blocks in self.heads for name in blocks}

    @property
    def level_sizes(self) -> list[int]:
        """The number of dimensions that each head contributes to the embedding."""
        return [head.width for head, _ in self.heads]

    def time_means(
        self, signal: np.ndarray, tape: Tape | None = None
    ) -> dict[str, np.ndarray]:
        """Mean-pool block outputs over time.

        To bound memory, long signals are processed in chunks that overlap by the receptive field, unless recording
        to a ``tape``.
        """
        length = signal.shape[1]
        overlap = self.chain.reach
        chunk_size = (
            length if tape is not None or length < 2 * _CHUNK_STEPS else _CHUNK_STEPS
        )
        means = dict.fromkeys(self.pooled_blocks, np.zeros(1))
        for start in range(0, length, chunk_size):
            left_context = min(start, overlap)
            for name, output in self.chain.run(
                signal[:, start - left_context : start + chunk_size + overlap], {}, tape
            ):
                if name in means:
                    means[name] = (
                        means[name]
                        + output[:, left_context : left_context + chunk_size].sum(
                            axis=1
                        )
                        / length
                    )
        return means

    def levels(self, signal: np.ndarray, tape: Tape | None = None) -> list[np.ndarray]:
        """Return the output of each head."""
        return self.levels_from(self.time_means(signal, tape), tape)

    def levels_from(self, means: Tensors, tape: Tape | None = None) -> list[np.ndarray]:
        """Return the output of each head, given a signal's :meth:`time_means`."""
        levels = []
        for head, blocks in self.heads:
            stacked = np.concatenate([[1.0], *(means[name] for name in blocks)])[
                :, None
            ]
            level = head.activate(head.folded @ stacked, np.empty((head.width, 1)))
            if tape is not None:
                tape[head] = [stacked[1:]], None, level
            levels.append(level[:, 0])
        return levels

    def __call__(self, signal: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate(self.levels(np.asarray(signal))).astype(np.float32)

    def backward(self, level_gradients: Sequence[np.ndarray], tape: Tape) -> None:
        """Accumulate parameter gradients for the pass recorded in ``tape``, given the gradients of the head outputs."""
        outputs = {block.name: tape[block.second][-1] for block in self.chain.blocks}
        grad_pooled = {}
        for (head, blocks), gradient in zip(self.heads, level_gradients, strict=True):
            (grad_concat,), _ = head.backward(gradient[:, None], tape)
            for name in blocks:
                channels, steps = outputs[name].shape
                grad_pooled[name], grad_concat = (
                    grad_concat[:channels] / steps
                ).astype(np.float32), grad_concat[channels:]
        gradient = np.zeros_like(outputs[self.chain.blocks[-1].name])
        for block in reversed(self.chain.blocks):
            if block.name in grad_pooled:
                gradient += grad_pooled[block.name]
            gradient, _ = block.backward(gradient, tape)


class Autoencoder:
    """An encoder and a causal decoder that reconstructs the signal from the signal itself and the encoder's levels."""

    def __init__(
        self,
        tensors: Tensors,
        architecture: Architecture = Architecture(),
        precise: bool = True,
    ) -> None:
        self.encoder = Encoder(tensors, architecture, precise)
        self.decoder = BlockChain(
            [
                ResidualBlock(
                    tensors,
                    f"dec{i}",
                    dilations,
                    causal=True,
                    dtype=np.float32,
                    last=i == len(DILATIONS),
                )
                for i, dilations in enumerate(DILATIONS, start=1)
            ]
        )
        # Block 1 is conditioned on the first level and block 3 on the last; with one head these are the same level.
        self.projections = {
            name: (tensors[f"{name}.proj.weight"], tensors[f"{name}.proj.bias"], level)
            for name, level in (("dec1", 0), ("dec3", -1))
        }
        self.projection_gradients = {
            f"{name}.proj.{kind}": np.zeros(tensors[f"{name}.proj.{kind}"].shape)
            for name in self.projections
            for kind in ("weight", "bias")
        }

    def offsets(self, levels: Sequence[np.ndarray]) -> Tensors:
        """Project the encoder's levels to the offsets added in the first layer of each conditioned decoder block."""
        return {
            name: weight @ levels[level] + bias
            for name, (weight, bias, level) in self.projections.items()
        }

    def _decode(
        self,
        decoder_input: np.ndarray,
        levels: Sequence[np.ndarray],
        tape: Tape | None = None,
    ) -> np.ndarray:
        *_, (_, reconstruction) = self.decoder.run(
            decoder_input, self.offsets(levels), tape
        )
        return reconstruction

    @property
    def layers(self) -> list[Layer]:
        """All layers in topological order."""
        return [
            *self.encoder.chain.layers,
            *(head for head, _ in self.encoder.heads),
            *self.decoder.layers,
        ]

    def reconstruct(self, signal: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the reconstructed channels of a signal."""
        signal = np.asarray(signal)
        return list(self._decode(signal, self.encoder.levels(signal)).copy())

    def loss(self, signal: Sequence[np.ndarray]) -> float:
        """Return the sum of squared errors between the signal and its reconstruction."""
        return float(
            np.square(np.subtract(self.reconstruct(signal), signal), dtype=float).sum()
        )

    def normalised_output(
        self, signal: np.ndarray, norm: str, means: Tensors | None = None
    ) -> np.ndarray:
        """Return the output of the normalisation layer ``norm`` for a signal.

        Later blocks are skipped. For a head or decoder layer, passing the pooled ``means`` also skips the encoder blocks.
        """
        if norm.startswith("enc"):
            return self.encoder.chain.output_of(norm, signal, {}).copy()
        levels = self.encoder.levels_from(means or self.encoder.time_means(signal))
        if norm.startswith("dec"):
            return self.decoder.output_of(norm, signal, self.offsets(levels)).copy()
        return next(
            level[:, None]
            for (head, _), level in zip(self.encoder.heads, levels)
            if head.norm == norm
        )

    def backpropagate(self, signal: np.ndarray, decoder_input: np.ndarray) -> None:
        """Accumulate the gradients of the reconstruction loss for ``signal``, feeding ``decoder_input`` to the decoder."""
        tape: Tape = {}
        levels = self.encoder.levels(signal, tape)
        gradient = 2 * (self._decode(decoder_input, levels, tape) - signal)
        level_gradients = [np.zeros_like(level) for level in levels]
        for block in reversed(self.decoder.blocks):
            gradient, grad_offset = block.backward(gradient, tape)
            if block.name in self.projections:
                weight, _, level = self.projections[block.name]
                self.projection_gradients[f"{block.name}.proj.weight"] += np.outer(
                    grad_offset, levels[level]
                )
                self.projection_gradients[f"{block.name}.proj.bias"] += grad_offset
                level_gradients[level] += grad_offset @ weight
        self.encoder.backward(level_gradients, tape)

    def gradients(self) -> dict[str, np.ndarray]:
        """Return the gradients of all trainable tensors, accumulated over all :meth:`backpropagate` calls."""
        grads = dict(self.projection_gradients)
        for layer in self.layers:
            grads |= layer.gradients()
        return grads
