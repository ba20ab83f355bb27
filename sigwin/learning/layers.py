"""Forward and backward passes of the autoencoder's layers for a single signal of shape (channels, time steps).

Each convolution is fused with its ReLU and batch normalisation into one matrix multiplication and one clamp.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from copy import copy
from itertools import takewhile
from typing import Self

import numpy as np

Tensors = Mapping[str, np.ndarray]

# Values saved during the forward pass for backpropagation: each layer's inputs, offset and output.
Tape = dict["Layer", tuple]

NORM_EPSILON = 1e-5

# Up to this many operations, OpenBLAS multiplies matrices without repacking them, which is over twice as fast.
_SMALL_MATMUL_THRESHOLD = 1_000_000

# Buffer rows are padded to an odd multiple of this length, so they are cache-line aligned but spread across cache sets.
_ROW_ALIGNMENT = 16
_CACHE_LINE_BYTES = 64
# Maximum number of row lengths for which a chain caches its buffer views.
_MAX_LAYOUTS = 128


def _allocate_aligned_zeros(size: int, dtype: type) -> np.ndarray:
    """Allocate a zero-filled vector aligned to a cache line."""
    raw = np.zeros(size * np.dtype(dtype).itemsize + _CACHE_LINE_BYTES, np.uint8)
    start = -raw.ctypes.data % _CACHE_LINE_BYTES
    return raw[start : start - _CACHE_LINE_BYTES].view(dtype)


def _build_shift_assignments(
    target: np.ndarray, source: np.ndarray, shift: int
) -> list[tuple[np.ndarray, np.ndarray | int]]:
    """Return (destination, value) pairs that fill ``target`` with ``source`` read ``shift`` steps ahead, zero-padded.

    ``target`` must be contiguous. All rows are shifted in one flat copy, then values that cross rows are zeroed.
    """
    flat_target = target.reshape(-1)
    flat_source = source.reshape(-1)
    if shift > 0:
        return [(flat_target[:-shift], flat_source[shift:]), (target[:, -shift:], 0)]
    if shift < 0:
        return [(flat_target[-shift:], flat_source[:shift]), (target[:, :-shift], 0)]
    return [(target, source)]


def _stack_taps(taps: Sequence[tuple[np.ndarray, int]]) -> np.ndarray:
    """Vertically stack signals of the same length and dtype, applying each one's time shift."""
    (first, _), row = taps[0], 0
    stacked = np.empty(
        (sum(len(values) for values, _ in taps), first.shape[1]), first.dtype
    )
    for values, shift in taps:
        for target, source in _build_shift_assignments(
            stacked[row : row + len(values)], values, shift
        ):
            target[...] = source
        row += len(values)
    return stacked


class Layer:
    """Fused ``norm(relu(sum of linear maps + offset))``, where each map reads its input at a set of time shifts.

    The first column of ``folded`` is the bias. The rest are the weights, ordered by map, tap and input channel.
    """

    def __init__(
        self,
        tensors: Tensors,
        maps: dict[str, Sequence[int]],
        norm: str | None,
        dtype: type,
    ) -> None:
        self.maps, self.norm = maps, norm
        self.shapes = {name: tensors[f"{name}.weight"].shape for name in maps}
        bias = sum(tensors[f"{name}.bias"].astype(float) for name in maps)
        tap_weights = [
            np.atleast_3d(tensors[f"{name}.weight"]).transpose(2, 0, 1) for name in maps
        ]
        self.weights = np.column_stack(
            [bias, *(tap for taps in tap_weights for tap in taps)]
        )

        self.scale = np.ones_like(bias)
        shift = np.zeros_like(bias)
        if norm:
            self.mean = tensors[f"{norm}.mean"]
            self.deviation = np.sqrt(
                tensors[f"{norm}.var"].astype(float) + NORM_EPSILON
            )
            self.scale = tensors[f"{norm}.weight"] / self.deviation
            shift = tensors[f"{norm}.bias"] - self.mean * self.scale
        folded = self.weights * self.scale[:, None]
        folded[:, 0] += shift
        self.folded = folded.astype(dtype)
        self.at_rest = shift.astype(dtype)[:, None]
        self.transposed = [
            np.vstack(taps * self.scale[:, None]).T.astype(dtype, order="C")
            for taps in tap_weights
        ]

        # A negative normalisation scale turns the ReLU's lower bound into an upper bound.
        is_negative = (self.scale < 0)[:, None]
        self.floor = np.where(is_negative, dtype(-np.inf), self.at_rest)
        self.ceiling = (
            np.where(is_negative, self.at_rest, dtype(np.inf))
            if is_negative.any()
            else None
        )

        self.tap_gradients = [
            np.zeros(matrix.T.shape, dtype) for matrix in self.transposed
        ]
        self.bias_gradient, self.shift_gradient, self.scale_gradient_of_offsets = (
            np.zeros((3, len(shift)), dtype)
        )

    @property
    def width(self) -> int:
        """The number of output channels."""
        return len(self.folded)

    def activate(
        self, product: np.ndarray, output: np.ndarray, offset: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the offset and clamp to the product of ``folded`` and the stacked inputs, writing to ``output``."""
        if offset is not None:
            product += (self.scale * offset).astype(product.dtype)[:, None]
        np.maximum(product, self.floor, out=output)
        return (
            output
            if self.ceiling is None
            else np.minimum(output, self.ceiling, out=output)
        )

    def unnormalised(
        self, inputs: Sequence[np.ndarray], offset: np.ndarray | float = 0
    ) -> np.ndarray:
        """Return the activations before normalisation, given one input per map."""
        taps = [
            (values, shift)
            for values, shifts in zip(inputs, self.maps.values())
            for shift in shifts
        ]
        product = self.weights[:, 1:].astype(self.folded.dtype) @ _stack_taps(taps)
        product += (self.weights[:, 0] + offset).astype(product.dtype)[:, None]
        return np.maximum(product, 0, out=product)

    def backward(
        self, grad_output: np.ndarray, tape: Tape
    ) -> tuple[list[np.ndarray], np.ndarray | None]:
        """Accumulate the parameter gradients and return the gradients with respect to the inputs and the offset."""
        inputs, offset, output = tape[self]
        masked_grad = grad_output * (output != self.at_rest)
        ones = np.ones(output.shape[1], output.dtype)
        grad_inputs, grad_bias = [], masked_grad @ ones
        for values, shifts, transposed, total in zip(
            inputs, self.maps.values(), self.transposed, self.tap_gradients
        ):
            stacked = (
                _stack_taps([(masked_grad, -shift) for shift in shifts])
                if any(shifts)
                else masked_grad
            )
            grad_inputs.append(transposed @ stacked)
            total += stacked @ values.T
        self.bias_gradient += grad_bias
        self.shift_gradient += grad_output @ ones
        if offset is None:
            return grad_inputs, None
        self.scale_gradient_of_offsets += grad_bias * offset
        return grad_inputs, self.scale * grad_bias

    def gradients(self) -> dict[str, np.ndarray]:
        """Return the accumulated gradients of the unfused tensors. The normalisation mean and variance are frozen."""
        tap_grads = [
            total.reshape(-1, self.width, total.shape[1])
            for total in self.tap_gradients
        ]
        grads = {}
        for (name, shape), taps in zip(self.shapes.items(), tap_grads):
            grads[f"{name}.weight"] = (
                (taps * self.scale[:, None]).transpose(1, 2, 0).reshape(shape)
            )
            grads[f"{name}.bias"] = self.bias_gradient * self.scale
        if self.norm:
            grad_folded = np.column_stack(
                [self.bias_gradient, *(tap for taps in tap_grads for tap in taps)]
            )
            grad_scale = (
                np.vecdot(grad_folded, self.weights) + self.scale_gradient_of_offsets
            )
            grads[f"{self.norm}.weight"] = (
                grad_scale - self.mean * self.shift_gradient
            ) / self.deviation
            grads[f"{self.norm}.bias"] = self.shift_gradient
        return grads


class ResidualBlock:
    """Two dilated convolutions with a pointwise skip connection around both."""

    def __init__(
        self,
        tensors: Tensors,
        name: str,
        dilations: Sequence[int],
        causal: bool,
        dtype: type,
        last: bool = False,
    ) -> None:
        def get_tap_shifts(conv: str, dilation: int) -> list[int]:
            kernel_size = tensors[f"{name}.{conv}.weight"].shape[2]
            anchor_tap = kernel_size - 1 if causal else kernel_size // 2
            return [(tap - anchor_tap) * dilation for tap in range(kernel_size)]

        self.name = name
        self.dtype = dtype
        self.channels = tensors[f"{name}.conv1.weight"].shape[1]
        self.first_shifts = get_tap_shifts("conv1", dilations[0])
        self.second_shifts = get_tap_shifts("conv2", dilations[1])
        second_maps = {f"{name}.conv2": self.second_shifts, f"{name}.skip": [0]}
        self.first = Layer(
            tensors, {f"{name}.conv1": self.first_shifts}, f"{name}.bn1", dtype
        )
        self.second = Layer(
            tensors, second_maps, None if last else f"{name}.bn2", dtype
        )

    def backward(
        self, grad_output: np.ndarray, tape: Tape
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Backpropagate and return the gradients with respect to the input and the first layer's offset."""
        (grad_hidden, grad_skip), _ = self.second.backward(grad_output, tape)
        (grad_input,), grad_offset = self.first.backward(grad_hidden, tape)
        grad_input += grad_skip
        return grad_input, grad_offset


def _get_tap_row_slices(
    shifts: Sequence[int], channels: int, start: int
) -> dict[int, slice]:
    """Map each tap's shift to its buffer rows, beginning at ``start`` and placing the unshifted tap last."""
    row_starts = {
        shift: start + i * channels
        for i, shift in enumerate(sorted(shifts, key=lambda shift: shift == 0))
    }
    return {
        shift: slice(row_starts[shift], row_starts[shift] + channels)
        for shift in shifts
    }


class _BufferedLayer:
    """A layer mapped to rows of a chain's buffer. ``column_rows`` gives the input row of each ``folded`` column."""

    def __init__(
        self,
        layer: Layer,
        taps: dict[int, slice],
        column_rows: list,
        output_rows: slice,
    ) -> None:
        rows = np.r_[*column_rows]
        self.layer = layer
        self.taps = taps
        self.output_rows = output_rows
        self.matrix = np.ascontiguousarray(layer.folded[:, rows.argsort()])
        self.read_rows = slice(rows.min(), rows.max() + 1)

    def bound(self, buffer: np.ndarray, products: np.ndarray) -> Self:
        """Return a copy with precomputed views of ``buffer``, since creating them costs about as much as using them."""
        step = copy(self)
        step.product, step.rows = products[: self.layer.width], buffer[self.output_rows]
        tap_assignments = [
            _build_shift_assignments(buffer[rows], buffer[self.taps[0]], shift)
            for shift, rows in self.taps.items()
            if shift
        ]
        step.copies = [
            assignment for assignments in tap_assignments for assignment in assignments
        ]
        tile_width = max(512, _SMALL_MATMUL_THRESHOLD // self.matrix.size // 64 * 64)
        tile_slices = [
            slice(start, start + tile_width)
            for start in range(0, buffer.shape[1], tile_width)
        ]
        step.tiles = [
            (cols.start, buffer[self.read_rows, cols], step.product[:, cols])
            for cols in tile_slices
        ]
        return step

    def run(self, length: int, offset: np.ndarray | None = None) -> np.ndarray:
        """Compute the output for ``length`` time steps. The rest of each row is zeroed to pad the next layer's input."""
        for target, source in self.copies:
            target[...] = source
        for start, stacked, product in self.tiles:
            if start < length:
                np.matmul(
                    self.matrix,
                    stacked[:, : length - start],
                    out=product[:, : length - start],
                )
        self.layer.activate(self.product, self.rows, offset)[:, length:] = 0
        return self.rows[:, :length]


class BlockChain:
    """Runs residual blocks sequentially in one shared buffer that stays in the CPU cache. Not thread-safe.

    The buffer holds a block's input and its shifted copies, then a bias row of ones, then the hidden activations and
    their shifted copies. Each convolution therefore reads a contiguous range of rows, and each layer writes directly
    to the next layer's input. Where the blocks' dtype changes, the rest run in a nested chain with its own buffer.
    """

    def __init__(self, blocks: Sequence[ResidualBlock]) -> None:
        self.blocks = blocks
        self.layers = [
            layer for block in blocks for layer in (block.first, block.second)
        ]
        # Receptive field radius: the maximum distance in time steps at which an input affects an output.
        self.reach = sum(
            max(map(abs, b.first_shifts)) + max(map(abs, b.second_shifts))
            for b in blocks
        )
        self.dtype = blocks[0].dtype
        blocks = list(takewhile(lambda block: block.dtype == self.dtype, blocks))
        self.rest = (
            BlockChain(self.blocks[len(blocks) :])
            if len(blocks) < len(self.blocks)
            else None
        )

        bias_row = max(
            max(len(block.first_shifts) * block.channels, block.second.width)
            for block in blocks
        )
        self.height = (
            bias_row
            + 1
            + max(len(block.second_shifts) * block.first.width for block in blocks)
        )
        self.input_rows = slice(bias_row - blocks[0].channels, bias_row)
        self.input = None
        self.steps = {}
        self.memory = np.empty(0, self.dtype)
        self.layouts = {}
        for block in blocks:
            input_taps = _get_tap_row_slices(
                block.first_shifts,
                block.channels,
                bias_row - len(block.first_shifts) * block.channels,
            )
            hidden_taps = _get_tap_row_slices(
                block.second_shifts, block.first.width, bias_row + 1
            )
            output_rows = slice(bias_row - block.second.width, bias_row)
            self.steps[block.name] = (
                _BufferedLayer(
                    block.first,
                    input_taps,
                    [bias_row, *input_taps.values()],
                    hidden_taps[0],
                ),
                _BufferedLayer(
                    block.second,
                    hidden_taps,
                    [bias_row, *hidden_taps.values(), input_taps[0]],
                    output_rows,
                ),
            )

    def __reduce__(self) -> tuple:
        """Pickle only the blocks, because views of the buffer would be serialised as independent copies."""
        return type(self), (self.blocks,)

    def _lay_out(
        self, width: int
    ) -> tuple[np.ndarray, dict[str, list[_BufferedLayer]]]:
        """Return a buffer with rows of length ``width`` and the steps bound to it. All widths share the same memory."""
        height = self.height + max(layer.width for layer in self.layers)
        if len(self.memory) < height * width or len(self.layouts) == _MAX_LAYOUTS:
            self.memory, self.layouts = (
                _allocate_aligned_zeros(height * width, self.dtype),
                {},
            )
        buffer, products = np.split(
            self.memory[: height * width].reshape(height, width), [self.height]
        )
        return buffer, {
            name: [step.bound(buffer, products) for step in pair]
            for name, pair in self.steps.items()
        }

    def _resize(self, width: int) -> None:
        self.layouts[width] = buffer, self.steps = self.layouts.get(
            width
        ) or self._lay_out(width)
        self.input, buffer[self.input_rows.stop] = buffer[self.input_rows], 1

    def run(
        self, signal: np.ndarray, offsets: Tensors, tape: Tape | None
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield each block's name and output, which the next block overwrites. ``offsets`` is keyed by block name."""
        length = signal.shape[1]
        width = (math.ceil(length / _ROW_ALIGNMENT) | 1) * _ROW_ALIGNMENT
        if self.input is None or self.input.shape[1] != width:
            self._resize(width)
        if len(signal) != len(self.input):
            raise ValueError(
                f"The model takes {len(self.input)} channels, not {len(signal)}."
            )
        self.input[:, :length], self.input[:, length:] = signal, 0
        for name, (first, second) in self.steps.items():
            hidden = first.run(length, offsets.get(name))
            output = second.run(length)
            if tape is not None:
                signal = signal.astype(self.dtype, copy=False)
                hidden = hidden.copy()
                output = output.copy()
                tape[first.layer] = [signal], offsets.get(name), hidden
                tape[second.layer] = [hidden, signal], None, output
            signal = output
            yield name, output
        if self.rest:
            yield from self.rest.run(signal, offsets, tape)

    def output_of(self, norm: str, signal: np.ndarray, offsets: Tensors) -> np.ndarray:
        """Return the output of the layer that ends in ``norm``, valid until the next run. Later blocks are skipped."""
        chain = self
        for name, _ in self.run(signal, offsets, None):
            chain = chain if name in chain.steps else chain.rest
            for step in chain.steps[name]:
                if step.layer.norm == norm:
                    return step.rows[:, : signal.shape[1]]
        raise KeyError(norm)
