"""Run one epoch of mini-batch Adam (Kingma and Ba 2015) on each block of training cases in a task.

A single small batch underutilises NumPy, so blocks of the same shape are stacked for vectorised updates, even
across fits. Each block keeps its own parameters and batches, and gets exactly the same result as if trained alone.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortspark.models.blocks import Block
from cohortspark.models.inputs import MAX_DENSE_CELLS, FeatureMatrix

# Maximum rows per step in a stack of blocks. More would not fit in the CPU cache.
ROWS_PER_STEP = 1_024

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
# Within an epoch, both moments are stored as decaying sums to avoid scaling every gradient by these weights.
_ADAM_UPDATE_WEIGHTS = np.float32([1, 1 - _MEAN_DECAY, 1 - _SQUARE_DECAY])[
    :, None, None
]
_MASKS_PER_DRAW = 16
_UNITS_PER_DRAW = 8_192
_SHARING_ROWS = 4
_FLUSH_TO_ZERO_THRESHOLDS = np.float32([1e-12, 1e-15, 1e-30])[:, None, None]


class AdamState(NamedTuple):
    """Optimiser state after `steps` updates. `values` holds the parameters and the first and second moments."""

    values: np.ndarray
    steps: int


class EpochBatches(NamedTuple):
    """A block's mini-batches for one epoch.

    `rows[step][slot]` indexes the block's feature matrix, and `shares[step][label][slot][0]` is the weight of that
    slot's cases divided by the batch size. Only the last batch, of `last_size` cases, may be incomplete.
    """

    rows: np.ndarray
    shares: np.ndarray
    last_size: int


class Propagation:
    """Forward and backward passes through `GradientDescent.matrices`, reusing buffers for batches of `num_rows` rows.

    Each layer's input ends in a column of ones, so that one matrix product also adds the bias or gives its gradient.
    """

    def __init__(self, layers: Sequence[np.ndarray], num_rows: int):
        self._layers = layers
        self._hidden = [
            np.ones((*layer.shape[:-2], num_rows, layer.shape[-2]), layer.dtype)
            for layer in layers[1:]
        ]
        # Backpropagation reuses `_sums` for the errors. `_gates` combines the ReLU derivative and the dropout mask.
        self._sums = [
            np.empty(activations[..., :-1].shape, activations.dtype)
            for activations in self._hidden
        ]
        self._gates = list(map(np.empty_like, self._sums))

    def logits(self, x: np.ndarray, masks: Sequence[np.ndarray] = ()) -> np.ndarray:
        """Run the forward pass and return the logits. Optional dropout `masks` scale each hidden layer's units."""
        for i, (layer, activations, sums, gates) in enumerate(
            zip(self._layers, self._hidden, self._sums, self._gates)
        ):
            np.copyto(gates, np.matmul(x, layer, out=sums) > 0)
            if masks:
                gates *= masks[i]
            sums *= gates
            activations[..., :-1] = sums
            x = activations
        return x @ self._layers[-1]

    def gradient(
        self,
        layer_grads: Sequence[np.ndarray],
        x: np.ndarray,
        sample_weights: np.ndarray,
        masks: Sequence,
    ) -> None:
        """Write the log loss gradient to `layer_grads`. `sample_weights[label]` is each row's weight / batch size."""
        probs = 0.5 + 0.5 * np.tanh(0.5 * self.logits(x, masks))
        error = probs * (sample_weights[0] + sample_weights[1]) - sample_weights[1]
        for i, activations in reversed(list(enumerate(self._hidden))):
            np.matmul(activations.mT, error, out=layer_grads[i + 1])
            weights = self._layers[i + 1][..., :-1, :].mT
            error = (np.multiply if weights.shape[-2] == 1 else np.matmul)(
                error, weights, out=self._sums[i]
            )
            error *= self._gates[i]
        np.matmul(x.mT, error, out=layer_grads[0])


@dataclass(frozen=True)
class GradientDescent:
    """Adam trainer for a ReLU network with one sigmoid output and L2-regularised log loss.

    `batch_l2` / 2 times the sum of all squared weights is added to a batch's total loss, and `hidden_l2` times
    that of the hidden layers is added to its mean loss. `dropout` holds a rate for each hidden layer.
    Parameters are flat float32 vectors.
    """

    hidden: tuple[int, ...] = (16,)
    dropout: tuple[float, ...] = ()
    batch_l2: float = 0.0
    hidden_l2: float = 0.0
    batch_size: int = 200
    learning_rate: float = 0.001
    epsilon: float = 1e-8
    random_bias: bool = True

    def __post_init__(self):
        if self.dropout and len(self.dropout) != len(self.hidden):
            raise ValueError("Give a dropout rate for every hidden layer, or for none.")

    def initial_parameters(
        self, num_features: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample initial parameters using Glorot uniform initialisation (Glorot and Bengio 2010)."""
        parts = []
        for fan_in, fan_out in pairwise((num_features, *self.hidden, 1)):
            bound = math.sqrt(6 / (fan_in + fan_out))
            parts.append(rng.uniform(-bound, bound, fan_in * fan_out))
            parts.append(rng.uniform(-bound, bound, fan_out) * self.random_bias)
        return np.concatenate(parts).astype(np.float32)

    def matrices(self, parameters: np.ndarray, num_features: int) -> list[np.ndarray]:
        """Return a `[..., input, unit]` view per layer into single or stacked parameter vectors, with the bias last."""
        views, start = [], 0
        for fan_in, fan_out in pairwise((num_features, *self.hidden, 1)):
            end = start + (fan_in + 1) * fan_out
            views.append(
                parameters[..., start:end].reshape(
                    *parameters.shape[:-1], fan_in + 1, fan_out
                )
            )
            start = end
        return views

    def layers(
        self, parameters: np.ndarray, num_features: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Split each layer from `matrices` into `weights[..., input, unit]` and `bias[..., 1, unit]` views."""
        return [
            (layer[..., :-1, :], layer[..., -1:, :])
            for layer in self.matrices(parameters, num_features)
        ]

    def penalty_rates(self, num_features: int, batch_size: int) -> np.ndarray:
        """Return each parameter's L2 coefficient in the mean loss for the given batch size."""
        parts = []
        for i, (fan_in, fan_out) in enumerate(
            pairwise((num_features, *self.hidden, 1))
        ):
            rate = self.batch_l2 / (2 * batch_size) + self.hidden_l2 * (
                i < len(self.hidden)
            )
            parts += [np.full(fan_in * fan_out, rate), np.zeros(fan_out)]
        return np.concatenate(parts).astype(np.float32)

    def logits(self, parameters: np.ndarray, x: FeatureMatrix) -> np.ndarray:
        """Compute logits for each row of `x` and each stacked parameter vector, without dropout."""
        layers = self.matrices(parameters, x.width)
        chunks = (
            Propagation(layers, len(rows)).logits(x.dense_with_ones(rows))
            for rows in x.slabs()
        )
        return np.concatenate([chunk[..., 0] for chunk in chunks], axis=-1)

    def run_epoch(
        self,
        states: Sequence[AdamState],
        blocks: Sequence[Block],
        rngs: Sequence[np.random.Generator],
    ) -> list[AdamState]:
        """Train each block for one epoch and return its new state. Each uses its own RNG for shuffling and dropout."""
        _warm_up_blas()
        batches = list(map(self.batches, blocks, rngs))
        indices_by_shape = defaultdict(list)
        new_states = list(states)
        for i, (block, block_batches) in enumerate(zip(blocks, batches)):
            if len(block_batches.rows):
                indices_by_shape[(*block_batches.rows.shape, *block.x.shape)].append(i)
        for (_, num_slots, *_, width), indices in indices_by_shape.items():
            max_stack_size = max(
                1, min(ROWS_PER_STEP, MAX_DENSE_CELLS // (width + 1)) // num_slots
            )
            for stack in np.array_split(
                indices, math.ceil(len(indices) / max_stack_size)
            ):
                stack_args = (
                    [values[i] for i in stack]
                    for values in (states, blocks, batches, rngs)
                )
                for i, new_state in zip(stack, self._run_stack(*stack_args)):
                    new_states[i] = new_state
        return new_states

    def batches(self, block: Block, rng: np.random.Generator) -> EpochBatches:
        """Shuffle the block's training cases and split them into mini-batches.

        When there are few distinct feature rows, cases with identical features share a slot in their batch. This
        gives the same gradient with less work, but is skipped with dropout, which needs a separate mask per case.
        """
        example_ids = np.arange(len(block.cases)).repeat(block.cases)
        batch_size = self.batch_size
        num_distinct = len(block.x)
        rng.shuffle(example_ids)
        num_steps = math.ceil(len(example_ids) / batch_size)
        last_size = (len(example_ids) - 1) % batch_size + 1
        if self.dropout or num_distinct > _SHARING_ROWS * batch_size:
            slot_counts = np.minimum(
                len(example_ids) - batch_size * np.arange(num_steps), batch_size
            )
            row_ids = block.row.take(example_ids)
            weights = np.float32(
                block.weight * [1 - block.label, block.label] / batch_size
            ).take(example_ids, axis=1)
        else:
            num_bins = num_steps * num_distinct
            bin_ids = (block.label * num_bins + block.row).take(example_ids)
            bin_ids += (num_distinct * np.arange(num_steps)).repeat(batch_size)[
                : len(example_ids)
            ]
            weights = np.bincount(
                bin_ids, block.weight.take(example_ids), 2 * num_bins
            ).reshape(2, num_bins)
            (nonzero_bins,) = np.logical_or(weights[0] != 0, weights[1] != 0).nonzero()
            step_ids = nonzero_bins // num_distinct
            slot_counts = np.bincount(step_ids, minlength=num_steps)
            row_ids = nonzero_bins - step_ids * num_distinct
            weights = np.float32(weights.take(nonzero_bins, axis=1) / batch_size)
        # Pad the slot count to a multiple of 8 so that more blocks have the same shape.
        slot_mask = (
            np.arange(math.ceil(slot_counts.max(initial=1) / 8) * 8)
            < slot_counts[:, None]
        )
        rows = np.zeros(slot_mask.shape, np.intp)
        sample_weights = np.zeros((2, *slot_mask.shape), np.float32)
        rows[slot_mask], sample_weights[0][slot_mask], sample_weights[1][slot_mask] = (
            row_ids,
            weights[0],
            weights[1],
        )
        sample_weights[:, -1:] *= batch_size / last_size
        return EpochBatches(rows, sample_weights.swapaxes(0, 1)[..., None], last_size)

    def _run_stack(
        self,
        states: list[AdamState],
        blocks: list[Block],
        batches: list[EpochBatches],
        rngs: list,
    ) -> list[AdamState]:
        x, (num_steps, num_slots) = (
            FeatureMatrix.concatenate([block.x for block in blocks]),
            batches[0].rows.shape,
        )
        offsets = np.cumsum([0, *(len(block.x) for block in blocks)])
        all_rows = np.stack(
            [
                block_batches.rows + offset
                for block_batches, offset in zip(batches, offsets)
            ],
            axis=1,
        )
        all_sample_weights = np.stack(
            [block_batches.shares for block_batches in batches], axis=2
        )
        rates = self._step_sizes(np.array([state.steps for state in states]), num_steps)
        last_sizes = [block_batches.last_size for block_batches in batches]
        decay_by_size = {
            size: 2 * self.penalty_rates(x.width, size)
            for size in {self.batch_size, *last_sizes}
        }
        decays = [np.tile(decay_by_size[self.batch_size], (len(last_sizes), 1))] * (
            num_steps - 1
        )
        decays.append(np.stack([decay_by_size[size] for size in last_sizes]))
        mask_iters = [
            _generate_dropout_masks(rngs, (num_slots, units), rate)
            for units, rate in zip(self.hidden, self.dropout)
        ]

        parameters, first_moment, second_moment = stacked = (
            np.stack([state.values for state in states], axis=1) / _ADAM_UPDATE_WEIGHTS
        )
        grad = np.empty_like(parameters)
        scratch = np.empty_like(parameters)
        network = Propagation(self.matrices(parameters, x.width), num_slots)
        layer_grads = self.matrices(grad, x.width)
        gather = x.dense_with_ones
        epsilon = self.epsilon / math.sqrt(1 - _SQUARE_DECAY)
        if len(x) * x.width <= MAX_DENSE_CELLS:
            gather = partial(gather(np.arange(len(x))).take, axis=0)
        for rows, sample_weights, rate, decay, *masks in zip(
            all_rows, all_sample_weights, rates, decays, *mask_iters
        ):
            network.gradient(layer_grads, gather(rows), sample_weights, masks)
            if self.batch_l2 or self.hidden_l2:
                grad += np.multiply(decay, parameters, out=scratch)
            first_moment *= _MEAN_DECAY
            first_moment += grad
            second_moment *= _SQUARE_DECAY
            second_moment += np.square(grad, out=grad)
            denominator = np.add(np.sqrt(second_moment, out=grad), epsilon, out=grad)
            parameters -= np.multiply(
                np.divide(first_moment, denominator, out=grad), rate, out=grad
            )
        stacked *= _ADAM_UPDATE_WEIGHTS
        # Flush tiny values to zero: unused weights decay towards 0, and subnormal arithmetic is many times slower.
        stacked[np.abs(stacked) < _FLUSH_TO_ZERO_THRESHOLDS] = 0
        return [
            AdamState(stacked[:, i], state.steps + num_steps)
            for i, state in enumerate(states)
        ]

    def _step_sizes(self, prior_steps: np.ndarray, num_steps: int) -> np.ndarray:
        """Return learning rates by step and block, scaled to convert the decaying sums to bias-corrected moments."""
        # If all blocks have the same step count, share one rate per step, which is faster to multiply by.
        prior_steps = (
            prior_steps[:1] if (prior_steps == prior_steps[0]).all() else prior_steps
        )
        timesteps = prior_steps[:, None] + np.arange(1, num_steps + 1)[:, None, None]
        mean_terms, square_terms = (
            (1 - decay**timesteps) / (1 - decay)
            for decay in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        return (self.learning_rate * np.sqrt(square_terms) / mean_terms).astype(
            np.float32
        )


@cache
def _warm_up_blas() -> None:
    """Run one larger matrix product per process, which roughly halves the time of small ones on some machines.

    The likely cause is that BLAS kernels prefetch beyond their operands, which is slow on unwritten memory pages.
    """
    np.matmul(*np.ones((2, 256, 256), np.float32))


def _generate_dropout_masks(
    rngs: Sequence[np.random.Generator], shape: tuple[int, ...], rate: float
) -> Iterator[np.ndarray]:
    """Yield dropout masks indefinitely, sampled in batches. Kept units are scaled up, so inference needs no rescaling.

    Each step overwrites the previous masks, so that the buffer stays in the CPU cache.
    """
    keep_masks = np.empty((len(rngs), _MASKS_PER_DRAW, *shape), bool)
    masks = np.empty((len(rngs), *shape), np.float32)
    uint32_flags = [rng.bit_generator.state["has_uint32"] for rng in rngs]
    scale = np.float32(1 / (1 - rate))
    while True:
        for rng, has_uint32, keep_mask in zip(
            rngs, uint32_flags, keep_masks.reshape(len(rngs), -1)
        ):
            _sample_keep_mask(rng, has_uint32, np.float32(rate), keep_mask)
        for step in range(_MASKS_PER_DRAW):
            np.copyto(masks, keep_masks[:, step])
            yield np.multiply(masks, scale, out=masks)


def _sample_keep_mask(
    rng: np.random.Generator, has_uint32: bool, rate: np.float32, out: np.ndarray
) -> None:
    """Write `rng.random(len(out), np.float32) >= rate` to the even-length array `out` without allocating the floats.

    Each float uses the top 24 bits of one half of a 64-bit word, lower half first. If `has_uint32` is set, the
    generator's buffered half-word is consumed first, and a new one is left buffered afterwards.
    """
    threshold = math.ceil(rate * 2**24) << 8
    aligned_out = out[1:-1] if has_uint32 else out
    if has_uint32:
        out[0] = rng.random(dtype=np.float32) >= rate
    for start in range(0, len(aligned_out), _UNITS_PER_DRAW):
        chunk = aligned_out[start : start + _UNITS_PER_DRAW]
        np.greater_equal(
            np.asarray(rng.bit_generator.random_raw(len(chunk) // 2), "<u8").view(
                "<u4"
            ),
            threshold,
            chunk,
        )
    if has_uint32:
        out[-1] = rng.random(dtype=np.float32) >= rate
