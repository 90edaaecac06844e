"""Feed-forward networks, trained by parameter averaging over blocks (Zinkevich et al. 2010; McMahan et al. 2017).

The algorithm is the same at any scale. A fit's cases are partitioned evenly into the fewest blocks of at most
`block_cases` cases, and each block trains one replica of the network. In a pass, all replicas start from the same
parameters and run `epochs_per_pass` epochs of mini-batch Adam on their local cases. Their average after each epoch is
that epoch's network, and the last average initializes the next pass. That pass also evaluates these networks on all
cases, so the history and early stopping cover every epoch. Epochs past the stopping point are discarded, so a pass
pauses when an early stop is near. If training continues, the pass is rerun from its start and gives the same result
as an uninterrupted pass.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat, expr, lit, md5, struct, to_json

from cohortspark.functions.metrics import AUC_BINS, DEFAULT_THRESHOLD, LOSS_CLIP
from cohortspark.models.blocks import COUNTS, Block, StoredBlocks, Sums
from cohortspark.models.descent import AdamState, GradientDescent
from cohortspark.models.encoding import Encoder, Features
from cohortspark.models.fitted import Layer, Model, sigmoid
from cohortspark.models.training import BlockLearner, TrainingSets
from cohortspark.operators.ranking import RangeBoundaries
from cohortspark.operators.splits import SEED

# IDs of the independent random streams derived from one seed.
_INITIAL, _HOLDOUT, _EPOCH = range(3)


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after `patience` consecutive epochs that do not improve on the best value by `min_gain`.

    'val_loss' is unweighted and uses the examples' validation cases. 'holdout_accuracy' is weighted and
    uses a stratified `holdout` fraction of the training cases, which is excluded from training. Accuracy often
    plateaus while the ranking still improves, so `keep_best` breaks ties by keeping the latest epoch.
    """

    monitor: Literal["train_loss", "val_loss", "holdout_accuracy"]
    patience: int
    min_gain: float = 0.0
    keep_best: bool = True
    holdout: Fraction = Fraction(3, 20)


class EpochStats(NamedTuple):
    """Evaluation statistics for one split at one epoch. The first axis of each array is the label.

    `counted` holds the case count, predicted positive count and total loss; `weighted` holds their weighted
    equivalents; and `bins` is a histogram of the scores.
    """

    counted: np.ndarray
    weighted: np.ndarray
    bins: np.ndarray

    @property
    def cases(self) -> float:
        """The number of cases in the split."""
        return self.counted[:, 0].sum()

    def loss(self, weighted: bool) -> float:
        """Return the log loss per case."""
        return float(
            (self.weighted if weighted else self.counted)[:, 2].sum() / self.cases
        )

    def accuracy(self, weighted: bool) -> float:
        """Return the fraction of correct predictions."""
        (negatives, false_positives, _), (positives, true_positives, _) = (
            self.weighted if weighted else self.counted
        )
        return float(
            (negatives - false_positives + true_positives) / (negatives + positives)
        )

    def metrics(self) -> dict[str, float]:
        """Return the unweighted accuracy, precision, recall and binned ROC AUC. Undefined metrics are 0."""
        (negatives, false_positives, _), (positives, true_positives, _) = self.counted
        concordant_pairs = self.bins[1] @ (self.bins[0].cumsum() - self.bins[0] / 2)
        return {
            "accuracy": self.accuracy(weighted=False),
            "precision": float(
                true_positives / max(true_positives + false_positives, 1)
            ),
            "recall": float(true_positives / max(positives, 1)),
            "auc": float(concordant_pairs / max(positives * negatives, 1)),
        }


@dataclass(frozen=True)
class NetworkState:
    """The state needed to resume a fit. `unmeasured` holds the parameters of the latest epochs, pending evaluation.

    `adam` and `steps` are the optimizer state after the last complete pass.
    """

    inputs: int
    adam: np.ndarray
    kept: np.ndarray
    unmeasured: np.ndarray
    steps: int = 0
    epochs: int = 0
    best: float | None = None
    stale: int = 0
    history: list[dict] = field(default_factory=list)
    finished: bool = False


@dataclass(frozen=True)
class Network(BlockLearner[NetworkState]):
    """A learner that runs `descent` for `max_epochs`, or until the `stopping` criterion is met.

    `block_cases` sets the cases per replica and `epochs_per_pass` the interval at which replicas are averaged. Both
    are hyperparameters that affect the result, like the batch size. Raising them gives fewer, longer tasks and jobs.
    """

    descent: GradientDescent = GradientDescent()
    max_epochs: int = 200
    stopping: EarlyStopping | None = None
    epochs_per_pass: int = 5
    block_cases: int = 8_192
    seed: int = SEED

    def __post_init__(self):
        if (
            min(
                self.max_epochs,
                self.epochs_per_pass,
                self.block_cases,
                getattr(self.stopping, "patience", 1),
            )
            < 1
        ):
            raise ValueError("Epochs, cases per block and patience must be at least 1.")

    def blocks(self, features: Features) -> Column:
        return ceil(F.sum("cases") / self.block_cases)

    def deal(
        self,
        sets: TrainingSets,
        counts: Mapping[int, int],
        encoders: Mapping[int, Encoder],
    ) -> StoredBlocks:
        if self._holds_out:
            sets = replace(
                sets,
                examples=_allocate_validation_cases(
                    sets.examples, self.stopping.holdout, self.seed
                ),
            )
        return super().deal(sets, counts, encoders)

    def prepare(self, block: Block, encoder: Encoder) -> Block:
        block = block._replace(
            x=replace(block.x, numbers=block.x.numbers.astype(np.float32))
        )
        if not self._holds_out:
            return block
        # Partitioning fixed this block's holdout count per class. Sample which of its cases to hold out.
        rng = np.random.default_rng([self.seed, _HOLDOUT, block.number])
        totals = block.cases + block.val_cases
        holdout_counts = np.zeros_like(totals)
        for mask in (block.label == 0, block.label == 1):
            holdout_counts[mask] = rng.multivariate_hypergeometric(
                totals[mask], block.val_cases[mask].sum()
            )
        return block._replace(cases=totals - holdout_counts, val_cases=holdout_counts)

    def start(self, encoder: Encoder) -> NetworkState:
        num_features = len(encoder.groups)
        parameters = self.descent.initial_parameters(
            num_features, np.random.default_rng([self.seed, _INITIAL])
        )
        adam = np.stack(
            [parameters, np.zeros_like(parameters), np.zeros_like(parameters)]
        )
        return NetworkState(num_features, adam, kept=parameters, unmeasured=adam[:0])

    def summarise_all(
        self, states: Sequence[NetworkState], blocks: Sequence[Block]
    ) -> Iterator[Sums]:
        replicas = [AdamState(state.adam, state.steps) for state in states]
        epochs = list(map(self._epochs_to_run, states))
        trajectories = [
            np.zeros((len(epoch_range), state.adam.shape[1]))
            for state, epoch_range in zip(states, epochs)
        ]
        for offset in range(max(map(len, trajectories))):
            active = [
                i
                for i, trajectory in enumerate(trajectories)
                if offset < len(trajectory)
            ]
            seeds = (
                [self.seed, _EPOCH, blocks[i].number, epochs[i][offset]] for i in active
            )
            active_replicas, active_blocks = (
                [values[i] for i in active] for values in (replicas, blocks)
            )
            updated = self.descent.run_epoch(
                active_replicas, active_blocks, list(map(np.random.default_rng, seeds))
            )
            for i, replica in zip(active, updated):
                replicas[i], trajectories[i][offset] = replica, replica.values[0]
        for state, block, (adam, steps), trajectory in zip(
            states, blocks, replicas, trajectories
        ):
            cases = np.float64(block.cases.sum())
            sums = {
                "cases": cases,
                "adam": cases * adam,
                "steps": cases * steps,
                "trail": cases * trajectory,
            }
            yield sums | self._tally(state.unmeasured, block)

    def advance(self, state: NetworkState, sums: Sums) -> NetworkState:
        first_epoch = state.epochs - len(state.unmeasured) + 1
        empty = state.adam[:0]
        for epoch, parameters in enumerate(state.unmeasured, start=first_epoch):
            train, val = map(
                EpochStats,
                *(sums[name][epoch - first_epoch] for name in EpochStats._fields),
            )
            state = self._record(state, epoch, parameters, train, val)
            if epoch == self.max_epochs or self._out_of_patience(state.stale):
                return replace(state, epochs=epoch, unmeasured=empty, finished=True)
        adam, trajectory = (
            (sums[name] / sums["cases"]).astype(np.float32)
            for name in ("adam", "trail")
        )
        new_parameters = trajectory[state.epochs % self.epochs_per_pass :]
        state = replace(
            state, epochs=state.epochs + len(new_parameters), unmeasured=new_parameters
        )
        if state.epochs % self.epochs_per_pass:
            return state
        return replace(state, adam=adam, steps=round(sums["steps"] / sums["cases"]))

    def model(self, state: NetworkState, encoder: Encoder) -> Model:
        views = self.descent.layers(state.kept.astype(float), state.inputs)
        layers = [Layer(weights.T, bias[0]) for weights, bias in views]
        return Model(encoder, layers, iterations=state.epochs, history=state.history)

    @property
    def _holds_out(self) -> bool:
        return bool(self.stopping) and self.stopping.monitor == "holdout_accuracy"

    def _out_of_patience(self, stale_epochs: int) -> bool:
        return bool(self.stopping) and stale_epochs >= self.stopping.patience

    def _epochs_to_run(self, state: NetworkState) -> range:
        """Return the next pass's zero-based epochs, or an empty range if evaluating the last pass may end the fit.

        A pause wastes work if the metric improves again, so a pass pauses at most once, only on a plateau, and no
        later than its middle epoch.
        """
        max_stale = state.stale + len(state.unmeasured)
        completed = state.epochs % self.epochs_per_pass
        if state.epochs == self.max_epochs or self._out_of_patience(max_stale):
            return range(0)
        full_pass = range(state.epochs - completed, self.max_epochs)[
            : self.epochs_per_pass
        ]
        if (
            state.stale
            and not completed
            and self._out_of_patience(max_stale + (len(full_pass) + 1) // 2)
        ):
            return full_pass[: self.stopping.patience - max_stale]
        return full_pass

    def _tally(self, trajectory: np.ndarray, block: Block) -> Sums:
        """Compute the block's partial sums for each `EpochStats` field, indexed by `[epoch][train or val]`."""
        if not len(trajectory):
            return {}
        cases = np.array(
            [block.by_class(counts) for counts in (block.cases, block.val_cases)]
        )
        weights = np.array(
            [
                block.by_class(counts * block.weight)
                for counts in (block.cases, block.val_cases)
            ]
        )
        probs = sigmoid(self.descent.logits(trajectory, block.x).astype(float))[:, None]
        loss_by_label = -np.log(
            np.concatenate([1 - probs, probs], axis=1).clip(LOSS_CLIP, 1 - LOSS_CLIP)
        )
        per_case = np.ones((len(trajectory), 1, 2, 3, len(block.x)))
        per_case[:, 0, :, 1], per_case[:, 0, :, 2] = (
            probs > DEFAULT_THRESHOLD,
            loss_by_label,
        )
        hist_ids = np.arange(len(trajectory) * 4).reshape(-1, 2, 2, 1)
        bins = (
            hist_ids * AUC_BINS
            + np.maximum(np.ceil(AUC_BINS * probs).astype(int), 1)[:, None]
            - 1
        )
        bin_counts = np.bincount(
            bins.ravel(),
            np.broadcast_to(cases, bins.shape).ravel(),
            hist_ids.size * AUC_BINS,
        )
        return {
            "counted": np.vecdot(per_case, cases[:, :, None]),
            "weighted": np.vecdot(per_case, weights[:, :, None]),
            "bins": bin_counts.reshape(-1, 2, 2, AUC_BINS),
        }

    def _record(
        self,
        state: NetworkState,
        epoch: int,
        parameters: np.ndarray,
        train: EpochStats,
        val: EpochStats,
    ) -> NetworkState:
        """Append an evaluated epoch to the history and update the early stopping state."""
        rates = self.descent.penalty_rates(
            state.inputs, min(self.descent.batch_size, train.cases)
        )
        penalty = float(rates @ parameters.astype(float) ** 2)
        splits = {"train": train, "val": val} if val.cases else {"train": train}
        losses = {
            split: stats.loss(weighted=split == "train") + penalty
            for split, stats in splits.items()
        }

        best, stale_epochs, checkpoint = None, 0, parameters
        if self.stopping:
            # Fall back to the training split if the cohort is too small to have validation cases.
            metric = {
                "train_loss": losses["train"],
                "val_loss": losses.get("val", losses["train"]),
                "holdout_accuracy": -splits.get("val", train).accuracy(weighted=True),
            }[self.stopping.monitor]
            # Round off floating-point error, which depends on how blocks were distributed across tasks.
            metric = round(metric, 12)
            improved = state.best is None or (
                metric < state.best and metric <= state.best - self.stopping.min_gain
            )
            is_best = state.best is None or metric <= state.best
            best, stale_epochs = metric if is_best else state.best, (
                0 if improved else state.stale + 1
            )
            checkpoint = (
                parameters if is_best or not self.stopping.keep_best else state.kept
            )

        entries = [
            {
                "epoch": epoch,
                "split": split,
                "loss": losses[split],
                **stats.metrics(),
                "stale": stale_epochs,
            }
            for split, stats in splits.items()
        ]
        return replace(
            state,
            best=best,
            stale=stale_epochs,
            kept=checkpoint,
            history=[*state.history, *entries],
        )


def _allocate_validation_cases(
    examples: DataFrame, ratio: Fraction, seed: int
) -> DataFrame:
    """Move `ratio` of each fit's cases, rounded up, to `val_cases`, proportionally across classes and examples.

    Each example gets the increment in the rounded cumulative quota, so allocations sum exactly, also within a class.
    """
    train_df = examples.filter("cases > 0")
    row_key = to_json(
        struct(*(name for name in examples.columns if name not in ("fit", *COUNTS)))
    )
    keyed_df = train_df.withColumn(
        "_order", struct("label", md5(concat(lit(seed), row_key)).alias("draw"))
    )
    totals_df = RangeBoundaries.sample(keyed_df, ["fit"], "_order").running_totals(
        keyed_df, ["cases"]
    )
    quota = f"CAST((cases_total * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator} AS DECIMAL(18))"

    def prorate_quota(running_total: str) -> Column:
        return expr(
            f"(2 * ({running_total}) * {quota} + cases_total) DIV (2 * cases_total)"
        )

    holdout = prorate_quota("cases_running") - prorate_quota("cases_running - cases")
    return totals_df.withColumns(
        {"val_cases": holdout, "cases": col("cases") - holdout}
    ).select(*examples.columns)
