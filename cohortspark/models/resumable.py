"""Network fits that survive the loss of the whole application."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, struct, to_json, xxhash64

from cohortspark.models.encoding import Encoder, Features
from cohortspark.models.fitted import FittedModels
from cohortspark.models.network import Network, NetworkState
from cohortspark.models.training import TrainingSets
from cohortspark.sources.outputs import Output

_ARRAY_FIELDS = ("adam", "kept", "unmeasured")


@dataclass(frozen=True)
class TrainingRun:
    """One run of a resumable fit: the first epoch that it trained, and the models if it reached the end."""

    first_epoch: int
    fitted: FittedModels | None


def fit_resumably(
    network: Network,
    examples: DataFrame,
    features: Features,
    state_folder: str,
    stop_after: int | None = None,
) -> TrainingRun:
    """Train, storing the whole state in `state_folder` after every pass, or continue from what is stored there.

    Shuffling and dropout are seeded by epoch, so a continued fit ends exactly where an unbroken one does.
    With `stop_after`, the run ends after the pass that completes that epoch.
    """
    sets = TrainingSets.prepare(examples, features)
    saved = Output(examples.sparkSession, state_folder)
    identity = f"{network!r} {features!r} {_fingerprint(sets.examples)}"
    if saved.exists():
        document = saved.read_document()
        if document["identity"] != identity:
            raise ValueError(
                f"The state in {state_folder} belongs to other settings or other cases."
            )
        block_counts = {entry["fit"]: entry["blocks"] for entry in document["fits"]}
        encoders = {
            entry["fit"]: Encoder.from_record(entry["encoder"])
            for entry in document["fits"]
        }
        states = {
            entry["fit"]: _state_from_dict(entry["state"]) for entry in document["fits"]
        }
    else:
        sets.measure(network.blocks(features))
        block_counts = {
            fit: blocks for wave in network.waves(sets) for fit, blocks in wave.items()
        }
        encoders = sets.encoders(block_counts)
        states = {fit: network.start(encoder) for fit, encoder in encoders.items()}

    first_epoch = max(state.epochs for state in states.values()) + 1
    blocks = network.deal(sets, block_counts, encoders)
    while not all(state.finished for state in states.values()):
        if (
            stop_after is not None
            and max(state.epochs for state in states.values()) >= stop_after
        ):
            return TrainingRun(first_epoch, None)
        states = network.run_pass(blocks, states)
        fits = [
            {
                "fit": fit,
                "blocks": block_counts[fit],
                "encoder": encoders[fit].to_record(),
                "state": _state_to_dict(state),
            }
            for fit, state in states.items()
        ]
        saved.write_document({"identity": identity, "fits": fits}, indent=None)
    models = {fit: network.model(state, encoders[fit]) for fit, state in states.items()}
    return TrainingRun(first_epoch, FittedModels(features, models))


def _fingerprint(examples: DataFrame) -> int:
    return examples.select(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]


def _state_to_dict(state: NetworkState) -> dict:
    return vars(state) | {name: getattr(state, name).tolist() for name in _ARRAY_FIELDS}


def _state_from_dict(plain: dict) -> NetworkState:
    return NetworkState(
        **plain
        | {name: np.array(plain[name], dtype=np.float32) for name in _ARRAY_FIELDS}
    )
