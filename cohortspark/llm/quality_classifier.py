"""Train a quality classifier on a bounded sample of documents and use it to score a whole corpus."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from cohortspark.llm.batches import with_text_metrics
from cohortspark.llm.byte_network import Architecture, ByteNetwork, Weights
from cohortspark.llm.frames import column, text_or_empty
from cohortspark.runtime import materialize_columnar
from cohortspark.sources.outputs import Output


@dataclass(frozen=True)
class Training:
    """Training hyperparameters: `steps` Adam steps, each on a batch of `batch_size` untruncated texts.

    The texts come from a seeded sample of at most `max_rows` labelled documents and `max_bytes` bytes.
    """

    max_rows: int = 8_000
    max_bytes: int = 48 * 2**20
    steps: int = 500
    batch_size: int = 16
    learning_rate: float = 0.01
    seed: int = 42


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    architecture: Architecture = Architecture(),
    config: Training = Training(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ByteNetwork:
    """Fit a byte-level network to the 0/1 column `label_col` of `labels`, using the text as the only feature.

    Labels that are null, not 0 or 1, or have no matching document are ignored, as are rows with a null id. Duplicate
    rows count once, and conflicting labels for a document are averaged. With no valid labels, the network scores
    every text 0.5.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    numeric_labels = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("double").alias("label")
    )
    sample = sample_labelled_texts(
        texts, numeric_labels.filter("label IN (0, 1)"), config
    )
    return train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        architecture,
        config,
    )


def with_quality_score(
    docs: DataFrame, network: ByteNetwork, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1 given the full text, and `predicted`, which is 1 if `score` >= 0.5.

    Rows are scored independently, so duplicates are kept and other columns have no effect. A null or empty text
    is scored as a single chunk of padding. Existing columns with the output names are replaced.
    """

    def score_batch(texts: pa.Array) -> dict:
        scores = network.probabilities(texts)
        return {"score": scores, "predicted": scores >= 0.5}

    return with_text_metrics(docs, text_col, score_batch, "score double, predicted int")


def save_classifier(spark: SparkSession, network: ByteNetwork, path: str) -> None:
    """Save a network as the next version of the output at `path`."""
    weights = {
        name: values.tolist() for name, values in network.weights._asdict().items()
    }
    Output(spark, path).write_document(
        {"shape": asdict(network.shape), "weights": weights}, indent=None
    )


def load_classifier(spark: SparkSession, path: str) -> ByteNetwork:
    """Load a network saved by `save_classifier`."""
    saved_model = Output(spark, path).read_document()
    weights = {
        name: np.array(values, np.float32)
        for name, values in saved_model["weights"].items()
    }
    return ByteNetwork(Architecture(**saved_model["shape"]), Weights(**weights))


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, config: Training
) -> pa.Table:
    """Collect the first labelled texts in seeded hash order, within the row and byte limits.

    Ids are sampled before any text is read.
    """
    sampled_labels = (
        labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
        .withColumn("draw", xxhash64("id", lit(config.seed)))
        .orderBy("draw", "id")
        .limit(config.max_rows)
    )
    eligible = texts.join(broadcast(sampled_labels), "id").filter(
        octet_length("text") <= config.max_bytes
    )
    candidates = materialize_columnar(
        eligible.select(
            xxhash64("draw", "text").alias("draw"), "text", "label"
        ).distinct()
    )
    sizes = (
        candidates.select("draw", octet_length("text").alias("bytes"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    cumulative_sizes = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("draw"))
    )
    selected_keys = cumulative_sizes.filter(col("bytes") <= config.max_bytes)
    return (
        candidates.join(broadcast(selected_keys), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )


def train(
    texts: pa.Array, labels: np.ndarray, architecture: Architecture, config: Training
) -> ByteNetwork:
    """Train a network on a sample. Both classes are sampled with equal probability to offset class imbalance."""
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(architecture, rng)
    if not len(labels):
        return network
    classes = (labels >= 0.5).astype(int)
    sampling_weights = 1 / np.bincount(classes)[classes]
    batches = rng.choice(
        len(labels),
        (config.steps, config.batch_size),
        p=sampling_weights / sampling_weights.sum(),
    )
    loss_weights = np.full(config.batch_size, 1 / config.batch_size)
    moments = [
        (np.zeros(param.shape), np.zeros(param.shape)) for param in network.weights
    ]
    for step, batch_indices in enumerate(batches, start=1):
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        gradients = network.gradient(
            texts.take(batch_indices), labels[batch_indices], loss_weights
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network.weights, gradients, moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
    return network
