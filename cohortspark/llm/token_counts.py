"""Per-document token counts."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortspark.llm.batches import with_text_metrics
from cohortspark.llm.encoders import TEXT_BATCH_BYTES, Vocabulary, encoder_of


def with_token_counts(
    docs: DataFrame,
    tokenizer: str,
    *,
    text_col: str = "text",
    batch_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens`, the full text's token count using the vocabulary file `tokenizer`.

    An Arrow function encodes batches of about `batch_bytes`, splitting texts only at token boundaries,
    and returns just the lengths. BOS and EOS tokens are not counted, and no text is truncated.

    Rows are processed independently, so duplicates are preserved and other columns may hold any values. Null or
    empty text has zero bytes and tokens. Existing `n_bytes` and `n_tokens` columns are replaced.
    """
    vocabulary = Vocabulary.read(docs.sparkSession, tokenizer)

    def compute_counts(texts: pa.Array) -> dict:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": encoder_of(vocabulary).lengths(texts),
        }

    return with_text_metrics(
        docs, text_col, compute_counts, "n_bytes long, n_tokens long", batch_bytes
    )
