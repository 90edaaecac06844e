"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortspark.runtime import create_local_dataframe

SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key id content word bits size rows first hash lines blocks bucket page shard order draw number position "
    "kept keep_id n_tokens n_words score fingerprint component_id n_removed_lines _salt odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "Ré",
        "su",
        "tan",
        "ver",
        "ön",
        "bi",
        "Do",
        "fe",
        "gu",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, source) tuples."""
    return create_local_dataframe(spark, [(*row, "web")[:3] for row in rows], SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def counted(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_preserves_conflicting_columns(
    result_df: DataFrame, input_df: DataFrame
) -> None:
    assert result_df.columns == input_df.columns
    assert {tuple(row)[3:] for row in result_df.collect()} == {
        tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
    }


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r ", "web"),
    (4, "One", "books"),
    (5, "two Words", "books"),
    (6, " TWO\n\nwords ", None),
    (7, generate_text(1, 200), "web"),
    (7, generate_text(1, 200), "web"),
    (8, generate_text(1, 200), "news"),
    (9, generate_text(2, 90), "news"),
    (9, generate_text(3, 90), "news"),
    (None, generate_text(4, 60), "web"),
    (None, generate_text(5, 60), None),
    (None, None, None),
    (10, generate_text(6, 30_000), "books"),
    (11, "x" * 20_000, "Zines"),
    (
        12,
        "é   b   c　 　d ▁ e▁ f \u0085 \u0085g \x1c h\x00i 😀 東京 İ ß  <s> </s> <|endoftext|> ",
        "é",
    ),
    (13, "buy now " * 40, "web"),
    (14, "it's  we 're   'll \r\n\r\n 12 345 a .\n b", "web"),
    (-(2**63), generate_text(7, 25), "books"),
    (2**63 - 1, generate_text(8, 25), "books"),
]
