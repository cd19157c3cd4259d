"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Intentional edge cases: unusual whitespace, NUL, combining marks, emoji and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  Two  spaces,\ta TAB\r\nand a line end \n",
    "no\u00a0break\u2003em\u2028line\x85next\x1cfile",
    "nul\x00inside \x00 \ufeffmark",
    "e\u0301 é É ß ẞ İ ΟΔΟΣ ǅ \u0301alone",
    "日本語のテキスト 👩\u200d👩\u200d👧 𝔘𝔫𝔦 \U0010ffff",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b don't",
    "1234567890 3.14 ### $$$ <|>",
    " " * 70 + "indented" + "\n" * 5 + "-" * 90,
]

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "chunk serial row start range fields print identity copy item rank height gap votes "
    "carried_0 n_words score kept shard offset digest"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ta re mi lo sun ver pa di ko nel"
) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    sentences = []
    while n_words:
        length = min(rng.randint(6, 14), n_words)
        words = [
            "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= length
    return "".join(sentences).strip()


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and any extra string columns, in a few partitions."""
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, **columns}))


def make_conflicting_columns(n_rows: int) -> dict[str, list[str]]:
    """Return extra columns for `documents`, each filled with its own name."""
    return {name: [name] * n_rows for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}


def assert_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that the `make_conflicting_columns` columns are unchanged, except `overwritten`."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    assert all(
        row[name] == name
        for name in make_conflicting_columns(0)
        if name not in overwritten
    )
