import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from tests.llm.corpus import words_of
from tests.support import make_isolated_session
from veleta.llm import arrays
from veleta.llm.arrays import Ragged
from veleta.llm.frames import with_prefix_sums, sanitize_text

TEXTS = st.lists(st.text("ab é\n\x0b\x00\x1c😀", max_size=12), max_size=8)


@given(TEXTS, st.integers(0, 3))
def test_extracts_words_and_code_points_from_sliced_array(texts, offset):
    sliced = pa.array(texts, pa.string())[offset:]
    words = arrays.split_words(Ragged.of(sliced))
    code_points = arrays.to_code_points(sliced)
    decoded_words = [word.decode() for word in words.spellings.to_binary().to_pylist()]
    for row, text in enumerate(texts[offset:]):
        assert decoded_words[words.edges[row] : words.edges[row + 1]] == words_of(text)
        assert code_points.to_list()[row].as_py() == [*map(ord, text)]


def test_iter_slices_does_not_split_texts():
    texts = ["x" * size for size in (10, 5000, 0, 0, 0, 700, 700, 10)]
    chunks = [chunk.to_pylist() for chunk in arrays.iter_slices(pa.array(texts), 1000)]
    assert sum(chunks, []) == texts and len(chunks) > 2
    assert all(sum(map(len, chunk[:-1])) <= 1000 for chunk in chunks)


def test_caches_return_correct_values_after_overflow():
    square_cache = arrays.FixedSizeCache(np.square, np.int64, bits=3)
    keys = np.arange(200) % 50
    word_cache = arrays.WordCache(lambda words: Ragged.of(words, np.int32), size=500)
    for start in range(0, 200, 20):
        batch = keys[start : start + 40]
        assert (square_cache(batch) == batch**2).all()
        words = Ragged(batch.astype(np.int32), np.arange(len(batch) + 1))
        assert (word_cache.ids(words, np.array([0, len(batch)])).values == batch).all()


def test_prefix_sums_span_partitions_and_batches(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    numbers_df = make_isolated_session(spark, settings).range(500)
    totals_df = with_prefix_sums(numbers_df, [desc("id")], above=col("id"), rank=lit(1))
    assert sorted(totals_df.collect()) == [
        (n, sum(range(n + 1, 500)), 499 - n) for n in range(500)
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Intentionally invalid UTF-8.
    sanitized_df = spark.range(1).select(sanitize_text(lit(b"a\xffb").cast("string")))
    assert sanitized_df.first()[0] == "a\ufffdb"
