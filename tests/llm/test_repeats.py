import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
    words_of,
)
from veleta.llm.repeats import CHUNKS_PER_BUCKET, choose_chunk_size, remove_repeats


def find_repeated_positions(texts: list, window: int) -> list[set[int]]:
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def assert_matches_brute_force(
    spark, texts: list, window: int, chunk_bytes: int
) -> None:
    result_df = remove_repeats(documents(spark, texts), window, chunk_bytes=chunk_bytes)
    rows = sorted(result_df.collect())
    for row, text, removed in zip(
        rows, texts, find_repeated_positions(texts, window), strict=True
    ):
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert {
            start + i for start, length in row.repeats for i in range(length)
        } == removed
        assert all(start - 1 not in removed for start, _ in row.repeats)
        assert removed or row.text == text


@pytest.mark.parametrize("window", [1, 4, 9])
def test_short_windows_with_small_vocabulary_match_brute_force(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(round(3000 ** (1 / window)))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(60)]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, window, chunk_bytes=2000)


def test_detects_repeats_at_any_offset_unless_shorter_than_window(spark):
    texts = []
    for offset in range(20):
        for length in (34, 35, 60):
            passage = generate_text(100 * offset + length, length)
            texts.append(
                f"{generate_text(-len(texts), offset)} {passage} one{len(texts)}"
            )
            texts.append(
                f"{generate_text(9000 + len(texts), offset * 7 % 19)} x{len(texts)}\n\t{passage}"
            )
    assert_matches_brute_force(spark, texts, 35, chunk_bytes=5000)


def test_handles_common_passages_long_texts_and_intra_document_repeats(spark):
    common = generate_text(1, 50)
    texts = [
        f"{generate_text(10 + seed, seed % 23)} {common} {generate_text(-seed, 9)}"
        for seed in range(300)
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        f"{generate_text(2, 40_000)} {common}",
        f"{generate_text(3, 40)} " * 2,
    ]
    # The two halves match the full passage only if a window wrongly crosses a document boundary.
    words = words_of(generate_text(4, 40))
    texts += [" ".join(words[:20]), " ".join(words[20:]), " ".join(words)]
    assert_matches_brute_force(spark, texts, 35, chunk_bytes=20_000)


def test_preserves_remaining_whitespace_and_treats_duplicate_rows_as_repeats(spark):
    texts = ["keep\tthis\na b  c\n and\r\nthat ", "a b c", "x y z", "x y z"]
    result_df = remove_repeats(
        documents(spark, texts, [1, None, 7, 7], **make_conflicting_columns(4)),
        window=3,
    )
    expected = {(1, "keep\tthis\nand\r\nthat "): 1, (None, ""): 1, (7, ""): 2}
    assert Counter((row.doc_id, row.text) for row in result_df.collect()) == expected
    assert_columns_preserved(result_df, "n_words")


def test_shuffles_only_hashes_and_drops_temporary_table(spark):
    result_df = remove_repeats(documents(spark, ["a"]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == plan.count("Exchange hashpartitioning(addressee") == 4
    )
    assert not [table for table in spark.catalog.listTables() if "chunks" in table.name]


@pytest.mark.parametrize("corpus_bytes", [10**power for power in range(8, 15)])
def test_chunk_size_is_bounded_and_keeps_hashes_batched_up_to_100_terabytes(
    corpus_bytes,
):
    chunk_bytes = choose_chunk_size(corpus_bytes)
    words_per_chunk = chunk_bytes / 8
    num_buckets = corpus_bytes / chunk_bytes / CHUNKS_PER_BUCKET
    assert words_per_chunk / num_buckets >= 12
    assert chunk_bytes <= 64 << 20


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
