import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
    words_of,
)
from veleta.llm import quality, queries

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\nx ",
        generate_text(0, 30_000) * 2,
    ]
    texts += ["".join(rng.choices(["a ", "b ", "a\n"], k=60)) for _ in range(40)]
    metrics_df = quality.measure(documents(spark, texts))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert sorted(metrics_df.select(*BASE_COLUMNS).collect()) == expected
    assert not re.search(
        "Python|Pandas|Arrow", metrics_df._jdf.queryExecution().toString()
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # This many distinct n-grams produce about ten 32-bit hash collisions.
    words = [f"w{i}" for i in range(300_000)]
    metrics_df = quality.measure(documents(spark, [" ".join(words + words[:9])]))
    assert metrics_df.select("n_repeat_words").first()[0] == 18


def test_fit_estimates_rule_accuracies_without_labels(spark):
    rng, n_rows = np.random.default_rng(0), 40_000
    accuracy_on_good = np.array([0.99, 0.95, 0.8, 0.9, 0.6])
    accuracy_on_bad = np.array([0.6, 0.9, 0.85, 0.7, 0.4])
    is_good = rng.random((n_rows, 1)) < 0.7
    is_correct = rng.random((n_rows, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((n_rows, 5)) < 0.8)
    table = pa.table({f"vote_{i}": column for i, column in enumerate(votes.T)})
    rules = [quality.Rule(name, name, "> 0", "< 0") for name in table.column_names]

    model = quality.fit(spark.createDataFrame(table), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.08)


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean = [generate_text(seed, 200) for seed in range(60)] + [
        generate_text(60, 200) + "\nAmen." * 12
    ]
    # Synthetic low-quality texts: symbol spam, a table, all caps, a repeated passage and a fragment.
    words = generate_text(99, 200).split()
    low_quality = [
        "### ".join(words),
        " | ".join(words),
        "!! ".join(words).upper(),
        clean[0] * 2,
        "A b.",
    ]
    texts = [*clean, clean[1], *low_quality, None]
    docs = documents(
        spark, texts, [None] * len(texts), **make_conflicting_columns(len(texts))
    )
    filtered_df = quality.filter_by_quality(docs)
    assert Counter(row.text for row in filtered_df.collect()) == Counter(
        [*clean, clean[1]]
    )
    assert filtered_df.columns == docs.columns
    assert_columns_preserved(filtered_df)
    votes_df = quality.measure(documents(spark, clean[-1:])).select(
        [r.vote() for r in quality.RULES]
    )
    assert list(votes_df.first()).count(-1) == 1


@pytest.mark.parametrize("count", [0, 1, 50])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs = documents(
        spark, [generate_text(seed, 20 + 9 * seed) for seed in range(count)]
    )
    assert quality.filter_by_quality(docs).count() == count


def test_sample_corpus_predictions_match_labels(spark, sample_dir, sample_docs):
    rows = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    for doc_id, doc in sample_docs.items():
        n_words, *_, n_repeat_words = counts = reference_counts(doc["text"])
        assert rows[doc_id][1:7] == (
            *counts,
            n_words < 20 or 100 * n_repeat_words > 30 * n_words,
        )
    assert not any(row.kept for row in rows.values() if row.base_failed)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    eval_labels = [label for label in labels if not rows[label["doc_id"]].base_failed]
    assert (
        np.mean(
            [rows[label["doc_id"]].kept == label["quality"] for label in eval_labels]
        )
        > 0.99
    )
