import datetime
import decimal
from collections import Counter

import pytest
from pyspark.sql.functions import array, create_map, length, lit, struct

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
    words_of,
)
from tests.llm.test_packing import count_valid_sequences, reference_pieces
from veleta.llm import queries
from veleta.sources.scratch import materialize


def make_corpus_df(spark, texts: list, ids: list | None = None):
    """Create a corpus DataFrame with a null `source` and extra columns of varied names and types."""
    labels = [None if index % 3 else "aa" for index in range(len(texts))]
    extra_columns = {
        "lang": labels,
        "source": [None] * len(texts),
        **make_conflicting_columns(len(texts)),
    }
    docs = documents(spark, texts, ids, **extra_columns)
    return docs.withColumns(
        {
            "n_chars": length("text").cast("long"),
            "n_removed": create_map(lit("key"), array(struct(lit(1.5).alias("x")))),
            "quality": lit(decimal.Decimal("1.25")),
            "lang_pred": lit(datetime.datetime(2024, 3, 10, 12)),
        }
    )


def test_each_stage_drops_only_expected_documents(spark):
    passage = generate_text(100, 60)
    long_text = generate_text(101, 30_000)
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)}
    clean |= {20: long_text, None: generate_text(21, 90)}
    table_text = " | ".join(generate_text(40, 90).split())
    expected_drops = {
        "language_id": {30: None, 31: "", 32: "12 34 " * 40},
        "quality_rules": {40: table_text, 41: "Ta re mi.", 42: "lo sun " * 50},
        "simhash_near_dedup": {50: clean[3], 51: long_text + " Nel."},
        "substring_dedup": {60: passage},
    }
    with_passage = {70: f"{generate_text(70, 300)}\n{passage} {generate_text(71, 300)}"}
    ids, texts = zip(
        *[
            row
            for group in (clean, with_passage, *expected_drops.values())
            for row in group.items()
        ]
    )
    base_df = make_corpus_df(spark, texts, ids)
    docs = materialize(base_df.union(base_df))

    *filters, (_, pack) = corpus_pipeline.STAGES
    before = {row.doc_id: row for row in docs.collect()}
    for name, stage in filters:
        result_df = materialize(stage(spark, docs, "unused"))
        assert result_df.schema == docs.schema
        after = {row.doc_id: row for row in result_df.collect()}
        assert before.keys() - after.keys() == expected_drops[name].keys()
        for doc_id in clean:
            assert after[doc_id].asDict() == before[doc_id].asDict(), name
        docs, before = result_df, after

    assert docs.count() == len(after)
    assert words_of(after[70].text) == words_of(
        f"{generate_text(70, 300)} {generate_text(71, 300)}"
    )
    assert after[70].n_chars == len(after[70].text)
    packed_rows = pack(spark, docs, "unused").collect()
    path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = reference_pieces(
        path, dict(enumerate(row.text for row in after.values())), 2048
    )
    assert Counter(row.ids for row in packed_rows) == Counter(
        piece[-1] for piece in pieces
    )
    assert count_valid_sequences(packed_rows, 2048) == -(
        -sum(row.length for row in packed_rows) // 2048
    )


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["empty", "only odd texts"]
)
def test_empty_or_fully_filtered_corpus_yields_no_pieces(spark, tmp_path, texts):
    make_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
    assert packed_df.collect() == []
