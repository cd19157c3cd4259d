import random
from pathlib import Path

import pytest
import sentencepiece

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from veleta.llm import piece_codec, queries
from veleta.llm.piece_model import PieceModel
from veleta.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def texts(piece_model) -> list:
    """Return edge cases, runs with tied or parity-dependent merges, and randomly joined pieces."""
    rng = random.Random(0)
    pieces = list(piece_model.ids)
    concatenated = [
        "".join(rng.choices(pieces, k=30)).replace("▁", sep) for sep in ["", " "] * 150
    ]
    runs = [
        unit * count + "x"
        for unit in (" ", "a", "-", "ab", "= ")
        for count in range(1, 70)
    ]
    noise = ["".join(rng.choices("abe. -", k=400)) for _ in range(30)]
    return [
        *EDGE_CASE_TEXTS,
        *concatenated,
        *runs,
        *noise,
        "a" * 3001,
        " " * 2500,
        "a▁b",
        generate_text(0, 30_000),
    ]


def values(spark, texts: list, column) -> list:
    rows = documents(spark, texts).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


def test_bpe_ids_match_sentencepiece_and_roundtrip(
    spark, texts, piece_model, piece_library
):
    rows = values(
        spark, texts, piece_codec.encode_with_roundtrip_check("text", piece_model)
    )
    assert [row.ids for row in rows] == [
        piece_library.encode(text or "") for text in texts
    ]
    assert [text for text, row in zip(texts, rows) if not row.lossless] == ["a▁b"]


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    # An appended protobuf field overrides the earlier value; this one sets the model type.
    unigram_override = b"\x12\x02\x18\x01"
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(queries.tokenizer_path(queries.PIECE_MODEL)).read_bytes()
        + unigram_override
    )
    model = PieceModel(str(path))
    processor = sentencepiece.SentencePieceProcessor(str(path))

    def compute_best_score(text: str) -> float:
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in model.scores
        ]
        totals = [
            model.scores[prefix] + compute_best_score(text[len(prefix) :])
            for prefix in prefixes
        ]
        return max(totals, default=0)

    words = generate_text(1, 60).split() + ["internationally", "Straße"]
    for word, ids in zip(
        words, values(spark, words, piece_codec.encode("text", model))
    ):
        assert processor.decode(ids) == word
        assert sum(map(processor.get_score, ids)) == compute_best_score("▁" + word)
    with pytest.raises(ValueError, match="BPE"):
        count_tokens("text", model)


def test_decodes_arbitrary_token_ids(spark, piece_model, piece_library):
    rng = random.Random(1)
    id_lists = [
        [],
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [28705, 28705, 272],
        [3 + 0xFF, 272],
    ]
    id_lists += [rng.choices(range(259, 32_000), k=9) for _ in range(400)]
    indexed_rows = enumerate([*id_lists, None, [-1, None, 32_000]])
    ids_df = spark.createDataFrame(indexed_rows, "n int, ids array<int>")
    decoded = sorted(
        ids_df.select("n", piece_codec.decode("ids", piece_model)).collect()
    )
    expected = [
        *map(piece_library.decode, id_lists),
        None,
        piece_library.decode([0, 0, 0]),
    ]
    assert [text for _, text in decoded] == expected


@pytest.mark.parametrize("chunk_chars", [3, 256])
def test_token_counts_match_sentencepiece_regardless_of_chunk_size(
    spark, texts, piece_model, piece_library, chunk_chars
):
    counts = values(spark, texts, count_tokens("text", piece_model, chunk_chars))
    assert counts == [len(piece_library.encode(text or "")) for text in texts]


@pytest.mark.parametrize("only", [[], [None]])
def test_handles_empty_and_all_null_tables(spark, piece_model, only):
    assert values(spark, only, piece_codec.encode("text", piece_model)) == [[]] * len(
        only
    )
    assert values(spark, only, count_tokens("text", piece_model)) == [0] * len(only)


def test_sample_corpus_matches_sentencepiece(
    spark, sample_dir, sample_docs, piece_library
):
    ids_by_doc = {
        doc_id: piece_library.encode(doc["text"]) for doc_id, doc in sample_docs.items()
    }
    encoded = queries.piece_ids(spark, sample_dir).collect()
    assert sorted(encoded) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in sorted(ids_by_doc.items())
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == [
        (doc_id, len(sample_docs[doc_id]["text"].encode()), len(ids), len(ids) > 4096)
        for doc_id, ids in sorted(ids_by_doc.items())
    ]
