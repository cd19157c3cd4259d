import base64
import zlib
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from veleta.llm.fuzzy_hash import edit_distance, fingerprint, fingerprint_similarity


def reference_signature(data: bytes, block_size: int) -> str:
    def mix_bits(value: int) -> int:
        return value * 0x9E3779B97F4A7C15 % 2**64

    window, last_trigger, boundaries = 0, None, [0]
    for end, byte in enumerate(data, 1):
        window = window >> 8 | byte << 56
        rolling_hash = mix_bits(window + 1) >> 32
        if (
            end >= 8
            and rolling_hash < 2**32 // block_size
            and rolling_hash != last_trigger
        ):
            last_trigger = rolling_hash
            boundaries.append(end)
        elif end in (boundaries[-1] + 4 * block_size, len(data)):
            boundaries.append(end)
    hashes = [
        mix_bits(zlib.crc32(data[start:end])) for start, end in pairwise(boundaries)
    ]
    return "".join(base64.b64encode(value.to_bytes(8))[:2].decode() for value in hashes)


def compute_similarities(spark, text: str, candidates: list) -> list[float]:
    similarity = fingerprint_similarity(fingerprint(lit(text)), fingerprint("text"))
    return [
        value
        for _, value in sorted(
            documents(spark, candidates).select("doc_id", similarity).collect()
        )
    ]


def test_fingerprints_match_reference_and_have_bounded_length(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(size, size) for size in (2, 30, 500, 60_000)),
    ]
    texts += ["\x00" * 5000, "word " * 9000, generate_text(1, 12) * 900]
    rows = sorted(
        documents(spark, texts).select("doc_id", fingerprint("text")).collect()
    )
    for text, (_, digest) in zip(texts, rows, strict=True):
        block_size, *signatures = digest.split(":")
        data = (text or "").encode()
        assert signatures == [
            reference_signature(data, int(block_size) * factor) for factor in (1, 2)
        ]
        assert len(signatures[0]) <= 2 * 256


def test_similarity_decreases_with_edited_fraction(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    quarter = len(text) // 4
    edits = [
        "New start. " + text,
        text[:-quarter] + other[:quarter],
        text + other[: 3 * quarter],
    ]
    same, shifted, replaced, longer, unrelated, tiny = compute_similarities(
        spark, text, [text, *edits, other, "tiny"]
    )
    assert same == 1 > shifted > 0.9 > replaced > 0.6 and longer > 0.5
    assert unrelated < 0.1 and tiny == 0


def test_repetitive_text_remains_similar_after_edit(spark):
    texts = [f"{generate_text(seed, 1 + seed % 3)} " * 400 for seed in range(60)]
    edits = [
        text[: len(text) * 3 // 4] + generate_text(0, 2000)[: len(text) // 4]
        for text in texts
    ]
    similarity = fingerprint_similarity(fingerprint("text"), fingerprint("edit"))
    scores = [
        value
        for (value,) in documents(spark, texts, edit=edits).select(similarity).collect()
    ]
    assert sum(value > 0.3 for value in scores) >= 57


def test_nulls_and_empty_tables(spark):
    assert compute_similarities(spark, "", [None, "", "a"]) == [1, 1, 0]
    assert compute_similarities(spark, "a", []) == []
    assert (
        documents(spark, [None])
        .select(fingerprint_similarity("text", lit("4::")))
        .first()[0]
        is None
    )


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    assert edit_distance(left, right) == row[-1]
