import pyarrow.parquet as pq
import pytest
import sentencepiece

from veleta.llm import queries
from veleta.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel(queries.tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="session")
def piece_library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        queries.tokenizer_path(queries.PIECE_MODEL)
    )
