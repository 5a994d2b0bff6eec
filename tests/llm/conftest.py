import pyarrow.parquet as pq
import pytest

from quarterbook.llm.byte_bpe import ByteBpe, resolve_vocabulary_path
from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe.load(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Edge-case ``(id, text)`` rows, plus an exact duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[5],
        (6, "another text under the same id"),
        (None, "a text without an id"),
    ]
