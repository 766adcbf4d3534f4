import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(params=["sf0.001", "odd"])
def corpus_dir(request) -> str:
    """Directory with `documents` and `pages`: the standard sample or the optional one with nulls."""
    data_dir = Path(os.environ["TEST_DATA_DIR"], request.param)
    if request.param == "odd" and not data_dir.exists():
        pytest.skip("the samples include no odd folder")
    return str(data_dir)


@pytest.fixture
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
