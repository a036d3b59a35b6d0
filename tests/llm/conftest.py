import os

import pytest


@pytest.fixture
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
