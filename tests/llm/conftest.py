import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    """Folder of the vocabulary files (required, no default)."""
    return os.environ["TOKENIZER_DIR"]
