import os
from pathlib import Path

import pytest
import tokenizers

from tillstar.llm.tokenizer import DEFAULT_VOCABULARY, Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a full text to reference token IDs using ``tokenizers`` directly."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
