import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starmart.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the reference tokenizer, set to encode special-token strings as ordinary text."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer
