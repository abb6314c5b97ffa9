import os

import pytest
from tokenizers import Tokenizer

from flatledger.llm.queries import VOCABULARY_FILE
from flatledger.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that gets token IDs by passing the full text directly to the tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
