import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from adtally.llm import queries


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {queries.TOKENIZER_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir: Path) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizers library directly and appends the end token ID."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [
        queries.END_ID
    ]
