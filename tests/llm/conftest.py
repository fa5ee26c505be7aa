import pytest
import tiktoken

from shelfcast.llm.vocabulary import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="session")
def library_encode(spark):
    """Return a reference encoder that converts a whole text to token IDs using tiktoken."""
    ranks = read_ranks(spark)
    enc = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: enc.encode_ordinary(text or "")
