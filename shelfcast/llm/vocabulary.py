"""Load a byte-level BPE vocabulary from a ranks file."""

import base64
import os

from pyspark.sql import SparkSession

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The published pre-tokenization regex. Each pre-token is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Every task holds the vocabulary in memory. The largest public vocabularies are a few megabytes.
MAX_FILE_BYTES = 32 * 1024**2


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Read the mapping from token bytes to rank, which is also the token id.

    The file has one line per token: its Base64-encoded bytes, a space and its rank. Paths without
    a URI scheme are read locally, and all others through Spark. Defaults to ``RANKS_FILE`` in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give the path of a ranks file, or set TOKENIZER_DIR to its folder"
        )
    path = str(path or f"{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}")
    if "://" in path:
        file_df = spark.read.format("binaryFile").load(path)
        content = bytes(
            file_df.select(file_df["content"].substr(1, MAX_FILE_BYTES + 1)).first()[0]
        )
    else:
        with open(path, "rb") as file:
            content = file.read(MAX_FILE_BYTES + 1)
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every task")
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not give every single byte a rank")
    return ranks
