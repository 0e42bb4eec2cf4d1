"""Byte-level BPE encoding and decoding of a corpus.

Each text is split into pre-tokens. Pre-tokens that are whole tokens are looked up in a minimal perfect
hash; the rest go through heap-based BPE merges. The vocabulary is only a few megabytes and is serialized
with the job, so executors need no local files and no shuffle is required.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import map_texts
from tillstream.llm.vocabulary import Encoder, Vocabulary


@lru_cache(maxsize=4)
def load_vocabulary(
    name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
) -> Vocabulary:
    """Load the BPE rank file ``name`` from a local ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Vocabulary.read(Path(folder, name))


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return the ``keep`` columns plus ``token_ids``, empty for null or empty text.

    No special tokens are used. With ``round_trip``, the same task also decodes the ids into the binary
    column ``decoded``. Texts are not truncated. Duplicate rows and rows with null ids are encoded like
    any other, and empty input produces empty output.
    """
    encoder = Encoder(vocabulary)

    def encode(texts: list[str]) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    return map_texts(
        docs,
        encode,
        "token_ids array<int>" + (", decoded binary" if round_trip else ""),
        keep,
    )


def decode_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, or null if the array is null or contains a null or unknown id.

    The result is binary because a slice of token ids can end in the middle of a multi-byte character.
    """

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode(token_ids)
