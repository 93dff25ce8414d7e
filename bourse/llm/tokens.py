"""Token ids of texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50_256


def default_folder() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=4)
def encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary in ``folder``, loaded once per process.

    Gives the ids that the ``tokenizers`` library gives with byte_bpe_50k.json,
    the end-of-text string in a text included, in about a sixth of the time.
    """
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID})


def token_ids(text: str | None, folder: str, end_of_text: bool = True) -> np.ndarray:
    """The ids of a text as unsigned 32-bit numbers; null counts as empty.

    With ``end_of_text`` the end-of-text string becomes its own id, else it is text like any other.
    """
    special = "all" if end_of_text else set()
    return encoding(folder).encode_to_numpy(text or "", allowed_special=special, disallowed_special=())
