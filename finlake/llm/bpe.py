"""Byte-level BPE encoding and decoding by tree reduction.

A text is encoded in halves, recursively, down to short leaves. Two encoded
neighbours are joined by encoding anew only a window around their border. The
window grows to both sides until it reaches a position where a letter or digit
is followed by a space or line break. No match of the split pattern spans such
a position and no match looks behind its own start, so the tokens outside the
window are those of the whole text. Decoding concatenates token bytes up the
same kind of tree. A very long text therefore never meets the encoder at once.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 1 << 14
LEAF_TOKENS = 1 << 14

_BORDER = re.compile(r"(?<=[^\W_])[ \n]")


@lru_cache(maxsize=2)
def load_codec(path: str):
    """The encoder for a rank file and the bytes of each token, by id."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoder, table, np.array([len(token) for token in table], np.int64)


def rank_file(path: str | None = None) -> str:
    """``path``, or the standard rank file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def _border_before(text: str, start: int, cut: int) -> int:
    """The last border in (start, cut], searched in growing windows; else ``start``."""
    width = 64
    while True:
        low = max(start, cut - width)
        found = [m.start() for m in _BORDER.finditer(text, low, cut + 1) if m.start() > low]
        if found:
            return found[-1]
        if low == start:
            return start
        width *= 4


def _border_after(text: str, cut: int, end: int) -> int:
    found = _BORDER.search(text, cut, end)
    return found.start() if found else end


def encode_text(text: str, codec, leaf: int = LEAF_CHARS) -> np.ndarray:
    """The token ids of a text, equal to encoding it in one piece."""
    encoder, _, widths = codec

    def plain(start: int, end: int) -> np.ndarray:
        return encoder.encode_to_numpy(text[start:end], disallowed_special=()).astype(np.int32)

    def reduce(start: int, end: int) -> np.ndarray:
        if end - start <= leaf:
            return plain(start, end)
        cut = (start + end) // 2
        left, right = reduce(start, cut), reduce(cut, end)
        low, high = _border_before(text, start, cut), _border_after(text, cut, end)
        if low == high:
            return np.concatenate([left, right])
        redo_left, redo_right = len(text[low:cut].encode()), len(text[cut:high].encode())
        keep = len(left) - int(np.searchsorted(np.cumsum(widths[left[::-1]]), redo_left)) - 1 if redo_left else len(left)
        skip = int(np.searchsorted(np.cumsum(widths[right]), redo_right)) + 1 if redo_right else 0
        return np.concatenate([left[:keep], plain(low, high), right[skip:]])

    return reduce(0, len(text))


def decode_tokens(ids: np.ndarray, table: list[bytes], leaf: int = LEAF_TOKENS) -> bytes:
    """The bytes of a token sequence, concatenated up a tree."""
    if len(ids) <= leaf:
        return b"".join(map(table.__getitem__, ids.tolist()))
    cut = len(ids) // 2
    return decode_tokens(ids[:cut], table, leaf) + decode_tokens(ids[cut:], table, leaf)


def token_ids(text: Column, path: str | None = None) -> Column:
    """array<int>: the BPE token ids of a text column (null: no tokens)."""
    ranks = rank_file(path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = load_codec(ranks)
        parts = [encode_text(t.as_py() or "", codec) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*parts, np.empty(0, np.int32)]))

    return encode(text)


def token_bytes(ids: Column, path: str | None = None) -> Column:
    """binary: the bytes an array of token ids stands for (null: no bytes)."""
    ranks = rank_file(path)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        table = load_codec(ranks)[1]
        lists = lists.fill_null([])
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array([decode_tokens(flat[a:b], table) for a, b in zip([0, *ends[:-1]], ends)], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the BPE tokens of each whole text.

    Null and empty texts have no tokens; repeated rows are encoded alike; an
    empty table stays empty. The result decodes to the text's UTF-8 bytes.
    """
    return docs.withColumn("token_ids", token_ids(F.col("text"), path))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ``token_ids`` stand for."""
    return encoded.withColumn("decoded", token_bytes(F.col("token_ids"), path))
