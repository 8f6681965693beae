"""Counting a tokenizer's tokens, with overlap resynchronisation for huge documents.

A text of up to ``chunk`` characters is encoded at once.  A longer one is
encoded in chunks that overlap.  Two neighbours are spliced at a blank between
two ASCII letters where both have a token boundary: byte-level tokenizers never
join a letter to the blank after it, so from there on both encodings are the
whole text's.  If an overlap has no such place it is widened, in the end to the
whole rest of the text.  So one task holds the tokens of a chunk, not of a
document, and the count is the library's own for the whole text.

Null counts as the empty text.  Special tokens are not added; where a text
spells one, it counts as the tokenizer's default has it.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 17
OVERLAP = 512

_SPLICE = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
# Latin text, on which all Unicode versions agree about letters, digits and blanks.
_PLAIN = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\xac\xae-ȳ]")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class JsonTokens:
    """Encodes with the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def boundaries(self, text: str) -> np.ndarray:
        """Where tokens start, in characters; -1 for one that starts inside a character."""
        offsets = np.array(self._tokenizer.encode(text, add_special_tokens=False).offsets).reshape(-1, 2)
        starts = offsets[:, 0].copy()
        starts[1:][starts[1:] < offsets[:-1, 1]] = -1
        return starts


class RankTokens:
    """Encodes plain Latin text with the same byte-pair ranks in ``tiktoken``, about six times as fast."""

    def __init__(self, vocabulary: dict[str, int], special: dict[str, int]):
        import tiktoken
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(to_byte[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for piece, i in ranks.items():
            self._lengths[i] = len(piece)
        for piece, i in special.items():
            self._lengths[i] = len(piece.encode())

    def count(self, text: str) -> int:
        return len(self._encoding.encode(text, allowed_special="all"))

    def boundaries(self, text: str) -> np.ndarray:
        ids = self._encoding.encode(text, allowed_special="all")
        ends = np.cumsum(self._lengths[ids])
        in_bytes = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        raw = np.frombuffer(text.encode(), np.uint8)
        starts_char = (raw & 0xC0) != 0x80
        at = np.cumsum(starts_char) - 1
        return np.where(starts_char[in_bytes], at[in_bytes], -1)


@functools.lru_cache(maxsize=4)
def load_tokens(path: str) -> tuple[JsonTokens, RankTokens | None]:
    """The tokenizer of a JSON file, and its fast form if it is plain byte-level pair encoding."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = (model["type"] == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
             and not pre.get("add_prefix_space") and not spec["normalizer"]
             and not model.get("ignore_merges") and not model.get("dropout")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if plain:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Ranks say the same as merges only if pieces are numbered in merge order.
        ids = [model["vocab"][a + b] for a, b in pairs]
        plain = ids == sorted(set(ids))
    return JsonTokens(path), RankTokens(model["vocab"], special) if plain else None


def count_spliced(text: str, tokens: JsonTokens | RankTokens, chunk: int = CHUNK,
                  overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoding at most about ``chunk`` characters at a time."""
    if len(text) <= chunk:
        return tokens.count(text)
    total, start = 0, 0
    left = tokens.boundaries(text[:chunk])
    end = chunk
    while end < len(text):
        wide = overlap
        while True:
            # At worst the next encoding starts where this one does, and goes to the end.
            begin = max(start, end - wide)
            stop = len(text) if begin == start else min(len(text), begin + max(chunk, 2 * wide))
            right = tokens.boundaries(text[begin:stop])
            if begin == start:
                left, end = right, stop
                break
            # The end of a chunk is left out: what follows it may change its last tokens.
            spots = [m.start() + begin for m in _SPLICE.finditer(text, begin + 1, end - 1)]
            common = np.intersect1d(np.intersect1d(left + start, right + begin), spots)
            if len(common):
                cut = common[len(common) // 2]
                total += int(np.flatnonzero(left + start == cut)[0])
                keep = int(np.flatnonzero(right + begin == cut)[0])
                left = np.where(right[keep:] < 0, -1 - cut, right[keep:] + begin - cut)
                start, end = int(cut), stop
                break
            wide *= 2
    return total + len(left)


def token_count(text: Column, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """The number of tokens of a text column under the tokenizer file ``path``.

    The file must lie at that path on every machine.
    """
    def count(texts: pd.Series) -> pd.Series:
        exact, fast = load_tokens(path)
        return pd.Series([count_spliced(t, fast if fast and not _PLAIN.search(t) else exact, chunk, overlap)
                          if t else 0 for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens)."""
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn("n_bytes", F.octet_length(text).cast("long"))
            .withColumn("n_tokens", token_count(F.col("text"), path))
            .withColumn("over_limit", F.col("n_tokens") > limit))
