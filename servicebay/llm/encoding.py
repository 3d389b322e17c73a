"""Token ids of whole texts, as a tokenizer file's own library gives them.

A tokenizer file is small, so Spark's driver reads it once and ships it to the tasks.
A byte-level BPE file of tokenizers whose merges stand in the order of their ids defines the
same ids in tiktoken, which is about five times as fast; any other .json file is encoded by
tokenizers and a .model file by sentencepiece.

A byte-level BPE also allows a text to be cut before any space that a non-space follows,
because no token reaches over that place. Long texts are encoded in such segments. Where a text has
no such place for long, tokenizers encodes the segment: tiktoken fails on a million blanks in a row.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_CHARS = 1 << 16
UNCUT_CHARS = 1 << 18
PORTION_BYTES = 1 << 20

_SAFE_CUT = re.compile(r" (?=\S)")
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """Kind (``json`` or ``model``) and content of a tokenizer file."""
    kind = os.path.splitext(path)[1].lstrip(".")
    if kind not in ("json", "model"):
        raise ValueError(f"{path}: expected a .json file of tokenizers or a .model file of sentencepiece")
    with open(path, "rb") as f:
        return kind, f.read()


class Encoder:
    """Encodes texts to arrays of unsigned 32-bit ids, without added begin, end or special tokens."""

    def __init__(self, kind: str, content: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given this task one core
        self.cuts = False
        if kind == "model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        elif ranks := _byte_level_ranks(spec := json.loads(content)):
            from tiktoken import Encoding

            special = {t["content"]: t["id"] for t in spec["added_tokens"]}
            bpe = Encoding("byte-level", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)
            uncut = functools.cache(lambda: _library_encoder(content))
            self._encode = lambda texts: [
                bpe.encode_to_numpy(t, allowed_special="all") if len(t) < UNCUT_CHARS else np.array(*uncut()([t]), np.uint32) for t in texts
            ]
            self.cuts = True
        else:
            self._encode = _library_encoder(content)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.cuts:
            return [np.array(ids, np.uint32) for ids in self._encode(texts)]
        return [np.concatenate(self._encode(cut)) if len(cut := segments(t)) > 1 else self._encode(cut)[0] for t in texts]


def _library_encoder(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    """The tokenizers library's own encoding of whole texts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """``text`` cut at safe places, each segment ending at the first one after ``size`` characters."""
    out, start = [], 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def _byte_level_ranks(spec: dict) -> dict[bytes, int] | None:
    """Rank of every token's bytes, if merging by rank equals merging by the file's list of merges."""
    before, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = spec.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
    plain = plain and not before.get("add_prefix_space") and model.get("type") == "BPE"
    plain = plain and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    added = spec.get("added_tokens") or []
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    words = vocab.keys() - {t["content"] for t in added}
    if len(words) != 256 + len(merged) or any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    return {bytes(byte[c] for c in token): i for token, i in vocab.items() if token in words}


@functools.lru_cache(maxsize=2)
def encoder(kind: str, content: bytes) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    return Encoder(kind, content)


def portions(texts: pa.Array, most: int = PORTION_BYTES) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``most`` UTF-8 bytes each; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    before = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // most
    ends = [*(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
    for start, end in zip([0, *ends], ends, strict=False):
        yield texts.slice(start, end - start).to_pylist()
