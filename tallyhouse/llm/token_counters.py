"""Token counters backed by tokenizers or sentencepiece, depending on the tokenizer file type."""

import hashlib
import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tallyhouse.llm.arrays import counts_to_offsets, run_starts
from tallyhouse.llm.tasks import BoundedCache
from tallyhouse.llm.texts import Texts, distinct


def load_counter(path: str | Path) -> "TokenCounter":
    """Load a counter from a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""
    counter_classes = {".json": TokenizersCounter, ".model": SentencePieceCounter}
    path = Path(path)
    if path.suffix not in counter_classes:
        raise ValueError(f"{path.name} is neither a .json nor a .model file")
    return counter_classes[path.suffix](path.read_bytes())


class TokenCounter(ABC):
    """Lazily loaded token counter that does not add special tokens, truncate or pad."""

    library: str

    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    @property
    def version(self) -> str:
        """A digest of everything the counts depend on: the tokenizer file and library version."""
        return hashlib.sha256(
            f"{self.library}\n".encode() + self._definition
        ).hexdigest()

    @abstractmethod
    def count(self, texts: pa.Array) -> np.ndarray | list[int]:
        """Return the number of tokens in each UTF-8 byte string."""


class SentencePieceCounter(TokenCounter):
    library = f"sentencepiece {sentencepiece.__version__}"

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)

    def count(self, texts: pa.Array) -> list[int]:
        return list(
            map(
                len,
                self._processor.encode(_decode_texts(texts.to_pylist()), num_threads=1),
            )
        )


class TokenizersCounter(TokenCounter):
    """Counter that encodes each distinct word only once when tokens cannot span a word's end."""

    library = f"tokenizers {tokenizers.__version__}"

    def __init__(self, definition: bytes) -> None:
        super().__init__(definition)
        self._adds_up = _splits_after_words(json.loads(definition))
        self._word_counts = BoundedCache()

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, texts: pa.Array) -> np.ndarray | list[int]:
        if not self._adds_up:
            return self._encode(texts.to_pylist())
        block = Texts.of(texts)
        bounds = np.sort(
            np.concatenate([_find_spaces_after_words(block.data), block.offsets])
        )
        bounds = bounds[run_starts(bounds)]
        words, word_ids = distinct(Texts(block.data, bounds).to_arrow())
        counts = np.array(
            self._word_counts.resolve(words.to_pylist(), self._encode), np.int64
        )
        return np.diff(
            counts_to_offsets(counts[word_ids])[bounds.searchsorted(block.offsets)]
        )

    def _encode(self, texts: list[bytes]) -> list[int]:
        encoded = self._tokenizer.encode_batch_fast(
            _decode_texts(texts), add_special_tokens=False
        )
        return list(map(len, encoded))


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _splits_after_words(definition: dict) -> bool:
    """Check for plain byte-level BPE, whose regex ends a pre-token before whitespace."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in definition.get("added_tokens", ())
        )
    )


def _find_spaces_after_words(data: bytes) -> np.ndarray:
    """Return the offsets of spaces that follow a character known not to be whitespace.

    These characters are visible ASCII and U+00C0 to U+07FF.
    """
    padded = np.frombuffer(b"\0\0" + data, np.uint8)
    lead = padded[:-2]
    prev = padded[1:-1]
    current = padded[2:]
    after_word = ((prev > 0x20) & (prev < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF) & (prev > 0x7F)
    )
    return np.flatnonzero((current == 0x20) & after_word)
