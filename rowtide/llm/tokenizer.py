"""Wrappers for pretrained tokenizers, which are read from a file once and broadcast to the executors."""

from __future__ import annotations

import hashlib
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property
from importlib.metadata import version
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# How much text to encode at a time.
SLICE_BYTES = 4 << 20

# Mask of the bytes that cannot start a whitespace character in UTF-8.
_NO_SPACE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = "It's 12 o'clock, isn't it ? 3 4 (Ünïcode) 你好 a\n b  c \u0301 's"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
    class_by_suffix = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    path = Path(path)
    if path.suffix not in class_by_suffix:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return class_by_suffix[path.suffix](path.read_bytes())


def _pack_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before every space whose next byte cannot start a whitespace character."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    text_starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
    content = np.frombuffer(data, np.uint8, text_starts[-1])
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces[_NO_SPACE[content[spaces + 1]]]] = is_boundary[text_starts] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_starts).astype(np.int32), words
    )


class WordTokenCache:
    """Caches token ids per word in flat arrays. Lookups use a hash, then compare words to rule out collisions.

    Frequent words tend to appear first, so at ``max_bytes`` the cache stops growing and evicts nothing.
    """

    def __init__(self, max_bytes: int):
        self.max_bytes = max_bytes
        # A sentinel entry with a null word and the maximum hash keeps every binary search in bounds.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._rows = np.zeros(1, np.int32)
        self._words = pa.nulls(1, pa.string())
        self._ids = pa.nulls(1, pa.binary())

    def ids_of(
        self, words: pa.StringArray, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.BinaryArray:
        """Return the token ids for each of the distinct ``words``, calling ``encode`` for cache misses."""
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows[positions]
        is_new = pc.not_equal(self._words.take(rows), words).fill_null(True)
        new_words = words.filter(is_new)
        new_ids = pa.array(
            encode(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        if (
            sum(
                array.nbytes
                for array in (self._hashes, self._rows, self._words, self._ids)
            )
            < self.max_bytes
        ):
            new_mask = is_new.to_numpy(zero_copy_only=False)
            self._hashes = np.insert(
                self._hashes, positions[new_mask], hashes[new_mask]
            )
            self._rows = np.insert(
                self._rows,
                positions[new_mask],
                len(self._words) + np.arange(len(new_words)),
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return pc.replace_with_mask(self._ids.take(rows), is_new, new_ids).take(
            np.argsort(order)
        )


class Tokenizer(ABC):
    """Encodes whole texts, without BOS/EOS tokens, truncation or padding."""

    library: str

    def __init__(self, definition: bytes):
        self.definition = definition

    def __reduce__(self):
        return type(self), (self.definition,)

    @property
    def digest(self) -> str:
        """SHA-256 fingerprint that changes whenever the tokenizer file or library version changes."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.definition
        ).hexdigest()

    @abstractmethod
    def _ids(self, text: str) -> list[int]:
        """Encode a single text with the underlying library."""

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Encode each text as packed :data:`TOKEN_ID_DTYPE` token ids. Texts must not be null."""
        return pa.array(
            [_pack_ids(self._ids(text)) for text in texts.to_pylist()], pa.binary()
        )


class SentencePieceTokenizer(Tokenizer):
    library = "sentencepiece"

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.definition)

    def _ids(self, text: str) -> list[int]:
        return self._processor.encode(text)


class JsonTokenizer(Tokenizer):
    """Caches token ids per word when the tokenizer encodes words independently.

    Most words in a corpus repeat, so the library only has to encode a small fraction of the text.
    """

    library = "tokenizers"
    REMEMBERED_BYTES, WORDS_PER_CALL = 80 << 20, 100

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self.memory = WordTokenCache(self.REMEMBERED_BYTES)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The post-processor would only add special tokens and shift offsets.
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def word_by_word(self) -> bool:
        """Whether the space before a word is always a pre-token boundary, and splitting there preserves the ids."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        ):
            return False
        probe = pa.array([_PROBE_TEXT])
        pre_tokens = [
            _PROBE_TEXT[start:end]
            for _, (start, end) in pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)
        ]
        return all(
            len(pre_token.split()) <= 1 for pre_token in pre_tokens
        ) and self._encode_words(probe) == super().encode(probe)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        return self._encode_words(texts) if self.word_by_word else super().encode(texts)

    def _encode_words(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = _words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids_per_word = self.memory.ids_of(
            dict_encoded.dictionary, self._encode_new
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids_per_word), b""
        )

    def _encode_new(self, words: list[str]) -> list[bytes]:
        return [
            ids
            for batch in batched(words, self.WORDS_PER_CALL)
            for ids in map(self._encode_each(batch).get, batch)
        ]

    def _encode_each(self, words: Sequence[str]) -> dict[str, bytes]:
        """Map each word to its token ids. Space-prefixed words are encoded in one call, then split by offset."""
        prefixed_words = [
            word for word in words if word[0] == " " and word[1:2].strip()
        ]
        encoding = self._tokenizer.encode(
            "".join(prefixed_words), add_special_tokens=False
        )
        boundaries = np.searchsorted(
            [start for start, _ in encoding.offsets],
            np.cumsum([0, *map(len, prefixed_words)]),
        )
        ids = _pack_ids(encoding.ids)
        ids_by_word = dict(
            zip(
                prefixed_words,
                (
                    ids[start:end]
                    for start, end in pairwise(
                        (boundaries * TOKEN_ID_DTYPE.itemsize).tolist()
                    )
                ),
            )
        )
        return ids_by_word | {
            word: _pack_ids(self._ids(word))
            for word in words
            if word not in ids_by_word
        }
