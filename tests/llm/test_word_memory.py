"""Tests that the word cache avoids repeated encoding without changing token IDs."""

import pyarrow as pa
import pytest

from rowtide.llm.tokenizer import WordTokenCache


@pytest.mark.parametrize("max_bytes, encoded", [(1 << 20, "abcd"), (0, "aabbcccd")])
def test_words_are_reencoded_only_after_cache_fills(max_bytes, encoded):
    cache = WordTokenCache(max_bytes)
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [word.encode() for word in words]

    for words in ("", "ab", "c", "cbda", "c"):
        assert cache.ids_of(
            pa.array(list(words), pa.string()), encode
        ).to_pylist() == list(map(str.encode, words))
    assert sorted(cache_misses) == list(encoded)
