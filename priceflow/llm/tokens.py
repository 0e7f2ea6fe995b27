"""Encode texts as token ids using the `tokenizers` library.

A byte-level BPE tokenizer never merges across word boundaries, and words repeat throughout a corpus. Texts are therefore
split into words, each distinct word is encoded once, and the ids are reassembled. The result is identical to encoding
the whole text. Other tokenizers receive the texts unsplit.
"""

import json
import os
import re
import string
from codecs import charmap_decode
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from priceflow.llm.texts import unflatten_bytes, flatten_bytes

_REMEMBERED_BYTES = 1 << 23
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 64
# Words of Latin, Greek or Cyrillic letters, which the pre-tokenizer passes to the BPE model unsplit.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+")
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def _build_byte_symbols() -> str:
    """Build the byte-level BPE alphabet: printable non-space bytes map to themselves, others to code points above 255."""
    extra_codes = count(256)
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(extra_codes))
        for byte in range(256)
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_letter_end_mask() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it ends in a plain letter or digit."""
    mask = np.tile(_build_byte_mask(_ALPHANUMERIC), (256, 1))
    for letter in filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(0x80, 0x800))):
        mask[tuple(letter.encode())] = True
    return mask


_BYTE_SYMBOLS = _build_byte_symbols()
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_LETTER_END_MASK = _build_letter_end_mask()
# Leading bytes of letters and digits. No whitespace character starts with any of them.
_WORD_START_MASK = _build_byte_mask(_ALPHANUMERIC + bytes(range(0xC3, 0xD2)))
_PUNCTUATION_MASK = _build_byte_mask(string.punctuation.encode())
# The second-to-last byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_MASK = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", ())
        )
    )


def _gap_id(definition: dict) -> int | None:
    """Return the token id of `_SEPARATOR`, or None if joining plain words with it could change their token ids."""
    model = definition["model"]
    symbol = _BYTE_SYMBOLS[_SEPARATOR[0]]
    is_safe_separator = (
        _splits_at_words(definition)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            _PLAIN_WORD_PATTERN.fullmatch(token["content"])
            for token in definition.get("added_tokens", ())
        )
        and [token for token in model["vocab"] if symbol in token] == [symbol]
    )
    return model["vocab"][symbol] if is_safe_separator else None


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, added_tokens: list[bytes]
) -> np.ndarray:
    """Return the text boundaries and the offsets where the tokenizer is guaranteed to split.

    Splits occur between a word and a following space or punctuation mark, and around a newline that precedes a word.
    Punctuation that may be part of an added token is ignored, as are words that may start with an added token.
    """
    is_punctuation = _PUNCTUATION_MASK & ~_build_byte_mask(b"".join(added_tokens))
    is_leading_byte = _WORD_START_MASK & ~_build_byte_mask(
        b"".join(token[:1] for token in added_tokens)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    newlines = np.flatnonzero(data[:-1] == 0x0A)
    newlines = newlines[
        is_leading_byte[data[newlines + 1]] & ~is_boundary[newlines + 1]
    ]
    is_boundary[newlines] = is_boundary[newlines + 1] = True

    before_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    starts_word = is_boundary[2:-1]
    is_space = (current == 0x20) | (current == 0x0A)
    starts_word |= is_space & (prev > 0x20) & (prev < 0x7F)
    after_multibyte = np.flatnonzero(is_space & (prev > 0x7F))
    starts_word[
        after_multibyte[~_MULTIBYTE_SPACE_MASK[before_prev[after_multibyte]]]
    ] = True
    punct_indices = np.flatnonzero(
        np.frombuffer(current.tobytes().translate(is_punctuation.tobytes()), bool)
    )
    starts_word[
        punct_indices[_LETTER_END_MASK[before_prev[punct_indices], prev[punct_indices]]]
    ] = True
    return np.flatnonzero(is_boundary)


def _encode_strings(tokenizer: Tokenizer, strings: list[str]) -> pa.Array:
    """Encode each string as little-endian 32-bit token ids, in small batches because `Encoding` objects are large."""
    ids, lengths = [np.zeros(0, "<u4")], [0]
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            strings[start : start + _STRINGS_PER_CALL], add_special_tokens=False
        )
        ids.append(
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
            )
        )
        lengths += map(len, encodings)
    return unflatten_bytes(np.concatenate(ids), 4 * np.cumsum(lengths))


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays, taking the next value from `first` where `is_first` is true and from `second` otherwise."""
    indices = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


class Encoder:
    """Encodes batches of UTF-8 texts without adding special tokens, caching a few megabytes of encoded words."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so tokenizer threads would only cause CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)
        config = json.loads(definition)
        self._by_words = _splits_at_words(config)
        self._gap_id = _gap_id(config)
        self._added_tokens = [
            token["content"].encode() for token in config.get("added_tokens", ())
        ]
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode plain words, joining them first because per-string overhead exceeds the cost of a word's BPE merges."""
        data, offsets = flatten_bytes(words)
        symbols = charmap_decode(
            np.insert(data, offsets[1:], _SEPARATOR[0]).tobytes(),
            "strict",
            _BYTE_SYMBOLS,
        )[0]
        boundaries = [
            *(offsets[:-1] + np.arange(len(words)))[::_WORDS_PER_STRING].tolist(),
            len(symbols),
        ]
        encoded = _encode_strings(
            self._model_alone,
            [symbols[start:stop] for start, stop in zip(boundaries, boundaries[1:])],
        )
        ids = flatten_bytes(encoded)[0].view("<u4")
        is_separator = ids == self._gap_id
        return unflatten_bytes(
            ids[~is_separator],
            4 * np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = np.zeros(len(words), bool)
        if self._gap_id is not None:
            matches = pc.match_substring_regex(
                words.view(pa.large_string()), f"^{_PLAIN_WORD_PATTERN.pattern}$"
            )
            is_plain = matches.to_numpy(zero_copy_only=False)
        other_words = [
            word.decode(errors="replace")
            for word in words.filter(~is_plain).to_numpy(zero_copy_only=False)
        ]
        plain_ids = self._encode_plain(words.filter(is_plain))
        return _interleave(
            is_plain, plain_ids, _encode_strings(self._tokenizer, other_words)
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache new words. If the cache exceeds its size limit, evict the words used by the fewest batches (LFU)."""
        self._words, self._ids = pa.concat_arrays(
            [words, self._words]
        ), pa.concat_arrays([ids, self._ids])
        self._uses = np.append(np.ones(len(words), np.int32), self._uses)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            sizes = sum(
                np.diff(flatten_bytes(column)[1]) + 8
                for column in (self._words, self._ids)
            )
            order = np.argsort(-self._uses, kind="stable")
            retained = order[sizes[order].cumsum() <= _REMEMBERED_BYTES]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any cache misses. `words` must be distinct."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        self._uses[cache_hits] += 1
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        cached_ids = self._ids.take(cache_indices[~is_new])
        self._remember(new_words, new_ids)
        return _interleave(is_new, new_ids, cached_ids)

    def encode(self, bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset plus the final end offset."""
        texts = unflatten_bytes(*flatten_bytes(bodies)).dictionary_encode()
        data, offsets = flatten_bytes(texts.dictionary)
        boundaries = (
            _find_word_boundaries(data, offsets, self._added_tokens)
            if self._by_words
            else np.unique(offsets)
        )
        words = unflatten_bytes(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids, offsets = flatten_bytes(
            unflatten_bytes(ids, word_offsets[boundaries.searchsorted(offsets)]).take(
                texts.indices
            )
        )
        return ids.view("<u4"), offsets // 4
