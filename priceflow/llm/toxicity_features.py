"""Dense features for toxicity scoring. Token flags are computed once per distinct token in a batch."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from priceflow.llm.lexicon import (
    INSULTS,
    PROFANITY,
    SECOND_PERSON,
    STEM_LENGTHS,
    THREATS,
)
from priceflow.llm.texts import iter_byte_slices

FEATURES = (
    "lexicon_hits",
    "lexicon_density",
    "learned_density",
    "insult_density",
    "profanity_density",
    "threat_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "emphasis_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

_BATCH_BYTES = 1 << 22
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
# Map leetspeak characters back to letters and strip separators.
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^[013457]\pL\pL|^(\pL[.\-_*]){2,}\pL$"
_PROXIMITY_WORDS = 8


def _flags(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _is_in_word_list(words: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    return _flags(pc.is_in(words, pa.array(word_list, words.type)))


def _match_learned_terms(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    stems = [term for term in terms if not term.endswith(" ")]
    is_match = _is_in_word_list(
        words, [term[:-1] for term in terms if term.endswith(" ")]
    )
    for length in STEM_LENGTHS:
        is_match |= _is_in_word_list(pc.utf8_slice_codeunits(words, 0, length), stems)
    return is_match


def _compute_token_flags(
    tokens: pa.Array, terms: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return a boolean mask per rate feature, marking the distinct tokens that count towards it."""
    trimmed = pc.utf8_trim(tokens, _PUNCTUATION)
    words = pc.utf8_lower(trimmed)
    is_obfuscated = _flags(pc.match_substring_regex(words, _OBFUSCATION_PATTERN))
    deobfuscated = [
        word.translate(_LEETSPEAK_TRANSLATION)
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    words = pc.replace_with_mask(
        words, is_obfuscated, pa.array(deobfuscated, words.type)
    )
    lexicon_flags = {
        "learned_density": _match_learned_terms(words, terms),
        "insult_density": _is_in_word_list(
            words, [*INSULTS, *(f"{word}s" for word in INSULTS)]
        ),
        "profanity_density": _is_in_word_list(words, PROFANITY),
    }
    in_lexicon = np.logical_or.reduce(list(lexicon_flags.values()))
    return lexicon_flags | {
        "lexicon_density": in_lexicon,
        "threat_density": _is_in_word_list(words, THREATS),
        "second_person_rate": _is_in_word_list(words, SECOND_PERSON),
        "capitals_rate": _flags(pc.utf8_is_upper(trimmed))
        & (pc.utf8_length(trimmed).to_numpy() > 2),
        "punctuation_rate": _flags(
            pc.not_equal(pc.binary_length(trimmed), pc.binary_length(tokens))
        ),
        "emphasis_rate": _flags(
            pc.or_(pc.ends_with(tokens, "!"), pc.ends_with(tokens, "??"))
        ),
        "obfuscation_rate": is_obfuscated,
        "obfuscated_hit_rate": is_obfuscated & in_lexicon,
    }


def _compute_proximity(
    text_ids: np.ndarray,
    is_hostile: np.ndarray,
    is_second_person: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Return each text's inverse minimum word distance between a hostile word and a nearby second-person form."""
    proximity = np.zeros(num_texts)
    positions = np.flatnonzero(is_hostile | is_second_person)
    left, right = positions[:-1], positions[1:]
    is_pair = (
        (text_ids[left] == text_ids[right])
        & (is_hostile[left] != is_hostile[right])
        & (right - left <= _PROXIMITY_WORDS)
    )
    np.maximum.at(proximity, text_ids[left[is_pair]], 1 / (right - left)[is_pair])
    return proximity


def _extract_batch_features(texts: pa.Array, terms: Sequence[str]) -> np.ndarray:
    tokenized = pc.ascii_split_whitespace(texts)
    text_ids = pc.list_parent_indices(tokenized).to_numpy()
    tokens = tokenized.flatten().dictionary_encode()
    token_ids = tokens.indices.to_numpy().astype(np.intp)
    masks = {
        name: flags.take(token_ids)
        for name, flags in _compute_token_flags(tokens.dictionary, terms).items()
    }
    counts = {
        name: np.bincount(text_ids[mask], minlength=len(texts))
        for name, mask in masks.items()
    }
    word_counts = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    is_hostile = masks["lexicon_density"] | masks["threat_density"]
    features = {name: count / word_counts for name, count in counts.items()} | {
        "lexicon_hits": counts["lexicon_density"],
        "second_person_proximity": _compute_proximity(
            text_ids, is_hostile, masks["second_person_rate"], len(texts)
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def extract_text_features(texts: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return one row of `FEATURES` per full text, using the learned terms. Null or empty texts get all zeros."""
    feature_batches = (
        _extract_batch_features(texts[row_slice].fill_null(""), terms)
        for row_slice in iter_byte_slices(texts, _BATCH_BYTES)
    )
    return np.concatenate([np.empty((0, len(FEATURES))), *feature_batches])
