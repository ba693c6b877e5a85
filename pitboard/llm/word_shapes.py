"""Word shape features, such as ``Aa`` or ``999-9999``, for a batch of texts."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from pitboard.llm.arrays import Words, is_space, lengths_to_offsets, pieces
from pitboard.llm.crf import TokenSequences

_CUE_PREFIX = "cue="
# Cues match case-insensitively in any of these forms. A trailing period may end a sentence, so it makes a separate cue.
_CUE_FORMS = ("{}", "{},", "{}:", "({}")
_LEAST_CUE_COUNT, _MOST_CUES = 5, 500

_CHAR_CLASSES = np.arange(256, dtype=np.uint8)
_CHAR_CLASSES[list(b"#$%&<=>[\\]^_`{|}~")] = ord("*")
_CHAR_CLASSES[ord("0") : ord("9") + 1] = ord("9")
_CHAR_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_CLASSES[ord("a") : ord("z") + 1] = _CHAR_CLASSES[128:] = ord("a")
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def get_frequent_words(words: Words) -> tuple[str, ...]:
    """Return the words in a labelled table that are frequent enough for a tagger to learn as cues."""
    tokens = pieces(_LOWER_CASE.take(words.data), words.starts, words.ends)
    stripped = (word.decode().strip("(,:") for word in tokens)
    counts = Counter(
        word for word in stripped if word.removesuffix(".").isalpha()
    ).most_common(_MOST_CUES)
    return tuple(word for word, count in counts if count >= _LEAST_CUE_COUNT)


def extract_cue_words(features: Iterable[str]) -> tuple[str, ...]:
    """Extract the cue vocabulary from a tagger's feature names."""
    return tuple(
        name.removeprefix(_CUE_PREFIX)
        for name in features
        if name.startswith(_CUE_PREFIX)
    )


def featurize_words(words: Words, known: tuple[str, ...]) -> TokenSequences:
    """Build one token sequence per line, with features for each distinct pair of shape and ``known`` cue word."""
    cue_features, cue_hashes = _build_cue_features(known)
    cue_ids = cue_hashes.get_indexer(
        words._replace(data=_LOWER_CASE.take(words.data)).hashes()
    )
    shapes = _compute_shapes(words)
    form_ids, unique_hashes = pd.factorize(shapes.hashes() + cue_ids.astype(np.uint64))
    sample_idx = np.empty(len(unique_hashes), np.int64)
    sample_idx[form_ids] = np.arange(len(form_ids))
    samples = pieces(shapes.data, shapes.starts[sample_idx], shapes.ends[sample_idx])
    features = [
        _build_shape_features(shape.decode()) + cue_features[i]
        for shape, i in zip(samples, cue_ids[sample_idx])
    ]
    line_offsets = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    return TokenSequences(form_ids, np.union1d(words.offsets, line_offsets), features)


@lru_cache(4)
def _build_cue_features(known: tuple[str, ...]) -> tuple[list[list[str]], pd.Index]:
    """Return the features and hashes of all cue forms. A final empty feature list covers out-of-vocabulary words."""
    cues = {
        form.format(word): [_CUE_PREFIX + word] for word in known for form in _CUE_FORMS
    }
    return [*cues.values(), []], pd.Index(
        Words.of(pa.array(list(cues), pa.string())).hashes()
    )


def _compute_shapes(words: Words) -> Words:
    """Map each character to its class, collapsing lowercase runs to one character and uppercase runs to two."""
    data = words.data
    classes = _CHAR_CLASSES.take(data)
    lead_idx = np.flatnonzero(data[:-1] >= 0xC3)
    lead, trail = data[lead_idx], data[lead_idx + 1]
    # Detect accented Latin and Cyrillic uppercase letters.
    classes[
        lead_idx[(lead == 0xC3) & (trail < 0x9F) | (lead == 0xD0) & (trail < 0xB0)]
    ] = ord("A")
    # Drop UTF-8 continuation bytes so that each character counts once.
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    classes = np.delete(classes, continuation_idx)
    starts, ends = (
        bounds - np.searchsorted(continuation_idx, bounds)
        for bounds in (words.starts, words.ends)
    )
    is_lower = classes == ord("a")
    is_upper = classes == ord("A")
    keep_mask = ~is_space(classes)
    keep_mask[1:] &= ~(is_lower[1:] & is_lower[:-1])
    keep_mask[2:] &= ~(is_upper[2:] & is_upper[1:-1] & is_upper[:-2])
    keep_mask[starts] = True
    offsets = lengths_to_offsets(keep_mask)
    return Words(classes[keep_mask], offsets[starts], offsets[ends], words.offsets)


def _build_shape_features(shape: str) -> list[str]:
    stripped = shape.strip("\"'.,;:!?")
    collapsed = re.sub(r"(.)\1+", r"\1", stripped)
    suffix = shape[-1] if shape[-1] in ".,:" else ""
    features = {
        "shape": stripped,
        "outline": collapsed,
        "digits": stripped.count("9"),
        "closing": suffix,
        "opening": stripped[:1],
    }
    features |= {
        "classes": "".join(sorted(set(stripped) & set("Aa9*"))),
        "size": len(stripped).bit_length(),
    }
    return ["word", *(f"{name}={value}" for name, value in features.items())]
