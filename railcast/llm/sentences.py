"""Split texts into sentences and represent each sentence as a set of character windows for a string kernel.

A *word* is a lowercased run of letters and digits. It is padded with a space on each side and covered by sliding
*windows*: one for a short word, and as many as needed for a longer one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
)
from railcast.llm.text import extract_lowercase_words

WINDOW, STRIDE = 14, 6

# In these scripts a word can start anywhere and may be only two characters long. Windows are therefore short, and each
# is padded with spaces so that such a short word still forms a full-length subsequence.
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
)
_UNSPACED_WINDOW, _UNSPACED_STRIDE = 5, 2

# Longer sentences, such as unpunctuated text, are split into chunks of this many windows.
MAX_SENTENCE_WINDOWS = 32

# Minimum word count and maximum word length for a run to be treated as one spelled-out word, as in "w o r d".
_MIN_SPELT_WORDS, _MAX_SPELT_LENGTH = 3, 2


def substrings(
    strings: pa.Array, width: int, stride: int
) -> tuple[pa.Array, np.ndarray]:
    """Return sliding windows of up to ``width`` characters covering each string, and the window count per string."""
    data = get_bytes_and_offsets(strings)[0]
    lengths = pc.utf8_length(strings).to_numpy()
    counts = -(-np.maximum(lengths - width, 0) // stride) + 1
    parent_idx = lengths_to_parent_indices(counts)
    ends = np.minimum(stride * ranges(0, counts) + width, lengths[parent_idx])
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    byte_starts, byte_ends = (
        byte_offsets[lengths_to_offsets(lengths)[parent_idx] + pos]
        for pos in (np.maximum(ends - width, 0), ends)
    )
    return (
        to_binary_array(
            data[ranges(byte_starts, byte_ends - byte_starts)],
            lengths_to_offsets(byte_ends - byte_starts),
        ).view(pa.string()),
        counts,
    )


def _extract_windows(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    script_classes = "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS)
    is_unspaced = pc.match_substring_regex(words, f"[{script_classes}]").to_numpy(
        zero_copy_only=False
    )
    counts = np.empty(len(words), np.int64)
    padded = pc.binary_join_element_wise("", words, "", " ")
    spaced_windows, counts[~is_unspaced] = substrings(
        padded.filter(~is_unspaced), WINDOW, STRIDE
    )
    unspaced_windows, counts[is_unspaced] = substrings(
        words.filter(is_unspaced), _UNSPACED_WINDOW, _UNSPACED_STRIDE
    )
    windows = pa.concat_arrays(
        [spaced_windows, pc.binary_join_element_wise(" ", unspaced_windows, "", " ")]
    )
    return (
        windows.take(
            np.argsort(
                np.argsort(np.repeat(is_unspaced, counts), kind="stable"), kind="stable"
            )
        ),
        counts,
    )


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class SplitWordJoiner:
    """Rejoins split words: runs of short words, and adjacent words that concatenate to a term in ``suspects``."""

    suspects: pa.Array
    beginnings: pa.Array
    fragments: pa.Array

    @classmethod
    def of(cls, suspects: list[str]) -> SplitWordJoiner:
        prefixes = {word[: end + 1] for word in suspects for end in range(len(word))}
        fragments = {
            prefix[start:] for prefix in prefixes for start in range(1, len(prefix))
        }
        return cls(
            *(
                pa.array(sorted(words), pa.string())
                for words in (suspects, prefixes, fragments)
            )
        )

    def join(
        self, vocabulary: pa.Array, word_ids: np.ndarray, sentence_bounds: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the start position and text of each joined word. Joined words never cross ``sentence_bounds``."""
        lengths = pc.utf8_length(vocabulary).to_numpy()
        continues = np.ones(len(word_ids) + 1, bool)
        continues[sentence_bounds] = False

        # Find runs separately per length limit, so an adjacent short word doesn't obscure a run of single letters.
        starts, joined_words = [], []
        for max_length in range(1, _MAX_SPELT_LENGTH + 1):
            is_short = (lengths <= max_length)[word_ids]
            joins_previous = np.pad(is_short[:-1] & is_short[1:] & continues[1:-1], 1)
            first, last = (
                np.flatnonzero(joins_previous[:-1] != joins_previous[1:])
                .reshape(-1, 2)
                .T
            )
            is_run = last - first + 1 >= _MIN_SPELT_WORDS
            first, n_words = first[is_run], (last - first + 1)[is_run]
            runs = pa.LargeListArray.from_arrays(
                lengths_to_offsets(n_words),
                vocabulary.take(word_ids[ranges(first, n_words)]),
            )
            starts.append(first)
            joined_words.append(pc.binary_join(runs, ""))

        continues[:-1] &= _is_in(vocabulary, self.fragments)[word_ids]
        first = last = np.flatnonzero(
            _is_in(vocabulary, self.beginnings)[word_ids] & continues[1:]
        )
        candidates = vocabulary.take(word_ids[first])
        while len(first):
            last = last + 1
            candidates = pc.binary_join_element_wise(
                candidates, vocabulary.take(word_ids[last]), ""
            )
            is_suspect = _is_in(candidates, self.suspects)
            can_extend = _is_in(candidates, self.beginnings) & continues[last + 1]
            starts.append(first[is_suspect])
            joined_words.append(candidates.filter(is_suspect))
            first = first[can_extend]
            last = last[can_extend]
            candidates = candidates.filter(can_extend)
        return np.concatenate(starts), pa.concat_arrays(joined_words)


@dataclass(frozen=True)
class _TokenisedTexts:
    """A batch of texts encoded as word indices into ``vocabulary``, with sentence and text offsets.

    Words are split on both punctuation and whitespace. Punctuation can also obfuscate a word, so a token that is short
    enough with it stripped is also stored in ``glued``, with the position of its first word in ``glued_at``.
    """

    vocabulary: pa.Array
    word: np.ndarray
    edges: np.ndarray
    text_bounds: np.ndarray
    glued: pa.Array
    glued_at: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenisedTexts:
        tokens, token_bounds = extract_lowercase_words(
            pc.replace_substring(texts, "\n", ". ")
        )
        tokens = tokens.dictionary_encode()
        token_ids = tokens.indices.to_numpy()
        normalised = pc.utf8_lower(tokens.dictionary)
        ends_sentence = pc.match_substring_regex(normalised, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        for pattern, replacement in ((r"[\pM\p{Cf}]+", ""), (r"[^\pL\pN]+", " ")):
            normalised = pc.replace_substring_regex(normalised, pattern, replacement)
        words, word_bounds = extract_lowercase_words(normalised)
        stripped = pc.binary_join(pa.LargeListArray.from_arrays(word_bounds, words), "")
        fits_window = pc.utf8_length(stripped).to_numpy() <= WINDOW - 2
        candidate_idx = np.flatnonzero(
            (fits_window & (np.diff(word_bounds) > 1))[token_ids]
        )

        words = words.dictionary_encode()
        n_words = np.diff(word_bounds)[token_ids]
        word_ids = words.indices.to_numpy()[ranges(word_bounds[token_ids], n_words)]
        word_offsets = lengths_to_offsets(n_words)
        sentence_bounds = np.union1d(
            word_offsets[1:][ends_sentence[token_ids]], word_offsets[token_bounds]
        )
        candidates = (
            stripped.take(token_ids[candidate_idx]),
            word_offsets[candidate_idx],
        )
        return cls(
            words.dictionary,
            word_ids,
            sentence_bounds,
            word_offsets[token_bounds],
            *candidates,
        )


@dataclass(frozen=True)
class Sentences:
    """Sentences encoded as indices into a ``vocabulary`` of windows.

    Windows are deduplicated per sentence, so repeating a weakly toxic window does not inflate the score.
    """

    vocabulary: pa.Array
    window: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, joiner: SplitWordJoiner | None = None) -> Sentences:
        """Split and encode ``texts``. If a ``joiner`` is given, also recover possibly obfuscated words."""
        words = _TokenisedTexts.of(texts)
        vocabulary, counts = _extract_windows(words.vocabulary)
        window_ids = ranges(lengths_to_offsets(counts)[words.word], counts[words.word])
        window_offsets = lengths_to_offsets(counts[words.word])
        sentence_bounds = window_offsets[words.edges]
        n_chunks = -(-np.diff(sentence_bounds) // MAX_SENTENCE_WINDOWS)
        chunk_starts = np.repeat(
            sentence_bounds[:-1], n_chunks
        ) + MAX_SENTENCE_WINDOWS * ranges(0, n_chunks)
        chunk_bounds = np.append(chunk_starts, len(window_ids))
        sentence_ids = lengths_to_parent_indices(np.diff(chunk_bounds))

        if joiner is not None:
            joined_starts, joined_words = joiner.join(
                words.vocabulary, words.word, words.edges
            )
            extra_windows, extra_counts = _extract_windows(
                pa.concat_arrays([joined_words, words.glued])
            )
            extra_starts = np.append(joined_starts, words.glued_at)
            sentence_ends = sentence_bounds[
                np.searchsorted(words.edges, extra_starts, "right")
            ]
            positions = np.minimum(
                ranges(window_offsets[extra_starts], extra_counts),
                np.repeat(sentence_ends - 1, extra_counts),
            )
            # A joined word replaces its first fragment to avoid counting the same toxic word twice.
            sentence_ids = np.append(
                np.delete(sentence_ids, window_offsets[joined_starts]),
                sentence_ids[positions],
            )
            window_ids = np.append(
                np.delete(window_ids, window_offsets[joined_starts]),
                len(vocabulary) + np.arange(len(extra_windows)),
            )
            vocabulary = pa.concat_arrays([vocabulary, extra_windows])

        vocabulary = vocabulary.dictionary_encode()
        packed_keys = np.sort(
            sentence_ids << 32 | vocabulary.indices.to_numpy()[window_ids]
        )
        packed_keys = packed_keys[run_start_mask(packed_keys)]
        set_bounds = np.searchsorted(packed_keys, np.arange(len(chunk_bounds)) << 32)
        text_bounds = np.searchsorted(chunk_bounds, window_offsets[words.text_bounds])
        return cls(
            vocabulary.dictionary, packed_keys & 0xFFFFFFFF, set_bounds, text_bounds
        )

    def ranked(self, margins: np.ndarray) -> np.ndarray:
        """Return sentence indices sorted by text index, then by descending margin."""
        return np.lexsort(
            [-margins, lengths_to_parent_indices(np.diff(self.text_bounds))]
        )

    def spell(self, sentence_ids: np.ndarray) -> pa.ListArray:
        """Decode the given sentences into lists of window strings."""
        lengths = np.diff(self.bounds)[sentence_ids]
        windows = self.vocabulary.take(
            self.window[ranges(self.bounds[sentence_ids], lengths)]
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), windows)
