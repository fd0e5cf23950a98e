"""Byte-level BPE encoding with the ``tokenizers`` library, cached so that each distinct word is tokenized once."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa

from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    from_binary_array,
)
from railcast.llm.workers import WordCache

_WORDS_PER_CALL = 1000

_OTHER, _ALPHANUMERIC, _SIGN, _STOP, _BLANK, _BEYOND_ASCII = range(6)
_BYTE_CLASSES = np.where(np.arange(256) < 128, _OTHER, _BEYOND_ASCII).astype(np.uint8)
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _SIGN
_BYTE_CLASSES[list(b".,;:!?")] = _STOP
_BYTE_CLASSES[list(b" \t\r\n")] = _BLANK

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` only where the tokenizer always splits, and return the words and each text's offsets into them.

    Splits occur before whitespace that follows non-whitespace, and before any of ``.,;:!?`` that ends a word.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    classes = _BYTE_CLASSES[data]
    candidates = np.flatnonzero((classes[1:] == _BLANK) | (classes[1:] == _STOP)) + 1
    previous = classes[candidates - 1]
    follows_other = (
        (previous == _SIGN)
        | (previous == _STOP)
        | (previous == _BEYOND_ASCII) & ~_MAY_BE_SPACE[data[candidates - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (previous == _ALPHANUMERIC) | follows_other & (
        classes[candidates] == _BLANK
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


class BytePairEncoder:
    """Produces the same token ids as the library with ``add_special_tokens=False``, in the narrowest ``id_type``."""

    def __init__(self, path: str | None = None) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        added_texts = pa.array(
            [token.content for token in added_tokens.values()], pa.string()
        )
        if (
            tokenizer.normalizer
            or not (
                isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
                and pre_tokenizer.use_regex
            )
            or pre_tokenizer.add_prefix_space
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
            or len(_words(added_texts)[0]) != len(added_tokens)
        ):
            raise ValueError(
                f"{path} isn't a plain byte-level tokenizer, so its words can't be encoded one by one"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()

        n_bytes = {id_: len(token) for token, id_ in tokenizer.get_vocab().items()}
        n_bytes |= {
            id_: len(token.content.encode()) for id_, token in added_tokens.items()
        }
        self._n_bytes = np.array(
            [n_bytes.get(id_, 0) for id_ in range(max(n_bytes) + 1)], np.int32
        )
        self._tokenizer = tokenizer
        self._memo = WordCache(pa.binary())
        self.id_type = np.dtype("<u2" if len(self._n_bytes) <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offsets into them."""
        words, text_offsets = _words(texts)
        words = words.dictionary_encode()
        ids, offsets = from_binary_array(
            self._memo.recall(words.dictionary, self._ask).take(words.indices),
            self.id_type,
        )
        return ids, offsets[text_offsets]

    def _ask(self, words: pa.Array) -> pa.Array:
        id_batches = [np.empty(0, self.id_type)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoded.ids, self.id_type))
        ids = np.concatenate(id_batches)
        return to_binary_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._n_bytes[ids]), get_bytes_and_offsets(words)[1]
            ),
        )
