"""Vectorised SentencePiece BPE encoding and decoding over flat NumPy arrays.

Texts are split into *words* at boundaries that no piece can cross, and the distinct words of a batch are merged
together: each round finds every word's best pair with a segmented minimum, applies all merges at once, and compacts the
array. The sentencepiece library is only used to load the model file.

Merge rounds are quadratic in word length, so long words are merged in short spans. A sequence of pieces is a word's
encoding if and only if every adjacent pair is the encoding of its own characters. Where that check fails at a span
boundary, the surrounding characters are re-encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    lengths_to_parent_indices,
    ranges,
    run_start_mask,
    segment_sums,
)
from railcast.llm.text import slice_batches, sanitised_text

SPACE_MARK = "▁"
SLICE_BYTES = 4 << 20
SPAN_CHARACTERS = 32

_NO_PAIR = 2**30
_CODE_POINTS = 0x110000
_PROBE_TEXT = "  Ａ ﬁne\tcafé <s>  x12\n\U0001f9ff "


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model with byte fallback, whose only normalisation is prepending a space.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the vocabulary size.
    ``parts_bytes`` indicates, for each byte pair, whether text can be split between the two bytes.
    """

    surfaces: pa.Array
    opens_word: np.ndarray
    parts_bytes: np.ndarray
    char_ids: np.ndarray
    chars: pd.Index
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_pieces: np.ndarray
    byte_ids: np.ndarray
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file on the driver. Raise ``ValueError`` for an unsupported model type."""
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path or default_model_path())
        vocab_size = processor.get_piece_size()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(vocab_size)
            if not any(is_special(piece) for is_special in special_checks)
        ]
        vocab = {
            processor.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in normal_ids
        }
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        surfaces = {piece: surface.encode() for surface, piece in vocab.items()}
        surfaces |= {piece: bytes([value]) for value, piece in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()

        def get_symbol(part: str) -> int | None:
            return vocab.get(part, vocab_size + ord(part) if len(part) == 1 else None)

        splits = (
            (get_symbol(surface[:i]), get_symbol(surface[i:]), piece)
            for surface, piece in vocab.items()
            for i in range(1, len(surface))
        )
        left, right, merged = np.array(
            [split for split in splits if None not in split]
        ).T
        _, ranks = np.unique(
            [-processor.get_score(piece) for piece in range(vocab_size)],
            return_inverse=True,
        )
        char_to_id = {
            ord(surface): piece for surface, piece in vocab.items() if len(surface) == 1
        }
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        can_split[
            *zip(*{pair for surface in vocab for pair in pairwise(surface.encode())})
        ] = False
        model = cls(
            surfaces=pa.array(
                [surfaces.get(piece, b"") for piece in range(vocab_size)]
            ),
            opens_word=np.isin(
                np.arange(vocab_size),
                [piece for surface, piece in vocab.items() if surface[0] == " "],
            ),
            parts_bytes=can_split.ravel(),
            char_ids=np.array(list(char_to_id.values())),
            chars=pd.Index(list(char_to_id)),
            pairs=pd.Index(left * (vocab_size + _CODE_POINTS) + right),
            pair_ranks=np.append(ranks[merged], _NO_PAIR),
            pair_pieces=merged,
            byte_ids=np.array(byte_ids),
            begin_id=processor.bos_id(),
            end_id=processor.eos_id(),
        )
        if model.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            processor.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and identity normalisation."
            )
        return model

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return len(self.surfaces)

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.ListArray:
        """Encode each text as a list of piece ids. ``texts`` must not contain nulls."""
        normalised = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalised, ""),
            "",
            pc.binary_join_element_wise("", normalised, " "),
        )
        data, text_offsets = get_bytes_and_offsets(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.parts_bytes.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        word_piece_ids, word_offsets = self._encode_words(words.dictionary)
        word_idx = words.indices.to_numpy()
        lengths = np.diff(word_offsets)[word_idx]
        ids = word_piece_ids[ranges(word_offsets[word_idx], lengths)]
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Control ids produce no output; each invalid UTF-8 byte becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(self.end_id).to_numpy()
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        data, byte_offsets = get_bytes_and_offsets(self.surfaces.take(ids))

        # A multi-byte character never spans a text boundary or a control id.
        split_points = np.union1d(
            list_offsets, np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
        )
        data, span_offsets = get_bytes_and_offsets(
            _decode_utf8(to_binary_array(data, byte_offsets[split_points]))
        )
        text_offsets = span_offsets[np.searchsorted(split_points, list_offsets)]

        has_prefix = text_offsets[:-1] < text_offsets[1:]
        first_nonempty_idx = (
            np.searchsorted(
                byte_offsets, byte_offsets[list_offsets[:-1][has_prefix]], "right"
            )
            - 1
        )
        has_prefix[has_prefix.copy()] = self.opens_word[ids[first_nonempty_idx]]
        stripped = np.delete(data, text_offsets[:-1][has_prefix])
        return to_binary_array(
            stripped, text_offsets - lengths_to_offsets(has_prefix)
        ).view(pa.string())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        ).astype(np.int64)
        char_idx = self.chars.get_indexer(code_points)
        symbols = np.where(
            char_idx >= 0, self.char_ids[char_idx], self.size + code_points
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        pieces = self._merge_words(symbols, offsets)
        piece_starts = np.flatnonzero(pieces >= 0)
        return self._fall_back_to_bytes(
            pieces[piece_starts], np.searchsorted(piece_starts, offsets)
        )

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return indices into the pair tables, or -1 (ranked ``_NO_PAIR``) where two symbols cannot be merged."""
        return self.pairs.get_indexer(left * (self.size + _CODE_POINTS) + right)

    def _merge_words(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges, returning each piece id at the index of its first character and -1 elsewhere."""
        n_spans = -(-np.diff(offsets) // SPAN_CHARACTERS)
        boundaries = np.repeat(offsets[:-1], n_spans) + SPAN_CHARACTERS * ranges(
            0, n_spans
        )
        pieces = self._merge_in_rounds(
            characters, np.diff(boundaries, append=len(characters))
        )
        radius = 2
        while len(
            boundaries := boundaries[
                offsets[np.searchsorted(offsets, boundaries)] != boundaries
            ]
        ):
            piece_offsets = np.append(np.flatnonzero(pieces >= 0), len(characters))
            piece_idx = np.searchsorted(piece_offsets, boundaries)
            widths = piece_offsets[piece_idx + 1] - piece_offsets[piece_idx - 1]
            window = ranges(piece_offsets[piece_idx - 1], widths)
            piece_idx = piece_idx[
                segment_sums(
                    self._merge_in_rounds(characters[window], widths) != pieces[window],
                    lengths_to_offsets(widths),
                )
                > 0
            ]

            word_idx = np.searchsorted(offsets, piece_offsets[piece_idx])
            starts = np.maximum(
                piece_offsets.take(piece_idx - radius, mode="clip"),
                offsets[word_idx - 1],
            )
            ends = np.minimum(
                piece_offsets.take(piece_idx + radius, mode="clip"), offsets[word_idx]
            )
            is_disjoint = starts >= np.append(0, ends)[:-1]
            starts = starts[is_disjoint]
            ends = ends[np.roll(is_disjoint, -1)]
            window = ranges(starts, ends - starts)
            pieces[window] = self._merge_in_rounds(characters[window], ends - starts)
            boundaries = np.union1d(starts, ends)
            radius = 2 * radius
        return pieces

    def _merge_in_rounds(
        self, characters: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each span of characters until no mergeable pair remains."""
        symbols = characters.copy()
        positions = np.arange(len(characters))
        pieces = np.full(len(characters), -1)
        pair_idx = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pair_idx[offsets[1:] - 1] = -1
            ranks = self.pair_ranks[pair_idx]
            word_idx = lengths_to_parent_indices(lengths)
            best_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = best_ranks != _NO_PAIR
            is_active = can_merge[word_idx]
            pieces[positions[~is_active]] = symbols[~is_active]

            merge_idx = self._next_merges(
                symbols,
                pair_idx,
                word_idx,
                np.flatnonzero(is_active & (ranks == best_ranks[word_idx])),
            )
            symbols[merge_idx] = self.pair_pieces[pair_idx[merge_idx]]
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            lengths = (
                lengths - np.bincount(word_idx[merge_idx], minlength=len(lengths))
            )[can_merge]
            symbols = symbols[active_idx]
            pair_idx = pair_idx[active_idx]
            positions = positions[active_idx]
            merge_idx = np.searchsorted(active_idx, merge_idx)
            for left in (merge_idx - 1, merge_idx):
                pair_idx[left] = self._find_pairs(
                    symbols[left], symbols.take(left + 1, mode="wrap")
                )
        return pieces

    def _next_merges(
        self,
        symbols: np.ndarray,
        pair_idx: np.ndarray,
        word_idx: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Select each word's best pairs from left to right, until a merge creates a pair of equal or better rank."""
        run_starts = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        candidates = candidates[(candidates - run_starts) & 1 == 0]
        is_leftmost = run_start_mask(word_idx[candidates])
        non_last_idx = np.flatnonzero(~is_leftmost[1:])
        current = candidates[non_last_idx]
        previous = candidates[non_last_idx - 1]
        merged = self.pair_pieces[pair_idx[current]]
        left = np.where(
            previous == current - 2,
            self.pair_pieces[pair_idx[previous]],
            symbols[current - 1],
        )
        new_ranks = self.pair_ranks[
            [
                self._find_pairs(left, merged),
                self._find_pairs(merged, symbols[current + 2]),
            ]
        ]
        n_conflicts = np.zeros(len(candidates), np.int64)
        n_conflicts[non_last_idx + 1] = (
            new_ranks.min(axis=0) <= self.pair_ranks[pair_idx[current]]
        )
        n_conflicts = np.cumsum(n_conflicts)
        return candidates[
            n_conflicts == np.maximum.accumulate(n_conflicts * is_leftmost)
        ]

    def _fall_back_to_bytes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_oov = symbols >= self.size
        code_points = symbols[is_oov] - self.size
        widths = np.ones(len(symbols), np.int64)
        widths[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids >= self.size] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths_to_offsets(widths)[offsets]


def _decode_utf8(spans: pa.Array) -> pa.Array:
    try:
        return spans.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (span.decode(errors="surrogateescape") for span in spans.to_pylist())
        return pa.array([re.sub("[\udc80-\udcff]", "�", span) for span in escaped])


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = True,
    and_back: bool = False,
) -> DataFrame:
    """Replace ``text`` with piece ``ids``. With ``and_back``, also add the round-tripped text as ``decoded``.

    Null or empty text yields only the requested begin and end ids. Rows are encoded independently and without
    truncation, so document ids may be null or duplicated. Empty input gives empty output. Other columns pass through,
    unless an output column has the same name.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts, add_begin, add_end)
        return [ids, model.decode(ids)] if and_back else [ids]

    output_columns = (
        {"ids": "array<int>", "decoded": "string"}
        if and_back
        else {"ids": "array<int>"}
    )
    return _convert_column(
        docs.withColumn("text", sanitised_text()), "text", encode, output_columns
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``ids`` with decoded ``text``. Null lists and null ids decode to empty strings; unknown ids raise."""
    return _convert_column(
        encoded_df, "ids", lambda ids: [model.decode(ids)], {"text": "string"}
    )


def _convert_column(
    df: DataFrame,
    column: str,
    convert: Callable[[pa.Array], list[pa.Array]],
    output_columns: Mapping[str, str],
) -> DataFrame:
    # Nest pass-through columns in a struct to avoid name collisions. The placeholder keeps the struct non-empty.
    passthrough = F.struct("*").withField(column, F.lit(True)).alias("others")
    input_df = df.drop(*output_columns).select(passthrough, column)
    schema = input_df.select(
        "others",
        *(
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in output_columns.items()
        ),
    ).schema

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, SLICE_BYTES):
            yield pa.record_batch(
                [batch["others"], *convert(batch[column])],
                names=["others", *output_columns],
            )

    return (
        input_df.mapInArrow(convert_batches, schema)
        .select("others.*", *output_columns)
        .drop(column)
    )
