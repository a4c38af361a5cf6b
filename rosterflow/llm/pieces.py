"""SentencePiece encoding and decoding that matches the library's token ids and decoded text.

Both are column expressions, so they need no shuffle, return one result per row (duplicates
included) and leave other columns unchanged. Null and empty texts encode to an empty array, and a
null array decodes to an empty string. Each invalid UTF-8 byte is replaced with U+FFFD.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from rosterflow.llm.arrays import map_slices, sizes_to_offsets
from rosterflow.llm.columns import null_to_empty
from rosterflow.llm.prefix_table import NO_PIECE, PrefixTable

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_BYTES = 1 << 20
_SPACE_MARKER = "▁"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
_ID_DTYPE = np.dtype(np.int32)

# Control tokens decode to nothing but terminate a byte sequence. Neither 0xFE nor 0xFF is valid in
# UTF-8, so 0xFE can represent both as an invalid byte, leaving 0xFF free to mark that boundary.
_SEPARATOR_BYTE = b"\xff"


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Pieces use plain spaces instead of the space marker."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Rejects unigram models and models that normalize their input or lack byte fallback.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id, piece in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece_id):
                byte_ids[value := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([min(value, 0xFE)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode() or _SEPARATOR_BYTE)
            else:
                ids[surface := piece.replace(_SPACE_MARKER, " ")] = piece_id
                surfaces.append(surface.encode())

        probe = " A  ﬁ\t"
        preserves_text = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARKER
        )
        if (
            not preserves_text
            or len(byte_ids) < 256
            or not ids.keys() >= set("".join(ids))
        ):
            raise ValueError(
                f"{path} is not a model that keeps every byte of its input"
            )
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        if not all(score.is_integer() for score in scores.values()):
            raise ValueError(
                f"the scores of {path} are no merge ranks; is it a unigram model?"
            )
        return cls(
            ids,
            scores,
            [byte_ids[value] for value in range(256)],
            model.unk_id(),
            surfaces,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS tokens."""
        return map_slices(
            null_to_empty(text).cast("binary"), self._encode, "array<int>", _SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. Null and out-of-range ids map to the unknown token."""
        ids = coalesce(ids, array()).cast("array<int>")
        return map_slices(ids, lambda batches: map(self._decode, batches), "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""

        def encode_and_decode(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

        return_type = "struct<ids: array<int>, decoded: string>"
        return map_slices(
            null_to_empty(text).cast("binary"),
            encode_and_decode,
            return_type,
            _SLICE_BYTES,
        )

    def _encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        table = PrefixTable(self.scores)
        inseparable = _find_inseparable_byte_pairs(self.ids)
        piece_ids = np.array(
            [self.ids.get(piece, -1) for piece in table.spellings], _ID_DTYPE
        )
        for texts in batches:
            words, first_word_indices = _pretokenize(texts, inseparable)
            dict_encoded = words.dictionary_encode()
            ids_by_word = self._encode_words(dict_encoded.dictionary, table, piece_ids)
            ids, word_offsets = _get_data_and_offsets(
                ids_by_word.take(dict_encoded.indices)
            )
            offsets = pa.array(
                word_offsets[first_word_indices] // _ID_DTYPE.itemsize, pa.int32()
            )
            yield pa.ListArray.from_arrays(offsets, ids.view(_ID_DTYPE))

    def _encode_words(
        self, words: pa.Array, table: PrefixTable, piece_ids: np.ndarray
    ) -> pa.Array:
        """Return each word's token ids as raw bytes, using byte fallback for unknown characters."""
        data, word_offsets = _get_data_and_offsets(words)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
        ends, pieces = table.split(
            code_points, np.searchsorted(char_offsets, word_offsets)
        )

        is_unknown_char = np.zeros(len(code_points), bool)
        is_unknown_char[ends] = pieces == NO_PIECE
        id_at_byte = np.full(len(data), -1, _ID_DTYPE)
        id_at_byte[char_offsets[ends]] = piece_ids[pieces]
        fallback_mask = np.repeat(is_unknown_char, np.diff(char_offsets))
        id_at_byte[fallback_mask] = np.take(self.byte_ids, data[fallback_mask])
        has_id = id_at_byte >= 0
        return _to_binary_array(
            id_at_byte[has_id],
            sizes_to_offsets(has_id)[word_offsets] * _ID_DTYPE.itemsize,
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = _get_data_and_offsets(
            pa.array(self.surfaces, pa.large_binary()).take(ids)
        )
        literal_space_ids = (self.unknown_id, self.byte_ids[ord(" ")])

        texts = []
        for start, stop in pairwise(sizes_to_offsets(pc.list_value_length(id_lists))):
            raw_bytes = data[offsets[start] : offsets[stop]].tobytes()
            text = "".join(map(_decode_utf8_lossy, raw_bytes.split(_SEPARATOR_BYTE)))
            first_non_control = (
                start + len(raw_bytes) - len(raw_bytes.lstrip(_SEPARATOR_BYTE))
            )
            has_dummy_prefix = (
                text.startswith(" ") and ids[first_non_control] not in literal_space_ids
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return pa.array(texts, pa.string())


def _find_inseparable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that can be adjacent within a piece or character."""
    inseparable = np.zeros((256, 256), bool)
    inseparable[:, 0x80:0xC0] = True
    data = np.frombuffer(_SEPARATOR_BYTE.join(map(str.encode, pieces)), np.uint8)
    inseparable[data[:-1], data[1:]] = True
    return inseparable


def _pretokenize(
    texts: pa.Array, inseparable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it at boundaries that no piece can span.

    Returns all words and the index of each text's first word.
    """
    prefixed = [
        text and " " + _decode_utf8_lossy(text).replace(_SPACE_MARKER, " ")
        for text in texts.to_pylist()
    ]
    data, text_offsets = _get_data_and_offsets(pa.array(prefixed, pa.large_binary()))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~inseparable[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly built (unsliced) binary array."""
    offsets = sizes_to_offsets(pc.binary_length(values))
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
