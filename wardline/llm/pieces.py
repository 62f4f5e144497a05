"""SentencePiece encoding and decoding.

The ``sentencepiece`` library loads the model and normalises the text. Segmentation is done by
:mod:`wardline.llm.piece_lattice` and produces the same ids as the library.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wardline.llm import arrays, corpus
from wardline.llm.piece_lattice import PieceLattice
from wardline.llm.tokenizing import CHUNK_BYTES, WordCache, read_vocabulary_bytes
from wardline.sources.files import PathLike

_SPACE = "▁"
_PIECE_TYPES = ModelProto.SentencePiece
_LATTICE_BYTES = 6 * 1024 * 1024


class SentencePieceModel:
    """A unigram or BPE model whose pieces do not cross word boundaries."""

    def __init__(self, model_bytes: bytes):
        self._content = model_bytes
        self._model = ModelProto.FromString(model_bytes)
        all_pieces = self._model.pieces
        self._pieces = {
            p.piece: i
            for i, p in enumerate(all_pieces)
            if p.type == _PIECE_TYPES.NORMAL
        }
        if self._model.trainer_spec.model_type not in (
            TrainerSpec.UNIGRAM,
            TrainerSpec.BPE,
        ):
            raise ValueError("only unigram and BPE models are supported")
        if any(
            piece.type in (_PIECE_TYPES.USER_DEFINED, _PIECE_TYPES.UNUSED)
            for piece in all_pieces
        ):
            raise ValueError("user-defined and unused pieces are not supported")
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self._pieces):
            raise ValueError("pieces that span words are not supported")

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> SentencePieceModel:
        return cls(read_vocabulary_bytes(spark, path))

    def __reduce__(self):
        return SentencePieceModel, (self._content,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.string()
        )
        buffer, offsets = arrays.to_byte_buffer(normalised)
        first_byte, second_byte, third_byte = _SPACE.encode()
        spaces = np.flatnonzero(buffer == first_byte)
        spaces = spaces[
            (buffer[spaces + 1] == second_byte) & (buffer[spaces + 2] == third_byte)
        ]
        is_boundary = np.zeros(len(buffer) + 1, bool)
        # A word begins at the start of a text or at the first space in a run of spaces.
        is_boundary[spaces] = True
        is_boundary[spaces + 3] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(buffer, boundaries).view(pa.string())
        return self._cache.encode(words, np.searchsorted(boundaries, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        values, offsets = arrays.flatten_list_array(id_lists)
        ids = values.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        buffer, byte_offsets = arrays.to_byte_buffer(self._surfaces.take(ids))
        decoded = arrays.to_binary_array(buffer, byte_offsets[offsets])
        if not self._model.normalizer_spec.add_dummy_prefix:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _cache(self) -> WordCache:
        def encode_words(words: pa.Array) -> pa.Array:
            chunks = arrays.chunk_texts(words, _LATTICE_BYTES)
            return pa.concat_arrays([self._segment(words[chunk]) for chunk in chunks])

        return WordCache(encode_words)

    @cached_property
    def _lattice(self) -> PieceLattice:
        scores = np.array([piece.score for piece in self._model.pieces], np.float32)
        is_bpe = self._model.trainer_spec.model_type == TrainerSpec.BPE
        return PieceLattice(self._pieces, scores, self._processor.unk_id(), is_bpe)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            self._processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)]), np.int32
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        def get_surface_bytes(piece: ModelProto.SentencePiece) -> bytes:
            if piece.type == _PIECE_TYPES.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            if piece.type == _PIECE_TYPES.UNKNOWN:
                return self._model.trainer_spec.unk_surface.encode()
            if piece.type == _PIECE_TYPES.CONTROL:
                return b""
            return piece.piece.replace(_SPACE, " ").encode()

        return pa.array(map(get_surface_bytes, self._model.pieces), pa.large_binary())

    def _segment(self, words: pa.Array) -> pa.Array:
        best_ids = self._lattice.best_pieces(*arrays.to_code_points(words))
        buffer, offsets = arrays.to_byte_buffer(words)
        is_lead_byte = buffer & 0xC0 != 0x80
        ids = best_ids[np.cumsum(is_lead_byte) - 1]
        is_unknown = ids == self._lattice.unknown
        emit_mask = is_lead_byte & (ids != self._lattice.none)
        if self._model.trainer_spec.byte_fallback:
            ids = np.where(is_unknown, self._byte_ids[buffer], ids)
            emit_mask = emit_mask | is_unknown
        else:
            # Collapse consecutive unknown characters into a single unknown piece.
            is_repeated_unknown = is_unknown & ~arrays.run_start_mask(is_unknown)
            is_repeated_unknown[offsets[:-1]] = False
            emit_mask &= ~is_repeated_unknown
        return arrays.to_list_array(
            ids[emit_mask], arrays.lengths_to_offsets(emit_mask)[offsets]
        )


def encode_pieces(
    documents: DataFrame,
    model: SentencePieceModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode the full text of each document, without a shuffle.

    Returns the id, ``n_tokens``, ``ids`` and ``round_trip``, which is true if the ids decode to
    exactly the original text. It is false where normalisation is lossy, e.g. for a literal U+2581.

    A null or empty text yields no ids. Texts and words may have any length. Tie-breaking between
    paths matches the library. Rows are encoded independently, so null ids and duplicate rows pass
    through. Empty input gives an empty result, and other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        return arrays.to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()),
            ids=ids,
            round_trip=pc.equal(
                broadcast_model.value.decode(ids), texts.cast(pa.binary())
            ),
        )

    schema = "n_tokens long, ids array<int>, round_trip boolean"
    encoded = corpus.make_text_udf(encode, schema, CHUNK_BYTES)(
        corpus.clean_text_column(text_column)
    )
    return corpus.select_result_fields(documents, id_column, encoded)


def decode_pieces(
    encoded: DataFrame,
    model: SentencePieceModel,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids, returning the document id and ``text``.

    A null or empty list decodes to an empty string, and control ids produce no output. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 byte pieces become U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = np.diff(arrays.flatten_list_array(id_lists)[1])
        chunks = arrays.chunk_by_size(sizes, CHUNK_BYTES // 4)
        return pa.concat_arrays(
            [broadcast_model.value.decode(id_lists[chunk]) for chunk in chunks]
        )

    decoded = corpus.make_batch_udf(decode, "binary")(corpus.column(ids_column))
    text = F.make_valid_utf8(decoded.cast("string"))
    return encoded.select(corpus.column(id_column), text.alias("text"))
