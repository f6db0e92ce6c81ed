"""SentencePiece encoding and decoding of a corpus, using a tokenizer rebuilt with the ``tokenizers`` library.

Words repeat far more often than texts, so each task splits its normalised texts into words, encodes only the uncached
words in multithreaded batches, and concatenates their token ids for each text. If a model's pieces cross word
boundaries, whole texts are encoded instead.

Parity with the ``sentencepiece`` library is verified twice. First, a model is rejected unless both implementations
normalise a set of edge cases identically. Second, both normalise every text and encode every word, and each document
gets a flag showing whether all of their results match.

A null text is treated as empty and has no tokens. Special token strings within a text are treated as plain text. Each
input row produces one output row, regardless of ids or duplicates. Empty input produces an empty result.
"""

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clipledger.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    IDENTITY_NORMALISER_SPEC,
    PieceModel,
)
from clipledger.llm.rows import utf8_bytes_or_empty, column
from clipledger.llm.tasks import chunk_by_size, make_batch_udf, values

ENCODED = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "parity": pa.bool_(), "round_trip": pa.bool_()}
)
BLOCK_BYTES = 4 * 2**20
REMEMBERED_BYTES = 24 * 2**20
WORDS_PER_BATCH = 5000
NORMALISER_PROBES = (
    "",
    " ",
    "a",
    "  two  spaces  ",
    "tab\tline\r\nend\n",
    "ﬁ Ａ ½ é 漢 🙂",
    f"a{WORD_BOUNDARY_MARKER}b c",
)


@dataclass(frozen=True)
class PieceTokenizer:
    """A tokenizer for the serialised unigram or BPE model in ``content``. Each task uses ``threads`` threads."""

    content: bytes
    threads: int = 2

    def __post_init__(self) -> None:
        _get_codec(self.content).check_normaliser()

    @classmethod
    def load(cls, path: str, threads: int = 2) -> "PieceTokenizer":
        """Load a model file. Its content is sent to the executors, so they do not need access to the file."""
        return cls(Path(path).read_bytes(), threads)

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip`` to every row.

        ``round_trip`` is true if decoding the ids reproduces the original text. It is false when normalisation is
        lossy or the text itself contains the word boundary marker.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
            blocks = chunk_by_size(values(texts), len, BLOCK_BYTES)
            return pa.concat_arrays(
                [_get_codec(self.content).encode(block) for block in blocks]
            )

        encoded = make_batch_udf(encode_batch, ENCODED)(
            utf8_bytes_or_empty(text_column)
        )
        ids = encoded["token_ids"]
        checks = {name: encoded[name] for name in ("parity", "round_trip")}
        return docs.withColumns(
            {"token_ids": ids, "n_tokens": F.size(ids).cast("long"), **checks}
        )

    def decoded(self, ids_column: str = "token_ids") -> Column:
        """Decode a column of token id arrays to text. A null array decodes to null.

        Control ids are skipped, null and out-of-vocabulary ids decode to the model's unknown-token string, and each
        invalid UTF-8 byte is replaced with U+FFFD.
        """

        def decode_batch(ids: pa.Array) -> pa.Array:
            return _get_codec(self.content).decode(ids)

        return make_batch_udf(decode_batch, pa.string())(column(ids_column))


class _Codec:
    """A worker's rebuilt tokenizer and its cache of encoded words, limited to ``REMEMBERED_BYTES``."""

    def __init__(self, content: bytes) -> None:
        self.model = PieceModel.parse(content)
        self.by_word = self.model.splits_into_words
        self.normaliser, self.tokenizer = (
            self.model.normaliser(),
            self.model.tokenizer(),
        )
        self.original = SentencePieceProcessor(model_proto=content)
        self.original_for_words = SentencePieceProcessor(
            model_proto=content + IDENTITY_NORMALISER_SPEC
        )
        self.surfaces = pa.array(
            [*self.model.surfaces(), self.model.unknown_surface], pa.binary()
        )
        self.known = self._encode_words(pa.array([], pa.string()))

    def check_normaliser(self) -> None:
        for probe in NORMALISER_PROBES:
            if self._normalised(probe) != self._normalised_by_original(probe):
                raise ValueError(
                    f"the rebuilt normaliser departs from the model's on {probe!r}"
                )

    def encode(self, texts: list[bytes]) -> pa.StructArray:
        normalised_texts = []
        normaliser_parity = np.empty(len(texts), bool)
        for i, text in enumerate(text.decode(errors="replace") for text in texts):
            normalised = self._normalised(text)
            normalised_texts.append(normalised.encode())
            normaliser_parity[i] = normalised == self._normalised_by_original(text)
        words, text_offsets = self._words(normalised_texts)
        dict_encoded = words.dictionary_encode()
        entries = (
            self._look_up(dict_encoded.dictionary)
            .select(["ids", "differs"])
            .take(dict_encoded.indices)
        )
        ids = pa.ListArray.from_arrays(
            entries["ids"].offsets.take(text_offsets), entries["ids"].values
        )
        cumulative_mismatches = np.append(
            0, entries["differs"].to_numpy(zero_copy_only=False).cumsum()
        )[text_offsets]
        round_trip = pc.equal(
            self.decode(ids).cast(pa.binary()), pa.array(texts, pa.binary())
        )
        parity = pa.array(normaliser_parity & (np.diff(cumulative_mismatches) == 0))
        fields = {"token_ids": ids, "parity": parity, "round_trip": round_trip}
        return pa.record_batch(fields).to_struct_array()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.values.fill_null(-1).to_numpy()
        unknown_index = len(self.surfaces) - 1
        surfaces = self.surfaces.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < unknown_index), flat_ids, unknown_index
            )
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, surfaces), b"")
        return pc.if_else(
            ids.is_valid(),
            pa.array(map(self._finished, values(joined)), pa.string()),
            None,
        )

    def _normalised(self, text: str) -> str:
        return self.normaliser.normalize_str(text).replace(WORD_BOUNDARY_MARKER, " ")

    def _normalised_by_original(self, text: str) -> str:
        return self.original.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")

    def _finished(self, text_bytes: bytes) -> str:
        try:
            text = text_bytes.decode()
        except UnicodeDecodeError:
            text = re.sub(
                "[\udc80-\udcff]", "�", text_bytes.decode(errors="surrogateescape")
            )
        if self.model.squeeze_spaces:
            text = text.lstrip(WORD_BOUNDARY_MARKER)
        elif self.model.dummy_prefix:
            text = text.removeprefix(WORD_BOUNDARY_MARKER)
        return text.replace(WORD_BOUNDARY_MARKER, " ")

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading spaces, and each text's start offset in that array plus the end offset."""
        joined = b"".join(texts)
        text_byte_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self.by_word:
            is_space = np.frombuffer(joined, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
        )
        return words, np.searchsorted(boundaries, text_byte_offsets)

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Look up ``words`` in the cache and encode any misses.

        The hash table is built on ``words`` and probed with the cached words, which keeps it far smaller.
        """
        match_indices = pc.index_in(self.known["word"], words)
        entry_indices = np.full(len(words), -1)
        entry_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        is_new = entry_indices < 0
        new_words = words.filter(is_new)
        batches = (
            new_words[start : start + WORDS_PER_BATCH]
            for start in range(0, len(new_words), WORDS_PER_BATCH)
        )
        entries = pa.concat_batches([self.known, *map(self._encode_words, batches)])
        entry_indices[is_new] = np.arange(len(self.known), len(entries))
        if entries.nbytes <= REMEMBERED_BYTES:
            self.known = entries
        return entries.take(entry_indices)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        texts = pc.replace_substring(words, " ", WORD_BOUNDARY_MARKER).to_pylist()
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        expected_ids = (
            self.original_for_words.encode(texts, num_threads=1) if texts else []
        )
        is_mismatch = pa.array(
            [
                actual != expected
                for actual, expected in zip(ids, expected_ids, strict=True)
            ],
            pa.bool_(),
        )
        return pa.record_batch(
            {
                "word": words,
                "ids": pa.array(ids, pa.list_(pa.int32())),
                "differs": is_mismatch,
            }
        )


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> _Codec:
    return _Codec(content)
