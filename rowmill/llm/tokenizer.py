"""Text encoding with the ``tokenizers`` library, cached to avoid re-encoding repeated words.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the resulting boundaries.
Splitting the text where that regex is guaranteed to split therefore leaves the token ids unchanged, so the ids of each
piece can be cached. Other tokenizer types, and texts containing a special token, fall back to encoding the whole text.
"""

import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from rowmill.llm.frames import text_chunks
from rowmill.sources import paths

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_PIECES = 1_000_000

_CHUNK_BYTES = 4 * 1024 * 1024
_BYTES_PER_CALL = 4096
_SHORT_BYTES = 32
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_IS_SPACE = _build_byte_mask(string.whitespace.encode())
_MAY_BE_SPACE = _build_byte_mask(
    string.whitespace.encode() + bytes(range(0x20)) + _MULTIBYTE_SPACE_LEAD_BYTES
)
_IS_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
_IS_PUNCTUATION = _build_byte_mask(string.punctuation.encode())


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read tokenizer JSON from a local path or URI, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = path or paths.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return (
        paths.read_small_file(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )


def make_encoder_getter(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[], "Encoder"]:
    """Return a function that lazily creates an encoder and reuses it across tasks in the same worker process."""
    tokenizer_bc = spark.sparkContext.broadcast({"json": tokenizer_json})

    def get_encoder() -> Encoder:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["json"])
        return tokenizer_bc.value["encoder"]

    return get_encoder


class Encoder:
    """Caching encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, with no truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        self._may_cut = (
            is_byte_level
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        self._special = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in order, in chunks of a few megabytes. Texts must be non-null UTF-8."""
        for chunk in text_chunks(texts.cast(pa.binary()), _CHUNK_BYTES):
            yield (
                self._encode_by_piece(chunk)
                if self._may_cut
                else self._encode_whole(chunk)
            )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in decoded],
            _TOKEN_IDS_TYPE,
        )

    def _encode_by_piece(self, texts: pa.Array) -> pa.ListArray:
        pieces, piece_offsets = self._cut(texts.to_pylist())
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct piece, encoding only the cache misses."""
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_pieces, text_chunks(misses, _BYTES_PER_CALL))]
        )
        self._uses = np.concatenate(
            [self._uses + (input_indices >= 0), np.ones(len(misses), np.int32)]
        )
        ids = self._ids.take(cache_indices)
        self._forget()
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all pieces, along with each text's first piece index and a final end index."""
        content = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        split_mask = _find_safe_splits(content)
        for token in self._special:
            for row in (row for row, text in enumerate(texts) if token in text):
                split_mask[bounds[row] : bounds[row + 1]] = False
        # A split before a text's last byte is unsafe: it depends on a lookahead byte that belongs to the next text.
        split_mask[bounds[bounds > 0] - 1] = False
        split_mask[bounds] = True
        offsets = np.flatnonzero(split_mask).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        return pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ), np.searchsorted(offsets, bounds)

    def _forget(self) -> None:
        """When the cache is full, evict long pieces and then the least frequently used, counting one use per chunk."""
        if (
            len(self._pieces) > REMEMBERED_PIECES
            or self._pieces.nbytes > _SHORT_BYTES * REMEMBERED_PIECES
        ):
            short_indices = np.flatnonzero(
                pc.binary_length(self._pieces).to_numpy() <= _SHORT_BYTES
            )
            top_k = short_indices[
                np.argsort(-self._uses[short_indices], kind="stable")[
                    : REMEMBERED_PIECES * 3 // 4
                ]
            ]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(top_k),
                self._ids.take(top_k),
                self._uses[top_k],
            )


def _find_safe_splits(content: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where the byte-level regex is guaranteed to split, with a slot for the end.

    The regex splits before the last whitespace character preceding non-whitespace, and also after it unless it is a
    plain space. It also splits where a letter or digit is followed by punctuation.
    """

    def match_bytes(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(content.translate(lookup_table), bool)

    split_mask = np.zeros(len(content) + 1, bool)
    is_last_space = match_bytes(_IS_SPACE)[:-1] & ~match_bytes(_MAY_BE_SPACE)[1:]
    split_mask[:-2] = is_last_space
    split_mask[1:-1] |= is_last_space & (
        np.frombuffer(content, np.uint8)[:-1] != ord(" ")
    )
    split_mask[1:-1] |= (
        match_bytes(_IS_ALPHANUMERIC)[:-1] & match_bytes(_IS_PUNCTUATION)[1:]
    )
    return split_mask
