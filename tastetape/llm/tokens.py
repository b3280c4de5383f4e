"""Tokenize texts with a ``tokenizers`` file and split long documents into pieces."""

from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tastetape.functions.batches import as_lists, flatten_lists, list_lengths
from tastetape.llm.buffers import (
    to_padded_bytes,
    hash_spans,
    limit_arrow_batch_size,
    positions_within_runs,
    run_sums,
    slice_texts,
)
from tastetape.llm.rows import (
    pack_row,
    ensure_min_partitions,
    text_or_empty,
    unpack_row,
)

TEXT_SLICE_BYTES = 2**23
WORD_SLICE_BYTES = 2**12
MAX_CACHED_WORDS = 2**21

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"


class _WordTokenCache:
    """Array-backed token id cache for up to ``limit`` words. A lookup hashes to a slot, then compares the word."""

    def __init__(self, limit: int):
        self._limit = limit
        self._slots = np.zeros(4 * limit, np.int32)
        # Empty slots point to the empty string, which has no token ids.
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def ids(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the token ids of the distinct ``words``, calling ``encode`` only on cache misses."""
        data, offsets = to_padded_bytes(words)
        slots = (
            hash_spans(data, offsets[:-1], np.diff(offsets)) % len(self._slots)
        ).view(np.int64)
        indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        indices[misses] = len(self._words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        ids = pa.concat_arrays(
            [self._ids, *map(encode, slice_texts(uncached_words, WORD_SLICE_BYTES))]
        )
        # Words seen first tend to be the most frequent, so entries are never overwritten or evicted.
        if len(ids) <= self._limit:
            to_insert = misses[self._slots[slots[misses]] == 0]
            self._slots[slots[to_insert]] = indices[to_insert]
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(indices)


class Encoder:
    """Encodes texts with the tokenizer in the JSON ``definition``, without special tokens.

    A tokenizer that drops whitespace encodes each word independently. Most words recur, so the ids of up to
    ``remembered_words`` words are cached for the lifetime of the worker, and only cache misses are tokenized.
    """

    def __init__(self, definition: str, remembered_words: int = MAX_CACHED_WORDS):
        self._definition = definition
        self._memory = _WordTokenCache(remembered_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        words = ["It's", "a", "42,", "(cafés)", "--", "b.", "New", "York"]
        expected_ids = [token for word in words for token in self._encode_text(word)]
        return all(
            self._encode_text(sep + sep.join(words) + sep) == expected_ids
            for sep in [*" \t\n\v\f\r", "  ", "\n\n"]
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. One batched call is much faster; offsets map the tokens back to words."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1)
        counts = np.diff(
            np.searchsorted([start for start, _ in encoding.offsets], word_ends),
            prepend=0,
        )
        return as_lists(np.array(encoding.ids, np.uint32), counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._drops_white_space:
            id_lists = pa.array(
                map(self._encode_text, texts.to_pylist()), pa.list_(pa.uint32())
            )
            return flatten_lists(id_lists), list_lengths(id_lists)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        id_lists = self._memory.ids(dict_encoded.dictionary, self._encode_words).take(
            dict_encoded.indices
        )
        return flatten_lists(id_lists), run_sums(
            list_lengths(id_lists), list_lengths(word_lists)
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece: the non-text columns, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``eos_id``, so a null or empty text yields only that id.
    Documents longer than ``max_tokens`` are split into pieces of that length plus a remainder. ``ids`` holds
    little-endian uint32 values. Rows are not deduplicated, and output columns replace input columns of the same name.
    Only the driver reads ``tokenizer_path``; executors need no copy of the file.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            row_offset = 0
            for texts in slice_texts(batch["text"], TEXT_SLICE_BYTES):
                ids, token_counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype(
                    "<u4", copy=False
                )
                token_counts = token_counts + 1
                piece_counts = -(-token_counts // max_tokens)
                doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
                piece_idx = positions_within_runs(piece_counts)
                lengths = np.minimum(
                    token_counts[doc_idx] - piece_idx * max_tokens, max_tokens
                )
                offsets = np.concatenate(
                    [[0], np.cumsum(lengths) * ids.itemsize]
                ).astype(np.int32)
                data = pa.Array.from_buffers(
                    pa.binary(),
                    len(lengths),
                    [None, *map(pa.py_buffer, (offsets, ids))],
                )
                columns = (
                    batch["row"].take(doc_idx + row_offset),
                    piece_idx.astype(np.int32),
                    piece_idx * max_tokens,
                    lengths,
                    data,
                )
                yield pa.record_batch(
                    list(columns), ["row", "piece", "start", "length", "ids"]
                )
                row_offset += len(texts)

    limit_arrow_batch_size(docs.sparkSession)
    packed_df = ensure_min_partitions(
        docs.select(pack_row(docs, text_col), text_or_empty(text_col).alias("text"))
    )
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    return unpack_row(
        packed_df.mapInArrow(
            tokenize_batches, StructType([packed_df.schema["row"], *piece_schema])
        ),
        *piece_schema.names
    )
