"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and use a
bit-sliced layout: a cell holds one bit per language, so the AND of an n-gram's cells is the bitmask of all matching
languages. Hits are counted per text and language and corrected for each filter's false positive rate, and the
highest-scoring language is predicted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.functions.draws import uniform
from tastetape.llm.buffers import (
    SLICE_BYTES,
    sliding_uint64,
    to_padded_bytes,
    limit_arrow_batch_size,
    splitmix64,
    slice_texts,
    text_udf,
)
from tastetape.llm.rows import (
    column,
    ensure_min_partitions,
    read_documents,
    text_or_empty,
)
from tastetape.llm.training import is_held_out
from tastetape.plans.bounds import collect_if_small, nested_literal
from tastetape.registry import job

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)
NUM_HASHES = 3
MAX_CELL_BITS = 64 // NUM_HASHES
# Caps the total size of the filters at 128 MB.
MAX_LANGUAGES = 512
MIN_SCORE = 0.2

_SPACE = ord(" ")
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (text indices, n-gram hashes) for the lowercased words of each text."""
    data, offsets = to_padded_bytes(pc.utf8_lower(texts))
    data = _LETTER_BYTE_TABLE.take(data)
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[
        keep_mask
    ]
    windows = sliding_uint64(data[keep_mask])
    for size in NGRAM_BYTES:
        for start in range(0, len(text_ids) - size + 1, SLICE_BYTES):
            end_text_ids = text_ids[start + size - 1 : start + size - 1 + SLICE_BYTES]
            is_same_text = text_ids[start : start + len(end_text_ids)] == end_text_ids
            yield end_text_ids[is_same_text], splitmix64(
                (windows[start : start + len(end_text_ids)] << (64 - 8 * size))[
                    is_same_text
                ]
            )


def _cell_indices(hashes: np.ndarray, num_cells: int) -> list[np.ndarray]:
    return [
        (hashes.view(np.int64) >> (MAX_CELL_BITS * i)) & (num_cells - 1)
        for i in range(NUM_HASHES)
    ]


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters, one per language.

    ``masks[plane, cell]`` packs the bits of eight ``languages``. ``false_rates`` holds their false positive rates.
    """

    languages: np.ndarray
    masks: np.ndarray
    false_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that match each language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.masks), 8), np.int64)
        totals = np.zeros(len(texts), np.int64)
        for text_ids, hashes in _iter_ngram_hashes(texts):
            cells = _cell_indices(hashes, self.masks.shape[1])
            for i, plane in enumerate(self.masks):
                masks = np.bitwise_and.reduce(
                    [plane.take(indices) for indices in cells]
                )
                mask_counts = np.bincount(
                    text_ids * 256 + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, i] += mask_counts @ _BYTE_TO_BITS
            totals += mask_counts.sum(axis=1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return (hit_rates - self.false_rates) / np.maximum(1 - self.false_rates, 1e-9)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted ``language`` and ``score``, the fraction of matching n-grams.

        Ties resolve to the first language in code point order. Returns ``und`` with score 0 if the text is null or
        has no letters, or if no languages were fitted.
        """
        if not len(self.languages):
            return F.struct(
                F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
            )

        @text_udf("language string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            match_rates = np.concatenate(
                [self.shares(text_slice) for text_slice in slice_texts(texts)]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels = pa.array(
                np.where(
                    has_letter, self.languages[match_rates.argmax(axis=1)], UNDETERMINED
                )
            )
            scores = pa.array(match_rates.max(axis=1).clip(0, 1) * has_letter)
            return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

        return identify_language(text_or_empty(text))

    def accepts(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Check whether a text scores above ``min_score`` for any fitted language.

        If no languages were fitted, fall back to checking that the text contains a letter.
        """
        if not len(self.languages):
            return text_or_empty(text).rlike(r"\p{L}")
        return self.identify(text)["score"] > min_score


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            for text_slice in slice_texts(
                batch["text"].filter(pc.equal(batch["language"], language)),
                4 * SLICE_BYTES,
            ):
                for _, hashes in _iter_ngram_hashes(text_slice):
                    hashes, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(hashes)),
                            "gram": hashes,
                            "uses": counts,
                        }
                    )


def _build_filter_words(
    examples: DataFrame, min_ratio: float, num_cells: int
) -> pa.Table:
    """Build the non-zero 64-bit words of the Bloom filters, at most ``num_cells / 64`` per language."""
    limit_arrow_batch_size(examples.sparkSession)
    counts = examples.mapInArrow(
        _count_ngrams, "language int, gram bigint, uses bigint"
    )
    counts = counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rates = counts.join(F.broadcast(totals), "language").withColumn(
        "rate", F.col("uses") / F.col("total")
    )
    rates = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    selected_ngrams = rates.filter(F.col("rate") >= min_ratio * F.col("highest"))

    cell_indices = [
        F.shiftright("gram", MAX_CELL_BITS * i).bitwiseAND(num_cells - 1)
        for i in range(NUM_HASHES)
    ]
    set_cells = selected_ngrams.select(
        "language", F.explode(F.array(*cell_indices)).alias("cell")
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("cell").bitwiseAND(63).cast("int")
    )
    return (
        set_cells.groupBy("language", F.shiftright("cell", 6).alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )


def fit_languages(
    docs: DataFrame,
    examples_per_language: int = 3_000,
    min_ratio: float = 0.2,
    cell_bits: int = MAX_CELL_BITS,
    text: str = "text",
    language: str = "lang",
) -> LanguageFilters:
    """Fit the Bloom filters on a sample of about ``examples_per_language`` full documents per language.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_ratio`` times its
    maximum across languages, which excludes foreign quotations and boilerplate. Each filter has ``2 ** cell_bits``
    bits. Rows with a null language or text contribute no n-grams, and empty input yields filters with no languages.
    Texts are deduplicated, so duplicates neither inflate the sample nor skew their language's n-gram frequencies.
    """
    if not 6 <= cell_bits <= MAX_CELL_BITS:
        raise ValueError(f"cell_bits must be from 6 to {MAX_CELL_BITS}")
    labelled = docs.select(
        column(language).cast("string").alias("name"), column(text).alias("text")
    )
    labelled = labelled.filter(F.col("name").isNotNull())
    doc_counts = collect_if_small(labelled.groupBy("name").count(), MAX_LANGUAGES)
    if doc_counts is None:
        raise ValueError(f"column {language} names more than {MAX_LANGUAGES} languages")
    doc_counts = dict(sorted(doc_counts))
    language_index = nested_literal(
        {name: i for i, name in enumerate(doc_counts)}, "map<string, int>"
    )[F.col("name")]
    doc_count = nested_literal(doc_counts, "map<string, bigint>")[F.col("name")]
    examples = labelled.filter(
        uniform("languages", "text") * doc_count < examples_per_language
    )
    examples = examples.select(language_index.alias("language"), "text").distinct()
    examples = examples.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    words = _build_filter_words(examples, min_ratio, 2**cell_bits)

    filters = np.zeros((len(doc_counts), 2**cell_bits // 64), "<i8")
    filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    masks = np.zeros((-(-len(doc_counts) // 8), 2**cell_bits), np.uint8)
    fill_ratios = np.zeros(len(doc_counts))
    for i, packed in enumerate(filters):
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[i // 8] |= bits << (i % 8)
        fill_ratios[i] = bits.mean()
    return LanguageFilters(
        np.array(list(doc_counts), str), masks, fill_ratios**NUM_HASHES
    )


@job
def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using n-gram Bloom filters fitted on labelled documents."""
    docs = read_documents(spark, data_dir, "lang")
    prediction = (
        fit_languages(docs.filter(~is_held_out())).identify("text").alias("found")
    )
    predicted = ensure_min_partitions(docs).select(
        "doc_id", is_held_out().alias("held_out"), prediction
    )
    return predicted.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )
