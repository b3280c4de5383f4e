"""Look up the elements of an array column in a word table without exploding the arrays.

An explode, join and regroup would shuffle every token twice and skew the join on frequent words. Instead, frequent
words are resolved with a broadcast lookup, and only the rare words of a very large table are joined. A size-bounded
Bloom filter removes nearly all words missing from the table before that join.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tastetape.functions.batches import as_lists, flatten_lists, list_lengths
from tastetape.plans.bounds import collect_if_small
from tastetape.plans.workspace import materialize

MAX_INLINE_WORDS = 1_000
MAX_BROADCAST_WORDS = 500_000
# Each Bloom filter cell has 64 bits, capping the filter at 32 MB. More words only raise the false positive rate.
MAX_FILTER_CELLS = 2**22
WORDS_PER_FILTER_CELL = 4
_CELL_SHIFT = 18
_BIT_SHIFTS = (0, 6, 12)


def _bloom_cell_index(word_hash: Column, num_cells: int) -> Column:
    return F.shiftrightunsigned(word_hash, _CELL_SHIFT) % num_cells


def _bloom_bit_mask(word_hash: Column) -> Column:
    """Return a mask of the three bits that a word sets in its Bloom filter cell."""
    bit_1, bit_2, bit_3 = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(word_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in _BIT_SHIFTS
    )
    return bit_1.bitwiseOR(bit_2).bitwiseOR(bit_3)


def _bloom_might_contain(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Check, for each hash, whether all ``_bloom_bit_mask`` bits are set in the cell at ``_bloom_cell_index``."""
    cells = bloom_filter[(hashes.astype(np.uint64) >> _CELL_SHIFT) % len(bloom_filter)]
    return np.all(
        [(cells >> ((hashes >> shift) & 63)) & 1 for shift in _BIT_SHIFTS], axis=0
    )


def _fill_list_positions(
    lists: pa.Array, places: pa.Array, found: pa.Array
) -> pa.Array:
    """Set the indices ``places`` of each list to ``found``. A Spark map would be rescanned for every index."""
    values = pc.list_flatten(lists)
    lengths = list_lengths(lists)
    offsets = np.repeat(np.cumsum(lengths) - lengths, list_lengths(places))
    take_indices = np.arange(len(values))
    take_indices[offsets + flatten_lists(places)] = len(values) + np.arange(
        len(offsets)
    )
    return as_lists(
        pa.concat_arrays([values, pc.list_flatten(found)]).take(take_indices), lengths
    )


class WordMap:
    """A lookup from a table's unique ``key`` column to its ``value`` column.

    At most ``limit`` words are broadcast. The optional ``rank`` column, a zero-based rank by descending frequency,
    determines which ones.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        key: str,
        value: str,
        rank: str | None = None,
        limit: int = MAX_BROADCAST_WORDS,
    ):
        columns = [F.col(key).alias("_word"), F.col(value).alias("_value")]
        self._entries = lookup_df.select(*columns)
        self._commonest = (
            lookup_df.filter(F.col(rank) < limit) if rank else lookup_df
        ).select(*columns)
        self._limit = limit

    @cached_property
    def _broadcast(self) -> Broadcast:
        frequent_words = self._commonest.limit(self._limit).toArrow()
        return self._entries.sparkSession.sparkContext.broadcast(
            frequent_words.combine_chunks()
        )

    def translate(
        self, df: DataFrame, column: str, name: str, keep_words: bool = True
    ) -> DataFrame:
        """Add the array column ``name`` with the mapped value of each word in ``column``, or null if there is no match.

        If the table is too large to broadcast, ``df`` is materialized eagerly and rows containing a rare word are
        shuffled. If ``keep_words`` is false, ``column`` is dropped before that.
        """
        broadcast_lookup = self._broadcast

        @F.arrow_udf(ArrayType(self._entries.schema["_value"].dataType))
        def look_up_values(lists: pa.Array) -> pa.Array:
            indices = pc.index_in(
                pc.list_flatten(lists), broadcast_lookup.value["_word"]
            )
            return as_lists(
                broadcast_lookup.value["_value"].take(indices).combine_chunks(),
                list_lengths(lists),
            )

        mapped_df = df.withColumn(name, look_up_values(column))
        output_df = mapped_df if keep_words else mapped_df.drop(column)
        if broadcast_lookup.value.num_rows < self._limit:
            return output_df
        return self._join_the_rest(mapped_df, column, name, output_df.columns)

    @cached_property
    def _filter(self) -> Broadcast:
        cells = np.zeros(
            min(MAX_FILTER_CELLS, self._entries.count() // WORDS_PER_FILTER_CELL + 1),
            np.int64,
        )
        word_hash = F.xxhash64("_word")
        cell_masks = (
            self._entries.groupBy(_bloom_cell_index(word_hash, len(cells)))
            .agg(F.bit_or(_bloom_bit_mask(word_hash)))
            .toArrow()
        )
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return self._entries.sparkSession.sparkContext.broadcast(cells)

    def keep_possible(
        self, df: DataFrame, column: str, *aligned_cols: str
    ) -> DataFrame:
        """Apply the Bloom filter to the array ``column``, keeping all words in the table and about 1% of the others.

        Elements at the same positions are removed from the arrays in ``aligned_cols``.
        """
        bloom_filter = self._filter
        key_type = self._entries.schema["_word"].dataType

        @F.arrow_udf("array<boolean>")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return as_lists(
                _bloom_might_contain(flatten_lists(hashes), bloom_filter.value),
                list_lengths(hashes),
            )

        hashes = F.transform(column, lambda word: F.xxhash64(word.cast(key_type)))
        filtered_cols = {
            name: F.filter(name, lambda _, i: F.col("_possible")[i])
            for name in (column, *aligned_cols)
        }
        return (
            df.withColumn("_possible", might_contain(hashes))
            .withColumns(filtered_cols)
            .drop("_possible")
        )

    def _join_the_rest(
        self, df: DataFrame, column: str, name: str, output_cols: list[str]
    ) -> DataFrame:
        unmatched_indices = F.array_compact(
            F.transform(name, lambda value, i: F.when(value.isNull(), i))
        )
        unmatched_words = F.transform("_gaps", lambda i: F.col(column)[i])
        candidates_df = self.keep_possible(
            df.withColumn("_gaps", unmatched_indices).withColumn(
                "_missed", unmatched_words
            ),
            "_missed",
            "_gaps",
        )
        candidates_df = candidates_df.withColumn(
            name, F.when(F.col(column).isNotNull(), F.col(name))
        )
        # Materialize so that the words are computed once and both sides of the join see the same row IDs.
        staged_df = materialize(
            candidates_df.select(
                *output_cols,
                "_gaps",
                "_missed",
                F.monotonically_increasing_id().alias("_row"),
            )
        )
        matches_df = (
            staged_df.select(
                "_row",
                F.inline(F.arrays_zip("_gaps", "_missed")).alias("_place", "_word"),
            )
            .join(self._entries, "_word")
            .groupBy("_row")
            .agg(F.collect_list(F.struct("_place", "_value")).alias("_found"))
        )
        is_complete = F.size("_gaps") == 0
        array_type = staged_df.schema[name].dataType
        filled_values = F.arrow_udf(_fill_list_positions, array_type)(
            name, "_found._place", F.col("_found._value").cast(array_type)
        )
        filled_df = (
            staged_df.filter(~is_complete)
            .join(matches_df, "_row", "left")
            .withColumn(name, filled_values)
        )
        return (
            staged_df.filter(is_complete)
            .select(*output_cols)
            .unionByName(filled_df.select(*output_cols))
        )


class WordList:
    """A set of distinct words from a single-column table. Short lists are inlined in the query plan as a hash set."""

    def __init__(self, words: DataFrame, inline_limit: int = MAX_INLINE_WORDS):
        self._words = words.toDF("word").dropna()
        self._inline_limit = inline_limit

    @cached_property
    def _inline_test(self) -> str | None:
        """A SQL predicate that checks whether ``word`` is in the list, or None if the list is too long to inline.

        One SQL string is much faster to send to Spark than one literal per word, and hex encoding avoids escaping.
        """
        rows = collect_if_small(self._words, self._inline_limit)
        if rows is None:
            return None
        literals = ", ".join(
            f"CAST(X'{word.encode().hex()}' AS string)" for (word,) in rows
        )
        return f"word IN ({literals})" if rows else "false"

    @cached_property
    def _marks(self) -> WordMap:
        return WordMap(
            self._words.withColumn("is_listed", F.lit(True)), "word", "is_listed"
        )

    def rewrite(
        self, df: DataFrame, column: str, rule: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Replace each word in the array ``column`` with ``rule(word, is_listed)``."""
        if self._inline_test:
            flagged_df = df.withColumn(
                "_marks", F.expr(f"transform(`{column}`, word -> {self._inline_test})")
            )
        else:
            flagged_df = self._marks.translate(df, column, "_marks")
        rewritten_words = F.zip_with(
            column, "_marks", lambda word, flag: rule(word, flag.eqNullSafe(True))
        )
        return flagged_df.withColumn(column, rewritten_words).drop("_marks")

    def blank(self, df: DataFrame, column: str) -> DataFrame:
        """Replace listed words in the array ``column`` with nulls, preserving element positions."""
        return self.rewrite(
            df, column, lambda word, is_listed: F.when(~is_listed, word)
        )

    def remove(self, df: DataFrame, column: str) -> DataFrame:
        """Remove listed words from the array ``column``."""
        if self._inline_test:
            return df.withColumn(
                column, F.expr(f"filter(`{column}`, word -> NOT {self._inline_test})")
            )
        return self.blank(df, column).withColumn(column, F.array_compact(column))

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Keep only listed words in the array ``column``, preserving their order."""
        masked_df = self.rewrite(
            df, column, lambda word, is_listed: F.when(is_listed, word)
        )
        return masked_df.withColumn(column, F.array_compact(column))
