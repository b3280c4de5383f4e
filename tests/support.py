"""Shared test helpers for data directories, DuckDB queries and table comparison."""

import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastetape.sources.tables import SCHEMAS


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_distinct_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows, deduplicated by the ID in the first column."""
    return list(
        {
            next(iter(row.values())): row
            for row in read_table_rows(data_dir, table_name)
        }.values()
    )


def write_table(path: Path | str, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the tables to ``data_dir`` as Parquet and return its path. Columns omitted from a row are null."""
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def split_words(text: str | None) -> list[str]:
    """Split text into lowercase words, mirroring the library's tokenization in pure Python."""
    return [word.lower() for word in re.findall(r"\w+", text or "")]


def make_word_splitter(data_dir: str):
    """Return a function that applies ``split_words`` and removes the stopwords in the ``data_dir`` lexicon."""
    stopwords = {
        row["word"] for row in read_table_rows(data_dir, "lexicon") if row["is_stop"]
    }
    return lambda text: [word for word in split_words(text) if word not in stopwords]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _values_match(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: dict) -> str:
    def is_exact_type(value) -> bool:
        return not isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    return repr([value for value in row.values() if is_exact_type(value)])


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Column names and order must match; floats are compared with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def read_output_rows(path: Path | str) -> list[dict]:
    """Read the rows of a job's Parquet output."""
    return pq.read_table(path).to_pylist()


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    """Group rows by the value of a single key, or by a tuple of values for multiple keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return dict(groups)


def entropy(counts: Iterable[float]) -> float:
    counts = [count for count in counts if count]
    return -sum(
        count / sum(counts) * math.log2(count / sum(counts)) for count in counts
    )


def information_gain(subset_counts: Counter, total_counts: Counter) -> float:
    splits = subset_counts, total_counts - subset_counts
    return (
        entropy(total_counts.values())
        - sum(split.total() * entropy(split.values()) for split in splits)
        / total_counts.total()
    )


def compute_accuracy(
    rows: list[dict], label_col: str = "label", prediction_col: str = "prediction"
) -> float:
    return sum(row[label_col] == row[prediction_col] for row in rows) / len(rows)


def compute_majority_baseline(rows: list[dict], label_col: str = "label") -> float:
    return max(Counter(row[label_col] for row in rows).values()) / len(rows)


def mean_cosine_similarities(vectors: np.ndarray, groups: list) -> tuple[float, float]:
    """Return the mean pairwise cosine similarity within groups (excluding self-pairs) and between groups."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    grouped_vectors = [unit_vectors[np.array(groups) == group] for group in set(groups)]
    within_sum = sum((members.sum(axis=0) ** 2).sum() for members in grouped_vectors)
    num_within_pairs = sum(len(members) ** 2 for members in grouped_vectors)
    within_mean = (within_sum - len(unit_vectors)) / (
        num_within_pairs - len(unit_vectors)
    )
    return within_mean, ((unit_vectors.sum(axis=0) ** 2).sum() - within_sum) / (
        len(unit_vectors) ** 2 - num_within_pairs
    )
