"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles.

Documents with identical shingle sets form an equivalence class that enters the join once. ``pigeonhole`` generates
candidate pairs of classes and ``verification`` checks them, so there are no false negatives or false positives.

All functions lowercase A-Z and split words on ASCII whitespace. A text with fewer words than the shingle size yields
one shingle containing all its words. Null or blank text has no shingles and matches nothing, not even a duplicate of
its own row. Every input row is processed, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.llm.bloom import BloomFilter
from tastetape.llm.joins import skew_join_summary
from tastetape.llm.pigeonhole import (
    Threshold,
    allocate_probes,
    build_index,
    find_sets_with_candidates,
)
from tastetape.llm.rows import (
    pack_row,
    column,
    identity,
    ensure_min_partitions,
    read_documents,
    unpack_row,
)
from tastetape.llm.shingles import shingle_set
from tastetape.llm.survivors import keep_group_representatives
from tastetape.llm.verification import (
    TILE_TOKENS,
    assign_centre_labels,
    find_links_between_labels,
    assign_unique_labels,
)
from tastetape.operators.components import connected_components
from tastetape.plans.workspace import intermediates_released, materialize, release
from tastetape.registry import job

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda place: array_to_string(words[place:place + 2], ' ')
    )) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.size + y.size - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def _build_shingle_sets(
    docs: DataFrame, key: str, text: str, words: int, threshold: Threshold
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their shingle set ``digest``, and the distinct candidate sets, each with a ``node`` id."""
    if words < 1:
        raise ValueError("a shingle takes at least one word")
    docs = ensure_min_partitions(docs)
    candidate_digests = find_sets_with_candidates(
        docs.select(column(text)), words, threshold
    )
    rows = docs.select(
        pack_row(docs, text),
        identity(key, text),
        shingle_set(column(text), words).alias("set"),
    )
    rows = materialize(
        BloomFilter(candidate_digests)
        .mark(rows, F.col("set.digest.high"), "is_wanted")
        .select(
            "row",
            "identity",
            "set.digest",
            F.size("set.shingles").cast("bigint").alias("n_shingles"),
            F.when(F.col("is_wanted"), F.col("set.shingles")).alias("shingles"),
        )
    )
    sets = rows.filter(F.size("shingles") > 0).groupBy(
        "digest", F.col("n_shingles").alias("size")
    )
    sets = sets.agg(F.count("*").alias("copies"), F.first("shingles").alias("shingles"))
    sets = sets.join(
        candidate_digests, F.col("digest.high") == F.col("high"), "left_semi"
    )
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()))
    release(candidate_digests)
    return rows.drop("shingles"), sets


def _assign_components(
    docs: DataFrame,
    key: str,
    text: str,
    words: int,
    similarity: float,
    tile_tokens: int,
) -> DataFrame:
    """Return all rows with ``first``, the ``identity`` of their group's first row, or null for singletons."""
    threshold = Threshold.of(similarity)
    rows, sets = _build_shingle_sets(docs, key, text, words, threshold)
    with intermediates_released() as keep:
        index = build_index(sets, threshold)
        probes = allocate_probes(index)
        labels = assign_centre_labels(probes, sets, threshold)
        cross_label_links = find_links_between_labels(
            probes, index, labels, sets, threshold, False, tile_tokens
        )
        links = labels.select("node", F.col("label.node").alias("centre")).union(
            cross_label_links.select("a", "b")
        )
        components = connected_components(
            sets.select("digest", "copies", "node"), "node", links
        )
        components = keep(materialize(components.drop("node")))
    release(sets)

    # Digests are non-negative, so a component key cannot collide with the digest of an equivalence class.
    component_key = F.struct(
        F.lit(-1).cast("bigint").alias("high"), F.col("component").alias("low")
    )
    group_key = F.when(F.col("component").isNull(), F.col("digest")).otherwise(
        component_key
    )
    non_empty = skew_join_summary(
        rows.filter("n_shingles > 0"), components, "digest", "copies"
    ).withColumn("group", group_key)
    first_identity = F.min(F.struct(F.col("identity.id").isNull(), "identity"))[
        "identity"
    ].alias("first")
    representatives = (
        non_empty.groupBy("group")
        .agg(first_identity, F.count("*").alias("members"))
        .filter("members > 1")
    )
    non_empty = skew_join_summary(
        non_empty, materialize(representatives), "group", "members"
    )
    return non_empty.unionByName(
        rows.filter("n_shingles = 0"), allowMissingColumns=True
    )


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Drop the text and add ``n_shingles`` and ``component_id``, the smallest id in each row's connected component.

    Two documents are linked if the Jaccard similarity of their ``words``-word shingles is at least ``similarity``.
    Output columns overwrite input columns of the same name. ``tile_tokens`` limits the work per task and does not
    affect the result.
    """
    rows = _assign_components(docs, key, text, words, similarity, tile_tokens)
    with_component_ids = rows.withColumn(
        "component_id", F.coalesce("first", "identity")["id"]
    )
    return unpack_row(with_component_ids, "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, with all columns unchanged."""
    rows = _assign_components(
        docs.select(column(key), column(text)),
        key,
        text,
        words,
        similarity,
        TILE_TOKENS,
    )
    members = rows.filter(F.col("first").isNotNull()).withColumn(
        "kept", F.col("first") == F.col("identity")
    )
    return keep_group_representatives(docs, key, text, members)


def find_similar_pairs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and the class assignment of every row.

    A class is identified by its smallest id. Pairs have ``left_id``, ``right_id`` and ``similarity`` columns; rows are
    returned with ``class_id`` and without their text. The number of pairs is quadratic in the size of a near-duplicate
    group, so use ``group_near_duplicates`` if only the groups are needed.
    """
    threshold = Threshold.of(similarity)
    rows, sets = _build_shingle_sets(docs, key, text, words, threshold)
    index = build_index(sets, threshold)
    probes = allocate_probes(index)
    links = find_links_between_labels(
        probes, index, assign_unique_labels(probes, sets), sets, threshold, True
    )
    release(index, probes)
    links = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"
    ).distinct()

    class_id = F.min(F.when(F.col("n_shingles") > 0, F.col("identity.id"))).alias(
        "class_id"
    )
    classes = materialize(
        rows.groupBy("digest").agg(class_id, F.count("*").alias("copies"))
    )
    node_classes = materialize(sets.join(classes, "digest").select("node", "class_id"))
    class_pairs = links.join(node_classes.toDF("a", "one"), "a").join(
        node_classes.toDF("b", "other"), "b"
    )
    id_columns = F.least("one", "other").alias("left_id"), F.greatest(
        "one", "other"
    ).alias("right_id")
    members = skew_join_summary(rows, classes, "digest", "copies")
    members = members.withColumn("class_id", F.coalesce("class_id", "identity.id"))
    return class_pairs.select(*id_columns, "similarity"), unpack_row(
        members, "class_id"
    )


@job
def near_duplicate_groups(
    spark: SparkSession, data_dir: str, words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents into connected components, each identified by its smallest id."""
    return group_near_duplicates(
        read_documents(spark, data_dir), words=words, similarity=similarity
    )
