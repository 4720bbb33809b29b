"""Exact document similarity self-join using the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are deduplicated into one equivalence class with a single representative.
2. `shingle_index` finds the posting lists that each representative shares with other documents.
3. Prefix filtering generates candidate groups. With posting lists ordered from rare to common, the first list shared by
   two similar documents leaves both enough weight to reach the required overlap. Each document is assigned to the group
   of every anchor in its prefix, so any similar pair shares a group. A document with mostly unique text is assigned to
   no group, regardless of its boilerplate.
4. Each group is searched with `divide_skip`. A group too large for one task is split into blocks. Each block is
   searched together with the group's most typical member, the pivot. Members connected to the pivot need no further
   comparison with each other, so a large group of near-duplicates takes linear time.
5. The remaining members probe every block, but only if the group has a candidate within the size bound implied by their
   shared weight. A large group of different texts that share a template therefore also takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.divide_skip import BlockJoin, Member
from tillbook.llm.frames import deduplicate_by_id, text_or_empty, exclude_ids
from tillbook.llm.shingle_index import fingerprint_shingle_sets, build_shared_postings
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_dimension
from tillbook.storage.scratch import Stage, stage, temporary_stages

BLOCK_MEMBERS = 2_000
BLOCK_ENTRIES = 200_000

_CELL_KEYS = ("anchor", "block", "visitors", "pivot")
_LABELS_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "doc": pa.int64(), "label": pa.int64()}
)
_PAIRS_SCHEMA = pa.schema(
    {"left": pa.int64(), "right": pa.int64(), "similarity": pa.float64()}
)
_BATCH_ROWS = 500


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the Jaccard similarity of two documents' `width`-word shingles must be at least `percent`.

    Words are split on ASCII whitespace, and ASCII case is ignored. A text shorter than `width` words is one shingle.
    A null or blank text has no shingles and never matches.
    """

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `n_shingles`, `class_id` and `component_id` for each integer document id.

    `class_id` is the smallest id with the same shingle set, and `component_id` is the smallest id in the connected
    component of matches. Full texts are compared. Rows are deduplicated by id, keeping the text that sorts first. Each
    row with a null id produces a row whose ids are null. Other columns are ignored.
    """
    texts = _prepare_texts(docs, id_col, text_col)
    with temporary_stages(docs.sparkSession) as temp_stage:
        classes = stage(_assign_classes(texts, similarity, temp_stage))
        members = _group_members(texts, classes, similarity, temp_stage)
        components = connected_components(
            _spanning_links(members, similarity, temp_stage)
        )
        min_ids = temp_stage(
            components.groupBy("component").agg(F.min("node").alias("component_id"))
        )
        labelled = stage(
            join_dimension(components, min_ids, ["component"]).selectExpr(
                "node AS class_id", "component_id"
            )
        )
    return join_dimension(classes, labelled, ["class_id"]).select(
        col("doc").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("component_id", "class_id").alias("component_id"),
        "class_id",
    )


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching class pairs (`left`, `right`, `similarity`) and a mapping from document id to `class_id`.

    Duplicate and null ids are handled as in `near_duplicate_groups`. Prefer that function when groups are sufficient,
    because the number of pairs grows quadratically with the number of near-duplicates.
    """
    texts = _prepare_texts(docs, id_col, text_col)
    classes = stage(_assign_classes(texts, similarity, stage))
    members = _group_members(texts, classes, similarity, stage)
    pairs = _search_cells(
        _visits(members, members),
        lambda _, rows: BlockJoin(rows, similarity.percent).pairs(),
        _PAIRS_SCHEMA,
    )
    return pairs.distinct(), classes.select(col("doc").alias(id_col), "class_id")


def count_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `class_id` and `n_links`, the number of other documents it matches.

    Exact duplicates are included, and are counted per class without generating pairs. Duplicate and null ids are
    handled as in `near_duplicate_groups`. A row with a null id or no words has no matches.
    """
    pairs, classes = similar_pairs(docs, similarity, id_col, text_col)
    class_sizes = stage(classes.groupBy("class_id").agg(count("*").alias("docs")))
    edges = pairs.selectExpr("stack(2, left, right, right, left) AS (own, class_id)")
    neighbor_sizes = join_dimension(stage(edges), class_sizes, ["class_id"]).selectExpr(
        "own AS class_id", "docs"
    )
    links_by_class = neighbor_sizes.union(
        class_sizes.selectExpr("class_id", "docs - 1")
    ).groupBy("class_id")
    link_counts = join_dimension(
        classes, stage(links_by_class.agg(F.sum("docs").alias("n_links"))), ["class_id"]
    )
    return link_counts.select(
        id_col, "class_id", coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each near-duplicate group, plus all rows with a null id."""
    deduped = deduplicate_by_id(docs, id_col, text_col)
    groups = near_duplicate_groups(deduped, similarity, id_col, text_col)
    return exclude_ids(
        deduped,
        stage(groups.where(col(id_col) != col("component_id")).select(id_col)),
        id_col,
    )


def _prepare_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    deduped = deduplicate_by_id(docs.select(id_col, text_col), id_col, text_col)
    return deduped.select(
        col(id_col).cast("long").alias("doc"), text_or_empty(text_col).alias("text")
    )


def _assign_classes(
    texts: DataFrame, similarity: Similarity, stage_fn: Stage
) -> DataFrame:
    fingerprints = stage_fn(fingerprint_shingle_sets(texts, similarity.width))
    by_fingerprint = fingerprints.where("size > 0").groupBy("fingerprint")
    class_stats = by_fingerprint.agg(
        F.min("doc").alias("first"), count("doc").alias("docs")
    )
    joined = join_dimension(
        fingerprints,
        stage_fn(class_stats.where("docs > 1").drop("docs")),
        ["fingerprint"],
    )
    return joined.selectExpr(
        "doc", "size", "nvl2(doc, least(first, doc), NULL) AS class_id"
    )


def _group_members(
    texts: DataFrame, classes: DataFrame, similarity: Similarity, stage_fn: Stage
) -> DataFrame:
    """Build candidate groups: one row per `anchor` and `Member`, with the group's number of `blocks` and its `pivot`.

    A member's `reach` is the maximum size of a matching document, assuming their rarest shared posting list belongs to
    this anchor.
    """
    sizes = classes.where("doc = class_id").select("doc", "size")
    representatives = exclude_ids(
        texts.where("doc IS NOT NULL"),
        classes.where("doc != class_id").select("doc"),
        "doc",
    )
    postings = build_shared_postings(
        representatives, similarity.width, sizes.agg(F.sum("size")).first()[0] or 0
    )
    list_weights = (
        postings.repartition("doc")
        .groupBy("doc", "key", "length", "anchor")
        .agg(F.sum("weight").alias("weight"))
    )

    suffix_window = (
        Window.partitionBy("doc")
        .orderBy(desc("length"), "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weighted = list_weights.join(sizes, "doc").withColumn(
        "remaining", F.sum("weight").over(suffix_window)
    )
    weighted = weighted.withColumn(
        "remaining", F.max("remaining").over(Window.partitionBy("doc", "anchor"))
    )
    in_prefix = 100 * col("remaining") >= similarity.percent * col("size")
    max_match_size = expr(
        f"remaining * {100 + similarity.percent} div {similarity.percent} - size"
    )
    doc_postings = weighted.groupBy("doc", "size").agg(
        collect_list(struct("key", "weight")).alias("lists"),
        collect_set(
            when(in_prefix, struct("anchor", max_match_size.alias("reach")))
        ).alias("anchors"),
        (F.sum(col("weight") * col("length")) / col("size")).alias("typical"),
    )
    members = stage_fn(doc_postings.where(size("anchors") > 0)).selectExpr(
        "inline(anchors)",
        *[
            "doc",
            "doc AS label",
            "size",
            "typical",
            "lists.key AS keys",
            "lists.weight AS weights",
        ],
    )

    pivot = max_by("doc", struct("typical", "doc")).alias("pivot")
    groups = members.groupBy("anchor").agg(
        _required_block_count().alias("blocks"), pivot, count("*").alias("docs")
    )
    return join_dimension(
        members, stage_fn(groups.where("docs > 1").drop("docs")), ["anchor"]
    ).where("blocks IS NOT NULL")


def _required_block_count() -> Column:
    return ceil(
        greatest(count("*") / BLOCK_MEMBERS, F.sum(size("keys")) / BLOCK_ENTRIES)
    )


def _assign_block(block_count_col: str = "blocks") -> Column:
    return pmod(xxhash64("doc"), col(block_count_col))


def _all_blocks(block_count_col: str = "blocks") -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _spanning_links(
    members: DataFrame, similarity: Similarity, stage_fn: Stage
) -> DataFrame:
    """Return about one edge (`left`, `right`) per member, preserving the match graph's connected components."""

    def find_label_updates(cell_key: dict, rows: list[Member]) -> set[tuple]:
        labels = BlockJoin(rows, similarity.percent).connected_labels()
        pivot_labels = {
            label for row, label in zip(rows, labels) if row.label == cell_key["pivot"]
        }
        new_labels = [
            cell_key["pivot"] if label in pivot_labels else label for label in labels
        ]
        return {
            (cell_key["anchor"], row.label, label)
            for row, label in zip(rows, new_labels)
            if row.label != label
        }

    blocks = when(col("doc") == col("pivot"), _all_blocks()).otherwise(
        array(_assign_block())
    )
    roles = {"visitors": lit(0), "searches": lit(True), "indexed": lit(True)}
    intra_block = stage_fn(
        _search_cells(
            members.withColumn("block", explode(blocks)).withColumns(roles),
            find_label_updates,
            _LABELS_SCHEMA,
        )
    )

    multi_block_members = join_dimension(
        members.where("blocks > 1").drop("label"), intra_block, ["anchor", "doc"]
    )
    labelled = stage_fn(
        multi_block_members.withColumn("label", coalesce("label", "doc"))
    )
    cross_block = _search_cells(
        _visits(labelled.where("label != pivot"), labelled),
        find_label_updates,
        _LABELS_SCHEMA,
    )
    return intra_block.union(cross_block).selectExpr("doc AS left", "label AS right")


def _visits(searchers: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate rows to pair each probe block of `searchers` with each index block of `members` in the same group."""
    searchers = _filter_by_size_bounds(searchers, members)
    block_counts = stage(
        searchers.groupBy("anchor").agg(_required_block_count().alias("parties"))
    )
    index_rows, probe_rows = (
        join_dimension(df, block_counts, ["anchor"]).where("parties IS NOT NULL")
        for df in (members, searchers)
    )
    index_rows = index_rows.withColumns(
        {"block": _assign_block(), "visitors": explode(_all_blocks("parties"))}
    )
    probe_rows = probe_rows.withColumns(
        {"block": explode(_all_blocks()), "visitors": _assign_block("parties")}
    )
    combined = index_rows.withColumn("indexed", lit(True)).unionByName(
        probe_rows.withColumn("indexed", lit(False))
    )
    return combined.withColumn("searches", ~col("indexed"))


def _filter_by_size_bounds(searchers: DataFrame, members: DataFrame) -> DataFrame:
    """Keep searchers whose group has a size-compatible member, meaning each one's size is within the other's `reach`.

    The window has one row per distinct size, so it is bounded by the longest text rather than by the group size.
    """
    member_bounds = members.selectExpr("anchor", "size AS reach", "reach AS reached")
    probe_bounds = searchers.selectExpr("anchor", "reach", "bigint(NULL) AS reached")
    bounds = (
        member_bounds.union(probe_bounds)
        .groupBy("anchor", "reach")
        .agg(F.max("reached").alias("reached"))
    )
    running_max = bounds.withColumn(
        "reached", F.max("reached").over(Window.partitionBy("anchor").orderBy("reach"))
    )
    return (
        join_dimension(searchers, stage(running_max), ["anchor", "reach"])
        .where("size <= reached")
        .drop("reached")
    )


def _search_cells(
    cells: DataFrame,
    search_fn: Callable[[dict, list[Member]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `search_fn` to the members of each cell. Most cells are small, so each task streams through many of them."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _BATCH_ROWS).columns
                    )
                )

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for cell_key, members in groupby(
            iter_rows(batches), lambda row: row[: len(_CELL_KEYS)]
        ):
            yield from search_fn(
                dict(zip(_CELL_KEYS, cell_key)),
                [Member(*row[len(_CELL_KEYS) :]) for row in members],
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(iter_results(batches), _BATCH_ROWS):
            yield pa.record_batch(list(zip(*results)), schema=schema)

    sorted_cells = cells.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, desc("indexed"), desc("typical"), "doc"
    )
    return sorted_cells.select(*_CELL_KEYS, *Member._fields).mapInArrow(
        search_partition, from_arrow_schema(schema)
    )
