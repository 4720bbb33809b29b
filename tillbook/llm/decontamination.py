"""Finding benchmark text in a corpus by spaced-seed hashing, also where some words were replaced.

A mask such as `##.#.###` hashes the words under its `#` and ignores the others, so a substitution under a dot does not
spoil the hash. Documents and benchmark items are joined on these hashes, and the words around each hit are then
compared one by one. The masks are lossless (Kucherov, Noé and Roytberg, "Multiseed lossless filtration", 2005):
wherever the substitutions fall in a window, some mask misses them all. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    md5,
    min_by,
    pmod,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.frames import (
    broadcast_if_small,
    index_range,
    text_or_empty,
    split_non_empty,
)
from tillbook.operators.joins import fits_broadcast, join_dimension
from tillbook.storage.scratch import stage

# The Bloom filter's rows of 64 bits. So many fit a broadcast, and tell ten million seeds from 99% of all others.
FILTER_ROWS = 2**21

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` consecutive words that agree in all but at most `substitutions` places.

    An item shorter than the window must occur whole and unchanged. One shorter than `min_item_words` proves nothing
    and is ignored. Masks that could miss an overlap are refused.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#####.#", "#.##...###")
    min_item_words: int = 8

    def __post_init__(self) -> None:
        placements = [
            {shift + place for place in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {changed}"
                )
        if self.shortest_mask > self.min_item_words:
            raise ValueError(f"no mask fits an item of {self.min_item_words} words")

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))


def _hashed_positions(mask: str) -> list[int]:
    return [place for place, sign in enumerate(mask) if sign == "#"]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document id and `benchmark` item (`item_id`, `text`) that overlap.

    Words are runs of letters and digits, compared in lower case. `first_word` and `end_word` enclose the overlaps in
    the document, counted from 0 with the end left out, and `substitutions` is the fewest in any one window.

    Whole texts are searched, and null or empty ones overlap nothing. Rows that share an id, null included, count as
    one document or item. Other columns are ignored.

    The corpus is scanned once, through a Bloom filter of the benchmark's seeds. If the benchmark measures small enough
    to broadcast, only overlaps leave the scanning task. Otherwise the seeds that pass the filter are shuffled, and
    those that many documents share are salted.
    """
    items = _words(benchmark, "item_id", "text").filter(
        size("words") >= seeds.min_item_words
    )
    item_seeds = _with_context(_explode_seeds(items, seeds), seeds).select(
        "seed", "id", "context", "at"
    )
    index = stage(item_seeds.toDF("seed", "item_id", "item", "item_at").distinct())

    suspects = _with_context(
        _apply_bloom_filter(
            _explode_seeds(_words(docs, id_col, text_col), seeds), index
        ),
        seeds,
    )
    if fits_broadcast(index):
        hits = suspects.join(broadcast(index), "seed")
    else:
        hits = join_dimension(stage(suspects.distinct()), index, ["seed"]).filter(
            col("item").isNotNull()
        )
    hits = hits.withColumns({side: split(side, " ") for side in ("context", "item")})

    windows = hits.select("id", "item_id", inline(_verified_windows(seeds)))
    overlaps = windows.groupBy("id", "item_id").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("substitutions").alias("substitutions"),
    )
    return overlaps.withColumnRenamed("id", id_col)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every row its id, `contaminated`, `n_items` that it overlaps, and the widest of its `find_overlaps`.

    Of equally wide overlaps, that with the smallest item id is shown. Its columns are null for a clean document.
    """
    overlaps = find_overlaps(docs, benchmark, seeds, id_col, text_col)
    evidence = struct("item_id", "first_word", "end_word", "substitutions")
    widest = min_by(evidence, struct(col("first_word") - col("end_word"), "item_id"))
    found = overlaps.groupBy(id_col).agg(
        count("*").alias("n_items"), widest.alias("widest")
    )
    flat = stage(found.select(id_col, "n_items", "widest.*"))
    return join_dimension(docs.select(id_col), flat, [id_col], match_nulls=True).select(
        id_col,
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        *found.schema["widest"].dataType.names,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    text_col: str = "text",
) -> DataFrame:
    """The rows whose text overlaps no item, with all their columns. Each row is judged by its own text, not its id."""
    digest = unhex(md5(docs[text_col].cast("string")))
    texts = docs.select(digest.alias("digest"), col(text_col).alias("text"))
    leaked = broadcast_if_small(
        stage(
            find_overlaps(texts, benchmark, seeds, "digest").select("digest").distinct()
        )
    )
    return docs.join(leaked, digest == leaked["digest"], "left_anti")


def _words(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return rows.select(
        col(id_col).alias("id"),
        split_non_empty(lower(text_or_empty(text_col)), _NON_WORD_PATTERN).alias(
            "words"
        ),
    )


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """One row per position and mask that fits there."""
    position = col("position")

    def seed(mask: str) -> Column:
        hashed = [get("words", position + place) for place in _hashed_positions(mask)]
        return when(
            position + len(mask) <= size("words"),
            xxhash64(lit(seeds.masks.index(mask)), *hashed),
        )

    positions = texts.withColumn(
        "position", explode(index_range(size("words") - seeds.shortest_mask + 1))
    )
    return positions.withColumn("seed", explode(array(*map(seed, seeds.masks)))).filter(
        col("seed").isNotNull()
    )


def _apply_bloom_filter(seeded: DataFrame, index: DataFrame) -> DataFrame:
    """All rows whose seed is in the index, and few others. Each seed sets four bits in one row of the filter."""
    row = pmod("seed", lit(FILTER_ROWS))
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom = index.groupBy(row.alias("filter_row")).agg(
        bit_or(bits).alias("filter_bits")
    )
    all_set = (row == col("filter_row")) & (col("filter_bits").bitwiseAND(bits) == bits)
    return seeded.join(broadcast(bloom), all_set, "left_semi")


def _with_context(seeded: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep of a text only the `context` that windows around the seed can reach. The seed is `at` this place in it."""
    at = least("position", lit(seeds.window - seeds.shortest_mask))
    context = concat_ws(
        " ", F.slice("words", col("position") - at + 1, at + seeds.window)
    )
    return seeded.select(
        "id", "position", "seed", context.alias("context"), at.alias("at")
    )


def _verified_windows(seeds: SpacedSeeds) -> Column:
    """The windows around a hit that lie inside both texts and have few enough substitutions."""
    # An item's context is shorter than a window only if it is the whole of a short item.
    width = least(size("item"), lit(seeds.window))
    allowed = when(width == seeds.window, seeds.substitutions).otherwise(0)

    def fits(back: Column) -> Column:
        return (col("at") - back + width <= size("context")) & (
            col("item_at") - back + width <= size("item")
        )

    def compare(back: Column) -> Column:
        ours = F.slice("context", col("at") - back + 1, width)
        theirs = F.slice("item", col("item_at") - back + 1, width)
        first = (col("position") - back).cast("long")
        differing = array_remove(
            zip_with(ours, theirs, lambda one, other: one == other), True
        )
        return struct(
            first.alias("first_word"),
            (first + width).alias("end_word"),
            size(differing).alias("substitutions"),
        )

    windows = transform(
        F.filter(index_range(least("at", "item_at") + 1), fits), compare
    )
    return F.filter(windows, lambda window: window["substitutions"] <= allowed)
