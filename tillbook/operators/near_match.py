"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    inline_outer,
    length,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return edges (`left`, `right`) between the `node`s of distinct, non-empty `text` values at edit distance 1.

    Each text is expanded into patterns with one wildcard, which either replaces a character or is inserted beside it.
    Two texts share a pattern exactly when they differ by one substitution, insertion or deletion. Linking each text to
    the pattern's minimum node gives the same connected components as linking all pairs. A pattern matches at most one
    text per character of the alphabet, plus one, so there are no hot keys.
    """
    with_length = texts.repartition("node").withColumn("length", length("text"))
    characters = with_length.select(
        "node", "length", posexplode(split("text", "")).alias("index", "character")
    )
    hashes = zip(_pattern_hashes(seed=1), _pattern_hashes(seed=2))
    insert_before, substitute, insert_after = (
        struct(high.alias("high"), low.alias("low")) for high, low in hashes
    )
    # Inserting before a character equals inserting after the previous one, so only the first character needs both.
    char_patterns = when(
        col("index") == 0, array(insert_before, substitute, insert_after)
    ).otherwise(array(substitute, insert_after))
    patterns = characters.select("node", char_patterns.alias("patterns")).select(
        "node", inline_outer("patterns")
    )
    min_node = F.min("node").over(Window.partitionBy("high", "low"))
    edges = patterns.select(min_node.alias("left"), col("node").alias("right"))
    return edges.filter(col("left") != col("right")).distinct()


def _pattern_hashes(seed: int) -> tuple[Column, Column, Column]:
    """Return 64-bit hashes of the patterns with a wildcard before, in place of and after each character.

    A pattern's hash is the XOR of its (position, character) hashes. Prefix positions count from the start of the text
    and suffix positions from the end. Moving the wildcard changes one term, so hashing is linear in the text length.
    """
    prefix_term = xxhash64(lit(seed), "index", "character")
    suffix_term = xxhash64(lit(seed), col("index") - col("length"), "character")
    window = Window.partitionBy("node").orderBy("index")
    full_suffix_hash = bit_xor(suffix_term).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prefix_delta = bit_xor(suffix_term.bitwiseXOR(prefix_term)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    insert_after = full_suffix_hash.bitwiseXOR(prefix_delta)
    substitute = insert_after.bitwiseXOR(prefix_term)
    return substitute.bitwiseXOR(suffix_term), substitute, insert_after
