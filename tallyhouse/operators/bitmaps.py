"""Integer sets stored as bitmaps small enough to broadcast, so membership tests don't shuffle the probe side.

A bitmap has one row per non-empty ``block`` of 64 ``words``. Expressions are SQL strings, so views can use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

BLOCK_SCHEMA = "block long, words array<long>"
# Four keys per word and four bits per key give about 0.5% false positives. The Bloom filter is capped at 128 MiB.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 24


def words_to_blocks(word_masks: DataFrame, *group_cols: str) -> DataFrame:
    """Build one bitmap per ``group_cols`` group from rows with a ``word`` index and a ``bits`` mask."""
    indexed = word_masks.selectExpr(
        *group_cols, "shiftright(word, 6) AS block", "int(word & 63) AS word", "bits"
    )
    words = (
        indexed.repartition(*group_cols, "block")
        .groupBy(*group_cols, "block", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    sparse_blocks = words.groupBy(*group_cols, "block").agg(
        expr("map_from_entries(collect_list(struct(word, bits))) AS own")
    )
    return sparse_blocks.selectExpr(
        *group_cols,
        "block",
        "transform(sequence(0, 63), i -> nvl(try_element_at(own, i), 0L)) AS words",
    )


def blocks_to_words(bitmap: DataFrame, *group_cols: str) -> DataFrame:
    """Explode a bitmap into one row per non-zero word. Inverse of ``words_to_blocks``."""
    words = bitmap.selectExpr(
        *group_cols, "block", "posexplode(words) AS (word, bits)"
    ).filter("bits != 0")
    return words.selectExpr(*group_cols, "block * 64 + word AS word", "bits")


def bit_position_exprs(value_expr: str) -> list[str]:
    """Return SQL expressions for the ``word`` index and ``bits`` mask that encode an integer."""
    return [
        f"shiftright({value_expr}, 6) AS word",
        f"shiftleft(1L, int({value_expr} & 63)) AS bits",
    ]


def holds(bitmap_alias: str, value_expr: str) -> str:
    """Return a SQL predicate that tests whether a row of ``bitmap_alias`` has the bit for ``value_expr`` set."""
    word_expr = f"{bitmap_alias}.words[int(shiftright({value_expr}, 6) & 63)]"
    return f"{bitmap_alias}.block = shiftright({value_expr}, 12) AND getbit({word_expr}, int({value_expr} & 63)) = 1"


def sieve(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df``, without shuffling it, using a Bloom filter built from the single column of ``keys``.

    The result may include false positives, so use it as a prefilter for an exact join. The filter takes two bytes
    per key and reaches its size cap at about 60 million keys, beyond which the false positive rate rises.
    """
    return split_candidate_duplicates(df, keys)[0]


def split_candidate_duplicates(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible Bloom filter matches and definite non-matches (see ``sieve``). Null is a valid key."""
    [key_col] = keys.columns
    n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = f"shiftrightunsigned(_hash, {6 * _BITS_PER_KEY}) % {n_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    # Use explode to evaluate the hash once; with a plain projection, the join would recompute it for each bit.
    hash_expr = f"explode(array(xxhash64(CAST(`{key_col}` AS {df.schema[key_col].dataType.simpleString()})))) AS _hash"
    bitmap = words_to_blocks(
        keys.selectExpr(hash_expr).selectExpr(
            f"{word_index} AS word", f"{bit_mask} AS bits"
        )
    )
    join_condition = f"sieve.block = shiftright({word_index}, 6) AND (({bit_mask}) & ~sieve.words[int({word_index} & 63)]) = 0"
    probe_df = df.selectExpr("*", hash_expr)
    bloom_filter = broadcast(bitmap).alias("sieve")
    candidates, non_matches = (
        probe_df.join(bloom_filter, expr(join_condition), how).drop("_hash")
        for how in ("left_semi", "left_anti")
    )
    return candidates, non_matches
