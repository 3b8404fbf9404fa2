"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words. The sources get blocks by highest
quotients: a source with target t competes with t, t/3, t/5, ... for the next one. Each source's
blocks are dealt to its shards the same way. A shard lays its documents end to end in an order
drawn from a seed and takes its quota of blocks, evenly spread from a drawn start. A quota
above the shard's own number of blocks takes the whole shard again.

Documents with a null source form a source of their own. Null and empty texts have no words and
are never taken. Repeated rows count as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
TOTAL_SHARE = 1.5  # size of the mix, as a share of all words
MOST_REPEATS = 2  # times a source, and so a document, may be used
BLOCK_WORDS = 64
SHARD_DOCUMENTS = 1000  # about so many in a shard
SEED = 17


def word_count(text: str = "text") -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's target to a table with one row for each source and its source_size.

    The total is shared by weight; what exceeds a source's most is shared again among the rest.
    That makes the target the smaller of the most and a common level times the weight. A level
    is high enough if it is so whichever sources, by size per weight, are at their most.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    most = MOST_REPEATS * F.col("source_size")
    weighed = (
        sizes.withColumn("place", F.row_number().over(in_order))
        .withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), (F.col("place") - 1) % len(WEIGHTS)).cast("double"))
        .withColumn("room", most / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(most).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = TOTAL_SHARE * F.sum("source_size").over(everything)
    return (
        weighed.withColumn("level", (total - before) / rest)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(most.cast("double"), F.col("level") * F.col("weight")))
        .select(*sizes.columns, "target")
    )


def apportion(parties: DataFrame, seats: Column, within: list[str]) -> DataFrame:
    """Add each party's seats by the highest quotients of its votes, in each group of `within`.

    A party surely gets the seats that it has at a divisor too large for all seats to be dealt.
    Only the quotients between that and a divisor too small are ranked: about two a party.
    """
    group, total = Window.partitionBy(*within), F.col("all_votes")
    at = lambda n: F.floor(F.when(total > 0, F.col("votes") * F.greatest(n, F.lit(0)) / total).otherwise(0) + 0.5).cast("long")
    counted = (
        parties.withColumn("seats", seats.cast("long"))
        .withColumn("all_votes", F.sum("votes").over(group))
        .withColumn("rivals", F.count(F.lit(1)).over(group))
        .withColumn("sure", at(F.col("seats") - F.col("rivals") / 2 - 1))
        .withColumn("most", at(F.col("seats") + F.col("rivals") / 2 + 1))
        .withColumn("open", F.col("seats") - F.sum("sure").over(group))
    )
    quotient = F.col("votes") / (2 * F.col("seat") - 1)
    ranked = Window.partitionBy(*within).orderBy(quotient.desc_nulls_last(), "party")
    open_seats = F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most")))
    return (
        counted.withColumn("seat", F.explode_outer(open_seats))
        .withColumn("won", (F.col("seat").isNotNull() & (F.row_number().over(ranked) <= F.col("open"))).cast("long"))
        .groupBy(*parties.columns, "sure")
        .agg(F.sum("won").alias("won"))
        .select(*parties.columns, (F.col("sure") + F.col("won")).alias("quota"))
    )


def mix(documents: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Add source_size, target (words wanted from the source) and taken (words of the document
    in the mix, repeats counted). Columns already so named are replaced.

    `documents` is read twice. `key` draws the order; equal keys are ordered by size.
    """
    kept = [name for name in documents.columns if name not in ("source_size", "target", "taken")]
    rows = documents.select(
        F.struct(*kept).alias("row"),  # apart, so that its names can't clash with those used here
        F.col(source).alias("source"),
        F.col(size).alias("size"),
        F.col(key).alias("key"),
        F.xxhash64(F.lit(SEED), F.col(key), F.col(size)).alias("drawn"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    parties = source_targets(sizes).withColumns({"party": F.col("source"), "votes": F.col("target")})
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    sources = apportion(parties, blocks, []).drop("party", "votes").withColumnsRenamed({"quota": "blocks", "source": "of"})
    sources = sources.withColumn("shards", F.ceil(F.col("n") / SHARD_DOCUMENTS))

    sharded = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.shiftrightunsigned("drawn", 20), F.col("shards"))
    )
    shards = sharded.groupBy("of", "shard", "blocks").agg(F.sum("size").alias("words"))
    shards = apportion(shards.withColumns({"party": F.col("shard"), "votes": F.col("words")}), F.col("blocks"), ["of"])
    shards = shards.select(F.col("of").alias("in_source"), F.col("shard").alias("in_shard"), "words", "quota")
    placed = sharded.join(shards, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")))

    laid = Window.partitionBy("of", "shard").orderBy("drawn", "key").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("size").over(laid))
    taken = _taken_before(F.col("end")) - _taken_before(F.col("end") - F.col("size"))
    added = ["source_size", "target", F.least(taken, MOST_REPEATS * F.col("size")).cast("long").alias("taken")]
    return placed.select(*(F.col("row")[name].alias(name) for name in kept), *added)


def _taken_before(place: Column) -> Column:
    """Words taken from the first `place` words of a shard, which holds `words` in all.

    Block b is taken quota // count times, and once more if the quota's remainder, spread evenly
    over the blocks from a drawn start, steps on at it.
    """
    words, quota = F.col("words"), F.col("quota")
    count = F.greatest(F.ceil(words / BLOCK_WORDS), F.lit(1))
    extra, start = quota % count, F.pmod(F.xxhash64(F.lit(SEED), "of", "shard"), count)
    block = F.floor(place / BLOCK_WORDS)
    steps = lambda b: F.floor((b * extra + start) / count)
    partly = (place - block * BLOCK_WORDS) * (steps(block + 1) - steps(block))
    return F.floor(quota / count) * place + steps(block) * BLOCK_WORDS + partly
