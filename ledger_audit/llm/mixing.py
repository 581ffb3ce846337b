"""Mixing sources to target weights by Sainte-Laguë apportionment.

Words are handed out in equal blocks. Each block goes to the source with the
highest quotient ``target / (2 * blocks so far + 1)``; a source's quota is then
dealt to its shards by the same rule, and every shard picks its blocks along a
seeded order of its documents. Quotas are whole numbers, so totals are exact to
a block, and the same table and seed always give the same mix.

Edge cases: a null text has no words; documents without a source form one source
of their own, ranked last; sources without words get nothing; an empty table
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.llm.staging import own_columns, staged

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
SEED = 17


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words wanted from each source: ``source``, ``source_size``, ``target``.

    Sources in code-point order take the repeating ``weights`` and share the
    corpus total by them. No target passes ``most_repeats`` times its source's
    size; the excess goes to the others by weight. With sources sorted by the
    level at which each would reach its limit, the common level that spends the
    whole total is the largest of the running levels.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(listed) - 1, F.lit(len(weights)))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most_repeats))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(every))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def apportion(parties: DataFrame, group: list[str], order: list[str], claim: str, seats: str) -> DataFrame:
    """Adds ``quota``: each group's ``seats`` dealt to its rows by highest quotients.

    A row's share of the seats, scaled down and up by half a seat per row of the
    group, brackets its quota; only quotients inside the bracket are ranked,
    about two per row however many seats there are.
    """
    whole = Window.partitionBy(*group)
    ranked = whole.orderBy(F.desc("quotient"), *order, "k")
    slack = F.col("n") / (2.0 * F.greatest(F.col(seats), F.lit(1)))
    bracketed = (
        parties.withColumn("n", F.count("*").over(whole))
        .withColumn("share", F.coalesce(F.try_divide(F.col(claim) * F.col(seats), F.sum(claim).over(whole)), F.lit(0.0)))
        .withColumn("sure", F.floor(F.greatest(F.col("share") * (1 - slack), F.lit(0.0)) + 0.5))
        .withColumn("most", F.floor(F.col("share") * (1 + slack) + 0.5))
        .withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    )
    won = (
        bracketed.where("most > sure")
        .withColumn("k", F.explode(F.expr("sequence(sure, most - 1)")))
        .withColumn("quotient", F.col(claim) / (2 * F.col("k") + 1))
        .withColumn("place", F.row_number().over(ranked))
        .where("place <= open")
        .groupBy(*[F.col(c).alias(f"won_{c}") for c in order])
        .agg(F.count("*").alias("extra"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"won_{c}")) for c in order]
    return bracketed.join(won, same, "left").select(
        *parties.columns, (F.col("sure") + F.coalesce("extra", F.lit(0))).cast("long").alias("quota")
    )


def mix_sources(
    docs: DataFrame,
    weights=SOURCE_WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Words the mix takes from each document, repeats counted.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of the source) and ``taken``, at most ``most_repeats * size``.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = staged(docs.select("doc_id", "source", words.alias("size")), "document-sizes")
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = source_targets(sizes, weights, most_repeats).withColumn("blocks", blocks)
    sources = staged(
        apportion(sources, [], ["source"], "target", "blocks").withColumnRenamed("source", "of_source"), "source-quotas"
    )

    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("place", place)
        .withColumn("shard", F.pmod("place", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)))
    )
    totals = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("quota").alias("source_quota")
    )
    quotas = apportion(totals, ["source"], ["source", "shard"], "shard_size", "source_quota").select(
        F.col("source").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size", F.col("quota").alias("won")
    )

    stream = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    wanted = F.col("won") * block_words
    full = F.least(F.floor(wanted / F.greatest("shard_size", F.lit(1))), F.lit(most_repeats))
    picks = F.when(F.col("passes") < most_repeats, F.round((wanted - F.col("passes") * F.col("shard_size")) / block_words))
    laid = (
        dealt.drop("quota")
        .join(quotas, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard")))
        .withColumn("end", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("passes", full)
        .withColumn("in_blocks", F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1)))
        .withColumn("picks", F.least(F.coalesce(picks, F.lit(0)).cast("long"), F.col("in_blocks")))
        .withColumn("phase", F.pmod(F.xxhash64(F.lit(seed), F.col("source"), F.col("shard")), F.col("in_blocks")))
    )
    taken = F.col("passes") * F.col("size") + _picked(F.col("end"), block_words) - _picked(F.col("end") - F.col("size"), block_words)
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _picked(position: F.Column, block_words: int) -> F.Column:
    """Words in picked blocks before ``position``: picks lie evenly from a seeded phase."""
    block = F.floor(position / block_words)

    def before(b: F.Column) -> F.Column:
        return F.floor((b * F.col("picks") + F.col("phase")) / F.col("in_blocks"))

    return before(block) * block_words + (before(block + 1) - before(block)) * (position - block * block_words)


def draw_documents(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """``docs`` repeated as the mix asks, columns unchanged.

    A document enters once for each whole time its words are taken; a part left
    over lets it in once more with that part's probability, drawn from a seeded
    hash. Documents without words have nothing to mix and are left out.
    """
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.lit(1_000_003)) / 1_000_003
    share = F.col("taken") / F.col("size")
    plan = mix_sources(docs, seed=seed, **options).where("taken > 0").select(
        "doc_id", F.floor(share + chance).cast("int").alias("times")
    )
    copies = plan.where("times > 0").dropDuplicates(["doc_id"])
    draws = staged(copies.select("doc_id", F.explode(F.expr("sequence(1, times)"))).select("doc_id"), "mix-draws")
    return docs.join(draws, docs["doc_id"] == draws["doc_id"]).select(own_columns(docs))
