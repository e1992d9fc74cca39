"""Mix sources to target weights, in shards that each hold every source.

A source's documents fall into blocks by a hash of their id. Whole blocks are
drawn until the source's target is met. A splitting tree then deals the drawn
blocks out to the output shards: at each node a multivariate hypergeometric
draw decides how many blocks of each source go left, so every shard is a fair
sample of the mix and the quotas add up exactly. Everything is a column
expression over tables of sources, blocks and shards; only the last join
touches documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillwise.config import materialize
from tillwise.llm.columns import let

WORD = r"[^\x20\x09-\x0D]+"


def _words(text_col: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """(source, source_size, target) for every source, nulls as one source.

    The sources, by code point and null last, take the weights in turn. They
    divide ``share`` of all words by weight. No target exceeds ``most_repeats``
    times its source; what is left over goes to the others by weight.
    """
    numbered = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                .selectExpr("*", "row_number() over (order by source asc nulls last) - 1 as place"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    capped = numbered.withColumn("weight", weight).withColumn("cap", F.lit(float(most_repeats)) * F.col("source_size"))
    # In order of cap per weight, a prefix of the sources is full. ``level`` is the
    # words per weight of the others if just the sources before this one are full.
    levels = capped.selectExpr(
        "*", "cap / weight as full",
        f"({share} * sum(source_size) over () - sum(cap) over (order by cap / weight, place) + cap)"
        " / (sum(weight) over () - sum(weight) over (order by cap / weight, place) + weight) as level")
    return (levels.selectExpr("*", "min_by(level, case when level <= full then struct(full, place) end) over () as chosen")
            .select("source", "source_size", F.least("cap", F.coalesce("chosen", "full") * F.col("weight")).alias("target")))


def _hypergeometric(total: Column, marked: Column, taken: Column, chance: Column) -> Column:
    """How many of ``taken`` draws from ``total`` are among ``marked``, by inverse CDF."""
    low = F.greatest(F.lit(0).cast("long"), taken - (total - marked))
    zero = F.lit(0.0)

    def log_ratio(k):  # of the weight of k to that of k - 1
        return F.when(k == low, zero).otherwise(
            F.log((marked - k + 1) * (taken - k + 1).cast("double")) - F.log(k * (total - marked - taken + k).cast("double")))

    def choose(steps):
        top = F.aggregate(steps, F.struct(zero.alias("at"), zero.alias("top")), lambda s, x: F.struct(
            (s["at"] + x).alias("at"), F.greatest(s["top"], s["at"] + x).alias("top")), lambda s: s["top"])

        def mass(top, goal):
            start = F.struct(zero.alias("at"), zero.alias("sum"), (low - 1).alias("k"))
            return F.aggregate(steps, start, lambda s, x: F.struct(
                (s["at"] + x).alias("at"), (s["sum"] + F.exp(s["at"] + x - top)).alias("sum"),
                F.when(s["sum"] <= goal, s["k"] + 1).otherwise(s["k"]).alias("k")))

        return let(top, lambda top: let(mass(top, zero)["sum"] * chance, lambda goal: mass(top, goal)["k"]))

    return let(F.transform(F.sequence(low, F.least(marked, taken)), log_ratio), choose)


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal ``count`` blocks of each ``place`` out to shards: (shard, place, count).

    ``quotas`` has one row per source, numbered from 0 by ``place``.
    """
    nodes = quotas.groupBy().agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "count"))),
                                             lambda x: x["count"]).alias("counts")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("width"), "counts")
    empty = F.array().cast("array<bigint>")
    for level in range((shards - 1).bit_length()):
        half = F.floor(F.col("width") / 2).cast("int")
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)

        def draw(state, count):
            chance = (F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "first", F.size(state["out"])), F.lit(1 << 52)) / float(1 << 52))
            return let(_hypergeometric(state["pool"], count, state["left"], chance), lambda some: F.struct(
                (state["pool"] - count).alias("pool"), (state["left"] - some).alias("left"),
                F.concat(state["out"], F.array(some)).alias("out")))

        taken = F.floor(total * half / F.col("width")).cast("long")
        left = F.aggregate("counts", F.struct(total.alias("pool"), taken.alias("left"), empty.alias("out")), draw, lambda s: s["out"])
        children = let(left, lambda left: F.array(
            F.struct(F.col("first"), half.alias("width"), left.alias("counts")),
            F.struct((F.col("first") + half).alias("first"), (F.col("width") - half).alias("width"),
                     F.zip_with("counts", left, lambda a, b: a - b).alias("counts"))))
        nodes = nodes.select(F.explode(children).alias("n")).select("n.*").where("width > 0")
    return nodes.select(F.col("first").alias("shard"), F.posexplode("counts").alias("place", "count")).where("count > 0")


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
             blocks: int = 1024) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Document sizes, source targets and drawn blocks.

    A source is taken as often in full as its target allows. Then its blocks
    are drawn in order of their hash, each that still fits, so what is missing
    in the end is less than any block left out. Small sources have blocks of
    one document; in large ones a block is a thousandth.
    """
    sizes = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        _words(text_col).alias("size"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(blocks)).alias("block")), "sizes")
    targets = materialize(source_targets(sizes, weights, share, most_repeats), "targets")

    by_source = (sizes.groupBy("source", "block").agg(F.sum("size").alias("size"))
                 .groupBy(F.col("source").alias("of")).agg(F.array_sort(F.collect_list(F.struct("block", "size"))).alias("blocks")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    start = F.struct((F.col("target") - F.col("whole") * F.col("source_size")).alias("room"), F.array().cast("array<bigint>").alias("picked"))
    picked = F.aggregate("blocks", start, lambda s, b: F.when(
        (b["size"] > 0) & (b["size"] <= s["room"]),
        F.struct((s["room"] - b["size"]).alias("room"), F.array_append(s["picked"], b["block"]).alias("picked"))).otherwise(s),
        lambda s: s["picked"])
    passes = F.flatten(F.transform(F.sequence(F.lit(0), F.col("whole").cast("int")), lambda p: F.transform(
        F.when(p < F.col("whole"), F.transform("blocks", lambda b: b["block"])).otherwise(F.col("picked")),
        lambda b: F.struct(p.alias("pass"), b.alias("block")))))
    draws = materialize(targets.join(by_source, F.col("source").eqNullSafe(F.col("of")))
                        .withColumn("whole", whole).withColumn("picked", picked)
                        .select("source", F.explode(passes).alias("d")).select("source", "d.*"), "draws")
    return sizes, targets, draws


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        shards: int = 64, words_per_file: int = 20_000_000, seed: int = 0,
        plan: tuple[DataFrame, DataFrame, DataFrame] | None = None, **options) -> DataFrame:
    """The mix: ``docs`` with ``mix_shard``, a row for each time a document is taken.

    Rows come shuffled within their shard. Large shards are cut by hash into
    parts of about ``words_per_file`` words. Ids must be unique and not null; a
    null or empty text has no words and comes along with its block. The same
    input gives the same mix. ``plan`` is what ``plan_mix`` made of the same
    documents and options, where that is at hand.
    """
    _, targets, draws = plan or plan_mix(docs, id_col, text_col, source_col, **options)
    ranked = draws.selectExpr("*", "dense_rank() over (order by source asc nulls last) - 1 as place").selectExpr(
        "*", f"row_number() over (partition by place order by xxhash64(pass, block, {seed}), pass, block) as rank")
    quotas = ranked.groupBy("place").agg(F.count("*").alias("count"))
    dealt = (split_quotas(quotas, shards, seed)
             .selectExpr("*", "sum(count) over (partition by place order by shard) as last")
             .select("shard", "place", F.explode(F.sequence(F.col("last") - F.col("count") + 1, F.col("last"))).alias("rank")))
    placed = materialize(ranked.join(dealt, ["place", "rank"]).select(
        F.col("source").alias("of"), F.col("block").alias("of_block"), "pass", "shard"), "blocks")
    words = targets.agg(F.sum("target")).first()[0] or 0
    parts = 1 + int(words / shards / words_per_file)
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(17)), F.lit(options.get("blocks", 1024)))
    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                         block.alias("block"))
    order = F.xxhash64("id", "pass", F.lit(seed))
    rows = (packed.join(placed, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
            .select("row", F.col("shard").alias("mix_shard"), order.alias("order"), F.pmod(order, F.lit(parts)).alias("part"))
            .repartition("mix_shard", "part").sortWithinPartitions("mix_shard", "part", "order"))
    return rows.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "mix_shard"], "mix_shard")


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """Per document: its words, its source's words and target, and its words in the mix.

    The mix is written in full, and its own texts are counted.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, **options)
    mixed = materialize(mix(docs, id_col, text_col, source_col, plan=plan, **options), "mix")
    sizes, targets, _ = plan
    taken = mixed.groupBy(F.col(id_col).alias("of")).agg(F.sum(_words(text_col)).alias("taken"))
    per_source = targets.withColumnRenamed("source", "in")
    return (sizes.join(per_source, F.col("source").eqNullSafe(F.col("in"))).join(taken, F.col("id") == F.col("of"), "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
