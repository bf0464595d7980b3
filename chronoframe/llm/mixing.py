"""Mix sources to target weights by budgeting tokens down a tree of domain, language and source.

Every node splits its budget among its children by weight. A child that cannot use its share,
even when all its documents are repeated as often as allowed, leaves the rest to its
siblings; only what a whole branch cannot use reaches the branches beside it. Each source then gives
whole epochs of its documents and, from one more epoch in seeded order, as long a prefix as
its budget still holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoframe.llm.shared import stored

LEVELS = ("domain", "language", "source")
#: A source's documents are cut by the first twelve bits of a hash into this many parts, so that only one part is ever sorted.
PARTS = 1 << 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def place(epoch: Column, seed: int) -> Column:
    """Where a document comes in an epoch of its source, from 0 to 2 ** 63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("id")), 1)


def part(order: Column) -> Column:
    return F.shiftright(order, 51)


def budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], total: float, max_epochs: int) -> DataFrame:
    """`budget` in tokens for each source, from its `tokens`.

    Siblings are filled in the order in which they run out. With those before it full, a
    child's fair share is what is left of the budget by what is left of the weights; the first
    child that could use more than that sets the share of all that follow."""
    frame = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs))).withColumn("budget", F.lit(float(total)))
    for i, level in enumerate(LEVELS):
        above, own = list(LEVELS[:i]), list(LEVELS[: i + 1])
        named = weights.get(level, {})
        weight = F.lit(1.0)
        for name, value in named.items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        nodes = frame.groupBy(own).agg(F.sum("room").alias("own_room"), F.first("budget").alias("given")).withColumn("weight", weight)
        nodes = nodes.where("weight > 0 and own_room > 0")
        siblings = Window.partitionBy(*above).orderBy(F.col("own_room") / F.col("weight"), level)
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        onward = siblings.rowsBetween(0, Window.unboundedFollowing)
        nodes = nodes.withColumn("fair", (F.col("given") - F.coalesce(F.sum("own_room").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        # shares of children that fill up only rise, so the share in force is the largest up to each child
        nodes = nodes.withColumn("fair", F.max("fair").over(siblings.rowsBetween(Window.unboundedPreceding, 0)))
        nodes = nodes.select(*own, F.least("own_room", F.col("fair") * F.col("weight")).alias("budget"))
        frame = frame.drop("budget").join(nodes, own)
    return frame.select(*LEVELS, "tokens", "budget")


def plan(rows: DataFrame, weights: dict[str, dict[str, float]], share: float, max_epochs: int, seed: int) -> DataFrame:
    """For each source: its whole epochs, and the last place taken of the epoch after them.

    `rows` has the levels, `id` and `tokens` of every document."""
    leaves = stored(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")))
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    epochs = stored(
        budgets(leaves, weights, total, max_epochs)
        .withColumn("epochs", F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(max_epochs)).cast("int"))
        .select(*LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest"))
    )
    ordered = rows.join(epochs, list(LEVELS)).withColumn("order", place(F.col("epochs"), seed)).withColumn("part", part(F.col("order")))
    parts = ordered.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*LEVELS).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    # the part in which the budget ends, and what it may still take
    edge = parts.withColumn("sum", F.sum("tokens").over(upto)).where("sum > rest and sum - tokens <= rest")
    edge = stored(edge.select(*LEVELS, "part", (F.col("rest") - F.col("sum") + F.col("tokens")).alias("left")))
    within = Window.partitionBy(*LEVELS, "part").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ordered.join(edge, [*LEVELS, "part"]).withColumn("sum", F.sum("tokens").over(within))
        .where("sum <= left").groupBy(*LEVELS).agg(F.max("order").alias("last"))
    )
    # if the part gives nothing, the prefix ends with the part before
    before = F.col("part") * (2**63 // PARTS) - 1
    ends = edge.join(last, list(LEVELS), "left").select(*LEVELS, F.coalesce("last", before).alias("last"))
    return stored(epochs.join(ends, list(LEVELS), "left").select(*LEVELS, "epochs", F.coalesce("last", F.lit((1 << 63) - 1)).alias("last")))


def mixed_sources(
    docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]],
    share: float = 0.8, max_epochs: int = 4, seed: int = 11, tokens: Column | None = None,
) -> DataFrame:
    """The documents of a training mix: all their columns, and `mix_epoch` counted from 0.

    Takes `doc_id`, `text`, `lang` and `source`; `domain` is computed from the documents' columns.
    `weights` maps "domain", "language" and "source" to weights by name, 1 where none is given;
    a node of weight 0 is left out. The mix holds at most `share` of the tokens of all
    documents, counted by `tokens` (words, unless given), and no document more than
    `max_epochs` times. A null domain, language or source is a node with an empty name. Documents
    without tokens count as part of their source; copies of a row are taken together. A source
    without any tokens is left out.
    """
    named = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in zip((domain, F.col("lang"), F.col("source")), LEVELS, strict=True)]
    rows = stored(docs.select(*named, F.col("doc_id").alias("id"), (word_count() if tokens is None else tokens).alias("tokens")))
    chosen = plan(rows, weights, share, max_epochs, seed)
    held = docs.select(*named, F.col("doc_id").alias("id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    taken = held.join(chosen, list(LEVELS)).withColumn("copies", F.col("epochs") + (place(F.col("epochs"), seed) <= F.col("last")).cast("int"))
    # sources that used up their budget with whole epochs end before the first place
    taken = taken.withColumn("copies", F.least("copies", F.lit(max_epochs))).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("mix_epoch")).select("document.*", "mix_epoch")
