"""Mixing sources to target weights, by budgets handed down a tree.

Documents hang in a tree of levels such as domain, language and source. A token
budget is handed from the root to the leaves in proportion to weights. A branch
with too few tokens leaves the rest to its siblings; only what they can't take
either goes to the branches beside their parent. Each leaf then fills its budget
from its documents in a seeded random order, again and again if it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import Workspace

SEED = 17
#: Equal stretches of a leaf's random order whose tokens are summed first; only one of them is then sorted.
STRETCHES = 4096


def white_space_tokens(text: Column) -> Column:
    """The number of runs without white space in a text, a cheap measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix_to_weights(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str | None, float]], *,
                   tokens: Column, budget: int | None = None, share: float = 1.0, epochs: float = 1.0,
                   seed: int = SEED) -> DataFrame:
    """Choose documents so that branches reach their target weights.

    ``levels`` names the tree's levels from the root down, each with the column that
    holds its branch. ``weights`` gives the weight of branches by level and name, and under
    the name None that of all others; without it they count 1. ``budget`` is the number of tokens wanted, or
    ``share`` of all there are. A leaf may repeat its documents up to ``epochs`` times.

    Returns the chosen rows of ``docs`` with all their columns and ``times``, how
    often each is read. A leaf takes whole epochs and then, from a new random order,
    the documents whose tokens still fit together; the first that doesn't fit ends
    it. Equal rows are taken together. A null branch is a branch of its own. Rows
    without tokens (null or empty texts) cost nothing and follow their place in the
    order. An existing column ``times`` is replaced.
    """
    work = Workspace(docs.sparkSession, "mixing")
    columns = [c for c in docs.columns if c.lower() != "times"]
    names = [F.col(f"`{c}`") for c in columns]
    branches = [c.cast("string") for c in levels.values()]
    # A path is text, so that null and missing branches compare like any other.
    paths = {f"_path{k}": F.to_json(F.array(*branches[:k])) for k in range(1, len(levels) + 1)}
    leaf = F.col(f"_path{len(levels)}").alias("_leaf")
    rows = docs.select(*names, *[c.alias(k) for k, c in paths.items()], *[c.alias(f"_name{k}") for k, c in enumerate(branches, 1)],
                       tokens.alias("_tokens"), F.xxhash64(F.to_json(F.struct(*names))).alias("_row"))

    narrow = work.keep(rows.select(leaf, "_row", "_tokens"), "tokens")
    leaves = work.keep(
        rows.select(*[c for c in rows.columns if c.startswith(("_path", "_name"))]).distinct().withColumn("_leaf", leaf)
        .join(narrow.groupBy("_leaf").agg(F.sum("_tokens").alias("_size")), "_leaf"), "leaves")
    total = budget if budget is not None else int(share * (leaves.agg(F.sum("_size")).first()[0] or 0))
    budgets = leaf_budgets(leaves, list(levels), weights, total, epochs)
    cuts = work.keep(_last_places(narrow, budgets, seed), "cuts")

    once_more = F.when(_place("_row", "_full", seed) <= F.col("_cut"), 1).otherwise(0)
    return (rows.withColumn("_leaf", leaf).join(cuts, "_leaf").withColumn("times", (F.col("_full") + once_more).cast("int"))
            .where(F.col("times") > 0).select(*names, "times"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str | None, float]], total: int,
                 epochs: float) -> DataFrame:
    """The tokens that each leaf is to give: _leaf, _size and _budget.

    From the root down, every branch gets its weight's part of its parent's budget,
    but no more than it holds. Siblings are ordered by tokens per weight: those that
    hold less than their part give all, the others share what remains by weight.
    """
    tree = leaves.withColumns({"_path0": F.lit(""), "_part": F.lit(float(total))})
    for depth, level in enumerate(levels, 1):
        above, own = f"_path{depth - 1}", f"_path{depth}"
        named = dict(weights.get(level, {}))
        weight = F.lit(float(named.pop(None, 1.0)))
        if named:
            given = F.create_map(*[F.lit(x) for name, w in named.items() for x in (name, float(w))])
            weight = F.coalesce(F.try_element_at(given, F.coalesce(f"_name{depth}", F.lit(""))), weight)
        branches = (tree.groupBy(above, own).agg(F.first(weight).alias("weight"), F.first("_part").alias("part"),
                                                 (F.sum("_size") * float(epochs)).alias("held"))
                    .where(F.col("weight") > 0).withColumn("depth", F.col("held") / F.col("weight")))
        siblings = Window.partitionBy(above).orderBy("depth", own)
        smaller = F.coalesce(F.sum("held").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        heavier = F.sum("weight").over(siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        stand = F.first(F.when(F.col("depth") >= F.col("level"), F.col("level")), ignorenulls=True)
        branches = (branches.withColumn("level", (F.col("part") - smaller) / heavier)
                    .withColumn("stand", stand.over(siblings.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                    .select(own, F.coalesce(F.col("stand") * F.col("weight"), "held").alias("_part")))
        tree = tree.drop("_part").join(branches, own)
    return tree.select("_leaf", "_size", F.round("_part").cast("long").alias("_budget"))


def _place(row: str, epoch: str, seed: int) -> Column:
    """A row's place in the random order of an epoch."""
    return F.xxhash64(row, epoch, F.lit(seed))


def _last_places(narrow: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """For each leaf, its whole epochs and the last place that the next one takes: _leaf, _full and _cut.

    Stretches of the order are summed first, so that only the rows of the stretch
    in which the budget ends are sorted, however large a leaf is.
    """
    size = F.greatest("_size", F.lit(1))
    plan = budgets.select("_leaf", F.floor(F.col("_budget") / size).cast("long").alias("_full"),
                          (F.col("_budget") % size).alias("_rest"))
    rows = (narrow.join(plan, "_leaf").withColumn("place", _place("_row", "_full", seed))
            .withColumn("stretch", F.shiftright("place", 65 - STRETCHES.bit_length())))
    leaf = Window.partitionBy("_leaf")
    ends = (rows.groupBy("_leaf", "stretch").agg(F.sum("_tokens").alias("sum"))
            .withColumn("through", F.sum("sum").over(leaf.orderBy("stretch"))).join(plan, "_leaf")
            .where(F.col("through") > F.col("_rest")).groupBy("_leaf")
            .agg(F.min_by(F.struct("stretch", (F.col("through") - F.col("sum")).alias("used")), "stretch").alias("end"))
            .select("_leaf", "end.stretch", "end.used"))
    first_out = (rows.join(ends, ["_leaf", "stretch"])
                 .withColumn("through", F.col("used") + F.sum("_tokens").over(leaf.orderBy("place")))
                 .where(F.col("through") > F.col("_rest")).groupBy("_leaf").agg(F.min("place").alias("first_out")))
    # A leaf without tokens has no row that doesn't fit.
    return plan.join(first_out, "_leaf", "left").select(
        "_leaf", "_full", F.coalesce(F.col("first_out") - 1, F.lit((1 << 63) - 1)).alias("_cut"))
