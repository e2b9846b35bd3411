"""Mix sources to target weights by fitting document lengths to word budgets.

Each source gets a share of all words by its weight.  Whole passes over a source
fill most of a share above its size; what is left is a subset-sum problem over
document lengths, solved on the count of documents of each exact length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.tables import land, number_rows

MOST_COPIES = 3
#: The exact search covers budgets of up to this many words.
EXACT_WORDS = 1 << 16
#: The top bits of a document's draw deal each length into 1024 parts for ranking.
PART_SHIFT = 53


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    A share of every length is taken first, which keeps the source's mix of
    lengths; the longest documents then close in on the budget, and a bounded
    knapsack over the remaining lengths finds the closest sum, above it or below.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    # Integer arithmetic in Python: the product can pass 64 bits.
    taken = np.array([int(c) * int(budget) // total for c in counts], dtype=np.int64)
    left = int(budget - (taken * lengths).sum())
    free = counts - taken
    for i in np.argsort(-lengths, kind="stable"):
        if left <= EXACT_WORDS:
            break
        more = min(int(free[i]), (left - EXACT_WORDS) // int(lengths[i]) + 1, left // int(lengths[i]))
        taken[i] += more
        free[i] -= more
        left -= more * int(lengths[i])
    return taken + _knapsack(lengths, free, left)


def _knapsack(lengths: np.ndarray, free: np.ndarray, budget: int) -> np.ndarray:
    """Exact bounded knapsack: bit s of ``reach`` says that some choice sums to s.

    Taking nothing misses the budget by all of it, so sums up to twice the budget count.
    """
    chosen = np.zeros(len(lengths), dtype=np.int64)
    limit = min(2 * budget, int((lengths * free).sum()))
    mask = (1 << (limit + 1)) - 1
    reach, steps = 1, []
    for i in np.argsort(lengths, kind="stable"):
        size, rest, chunk = int(lengths[i]), int(free[i]), 1
        while rest > 0 and size <= limit and not reach >> budget & 1:
            take = min(chunk, rest)
            if take * size > limit:
                take = limit // size
                rest = take
            steps.append((i, take, reach))
            reach |= (reach << take * size) & mask
            rest -= take
            chunk *= 2
    at = (reach & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reach >> budget
    if above and (above & -above).bit_length() - 1 < budget - at:
        at = budget + (above & -above).bit_length() - 1
    for i, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[i] += take
            at -= take * int(lengths[i])
    return chosen


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], most: float = MOST_COPIES
) -> DataFrame:
    """Add ``target`` to a table of ``rank`` and ``source_size``.

    Weights go round in rank order and share the words of all sources.  A target
    stops at ``most`` times its source's size; the excess is shared again by
    weight until no target is above.  Only sums leave the executors.
    """
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")
    )
    cap = most * F.col("source_size")
    rate, full = 0.0, -1
    while True:
        capped = F.lit(full >= 0) & (rate * weight >= cap)
        found = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(capped, cap)).alias("used"),
            F.sum(F.when(~capped, weight)).alias("open"),
            F.count(F.when(capped, 1)).alias("capped"),
        ).first()
        if found["capped"] == full or not found["open"]:
            return sources.withColumn("target", F.least(F.lit(rate) * weight, cap).cast("double"))
        full = found["capped"]
        rate = ((found["words"] or 0) - (found["used"] or 0)) / found["open"]


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: tuple[float, ...] = (1, 2, 3),
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents and, for each source and size, what the mix takes.

    The first table has ``doc_id``, ``source``, ``size`` and ``draw``, a seeded
    random number.  The second has ``source``, ``size``, ``source_size``,
    ``target``, ``passes`` (copies of every such document) and ``cut``: documents
    up to that draw and id get one copy more.  Sources rank by code point, null
    last.  Rows that repeat an id are taken together.
    """
    sizes = land(
        docs.select("doc_id", "source", size.alias("size"), _draw(seed, docs["doc_id"]).alias("draw")),
        "mix-sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = number_rows(totals, [F.col("source").isNull(), F.col("source")], "mix-sources")
    ranked = land(ranked.withColumnRenamed("position", "rank"), "mix-ranks")
    targets = source_targets(ranked, weights)
    # A share within rounding of a whole pass is that pass.
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    targets = targets.withColumn("passes", passes.cast("long")).withColumn(
        "budget", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    )

    part = F.shiftright("draw", PART_SHIFT)
    counts = sizes.groupBy("source", "size", part.alias("part")).agg(F.count("*").alias("docs"))
    lengths = counts.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    lengths = lengths.join(targets, lengths["source"].eqNullSafe(targets["source"])).drop(
        targets["source"]
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        # One row per distinct length: w words hold at most sqrt(2 w) of them.
        group = group.sort_values("size")
        used = (group["size"] > 0).to_numpy()
        extra = np.zeros(len(group), dtype=np.int64)
        extra[used] = fit_budget(
            group["size"].to_numpy()[used], group["docs"].to_numpy()[used], int(group["budget"].iloc[0])
        )
        return pd.DataFrame({"rank": group["rank"], "size": group["size"], "extra": extra})

    fitted = (
        lengths.select("rank", "size", "docs", "budget")
        .groupBy("rank")
        .applyInPandas(fit, "rank long, size long, extra long")
    )
    plan = land(
        lengths.select("source", "rank", "size", "source_size", "target", "passes").join(
            fitted, ["rank", "size"]
        ),
        "mix-plan",
    )
    return sizes, _with_cuts(sizes, counts, plan)


def _same_size(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"]) & (left["size"] == right["size"])


def _with_cuts(sizes: DataFrame, counts: DataFrame, plan: DataFrame) -> DataFrame:
    """Find the draw of the last document that gets an extra copy, for each source and size.

    Whole parts are counted off first, so only one part of a group is ranked.
    """
    wanted = plan.where("extra > 0").select("source", "size", "rank", "extra")
    parted = counts.join(wanted, _same_size(counts, wanted)).select(
        wanted["source"], "rank", wanted["size"], "part", "docs", "extra"
    )
    group = Window.partitionBy("rank", "size")
    before = F.sum("docs").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    last = (
        parted.withColumn("before", F.coalesce(before, F.lit(0)))
        .where("before < extra AND extra <= before + docs")
        .select("source", "rank", "size", "part", (F.col("extra") - F.col("before")).alias("nth"))
    )
    rows = sizes.join(
        last, _same_size(sizes, last) & (F.shiftright(sizes["draw"], PART_SHIFT) == last["part"])
    ).select("rank", last["size"], "draw", "doc_id", "nth")
    cuts = (
        rows.withColumn("place", F.row_number().over(group.orderBy("draw", "doc_id")))
        .where("place = nth")
        .select("rank", "size", F.struct("draw", "doc_id").alias("cut"))
    )
    return plan.join(cuts, ["rank", "size"], "left").drop("rank", "extra")


def _draw(seed: int, doc_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), doc_id).bitwiseAND(F.lit((1 << 63) - 1))


def _join_plan(rows: DataFrame, size: Column, draw: Column, plan: DataFrame) -> DataFrame:
    """Rows with ``_plan``, their line of the plan, and ``_copies``, how often the mix takes them."""
    plan = plan.select(F.struct(*plan.columns).alias("_plan"))
    same = rows["source"].eqNullSafe(F.col("_plan.source")) & (size == F.col("_plan.size"))
    first = F.struct(draw.alias("draw"), rows["doc_id"].alias("doc_id")) <= F.col("_plan.cut")
    extra = F.when(F.coalesce(first, F.lit(False)), 1).otherwise(0)
    return rows.join(plan, same).withColumn("_copies", F.col("_plan.passes") + extra)


def mixed_sizes(docs: DataFrame, size: Column, **options: object) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``."""
    sizes, plan = plan_mix(docs, size, **options)
    return _join_plan(sizes, sizes["size"], sizes["draw"], plan).select(
        "doc_id", "size", "_plan.source_size", "_plan.target", F.col("_copies").alias("copies")
    )


def mix(docs: DataFrame, size: Column, seed: int = 17, **options: object) -> DataFrame:
    """The mixed documents themselves, each as often as the mix takes it.

    ``docs`` needs ``doc_id`` and ``source``; all of its columns are returned.
    """
    _, plan = plan_mix(docs, size, seed=seed, **options)
    planned = _join_plan(docs, size, _draw(seed, docs["doc_id"]), plan)
    repeated = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))
    return planned.withColumn("_copy", repeated).select(*[docs[c] for c in docs.columns])
