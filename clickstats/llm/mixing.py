"""Mixing sources to target weights through a tree of domain, language and source.

The token budget is handed down the tree by weight.  A node can take no more than
its documents hold over the allowed epochs; what one can't take goes to its
siblings by weight, and only what a whole family can't take goes back to the
families beside it.  Each source then gives the documents at the start of an
endless seeded order: whole epochs first, then the start of one more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import saved, with_key, words

TREE = ["domain", "language", "origin"]
#: The hash order of a source is cut in 4096 stretches, whose sizes are summed first.
STRETCH_BITS = 12
SEED = 7


def _name(c: str) -> Column:
    return F.coalesce(c, F.lit(""))


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    out = F.lit(1.0)
    for name, w in weights.items():
        out = F.when(F.col(level) == name, float(w)).otherwise(out)
    return out


def place_in_tree(docs: DataFrame, domains: Mapping[str, str], *more: Column) -> DataFrame:
    """doc_id, text_key and the tree nodes of each document: domain, language and origin (its source).

    ``domains`` maps domain names to patterns of source names; other sources are
    of the domain 'other'.  A null language or source has an empty name."""
    domain = F.lit("other")
    for name, pattern in reversed(domains.items()):
        domain = F.when(_name("source").rlike(pattern), name).otherwise(domain)
    return with_key(docs).select(
        "doc_id", "text_key", domain.alias("domain"), _name("lang").alias("language"), _name("source").alias("origin"), *more)


def _share_out(nodes: DataFrame, family: list[str], level: str, weights: Mapping[str, float]) -> DataFrame:
    """Splits each family's ``budget`` among its children: by weight, up to their room."""
    siblings = Window.partitionBy(*family) if family else Window.partitionBy(F.lit(0))
    ranked = siblings.orderBy(F.col("room") / F.col("weight"), level)
    before = F.coalesce(F.sum("room").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rates = nodes.withColumn("weight", _weight(level, weights)).withColumn("rate", (F.col("budget") - before) / still)
    # The rate rises while the children before are full and falls from then on.
    return rates.select(*family, level, F.least(
        F.col("room").cast("double"), F.max("rate").over(siblings) * F.col("weight")).alias("budget"))


def _epoch_place(epoch: Column, seed: Column) -> Column:
    return F.xxhash64(seed, epoch, "doc_id", "text_key")


def plan_mix(counted: DataFrame, share: float, max_epochs: int, seed: int,
             weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Per source node: how many whole ``epochs`` it gives and up to which place ``upto`` of the next.

    ``counted`` has the tree nodes, doc_id, text_key and n_tokens of each document;
    the budget is ``share`` of all its tokens."""
    leaves = counted.groupBy(*TREE).agg(F.sum("n_tokens").alias("supply")).withColumn(
        "room", F.col("supply") * max_epochs)
    leaves = saved(leaves, "mixing")
    given = leaves.agg((F.coalesce(F.sum("supply"), F.lit(0)) * share).alias("budget"))
    for depth, level in enumerate(TREE):
        family = TREE[:depth]
        rooms = leaves.groupBy(*family, level).agg(F.sum("room").alias("room"))
        nodes = rooms.join(given, family) if family else rooms.withColumn("budget", F.lit(given.first()[0]))
        given = _share_out(nodes, family, level, weights.get(level, {}))
    plan = leaves.join(given, TREE).where("supply > 0").select(
        *TREE, F.floor(F.col("budget") / F.col("supply") + 1e-9).cast("int").alias("epochs"),
        F.col("budget"), "supply")
    plan = saved(plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("supply"))), "mixing")

    placed = counted.join(plan, TREE).withColumn("place", _epoch_place(F.col("epochs"), F.lit(seed))).select(
        *TREE, "rest", "n_tokens", "place", F.shiftright("place", 64 - STRETCH_BITS).alias("stretch"))
    sizes = placed.groupBy(*TREE, "stretch").agg(F.sum("n_tokens").alias("size"), F.max("place").alias("end"), F.first("rest").alias("rest"))
    sizes = saved(sizes.withColumn("total", F.sum("size").over(Window.partitionBy(*TREE).orderBy("stretch"))), "mixing")
    whole = sizes.where("total <= rest").select(*TREE, "end")
    cut = sizes.where("total > rest and total - size <= rest").select(
        *TREE, "stretch", (F.col("total") - F.col("size")).alias("before"))
    within = Window.partitionBy(*TREE, "stretch").orderBy("place")
    partly = placed.join(cut, [*TREE, "stretch"]).withColumn(
        "total", F.col("before") + F.sum("n_tokens").over(within)).where("total <= rest").select(*TREE, F.col("place").alias("end"))
    upto = whole.unionByName(partly).groupBy(*TREE).agg(F.max("end").alias("upto"))
    return plan.join(upto, TREE, "left").select(*TREE, "epochs", "upto")


def take(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents that the plan takes, once for each ``epoch`` they are taken in."""
    last = F.when(_epoch_place(F.col("epochs"), F.col("seed")) <= F.col("upto"), F.array("epochs")).otherwise(
        F.array().cast("array<int>"))
    every = F.when(F.col("epochs") > 0, F.sequence(F.lit(0), F.col("epochs") - 1)).otherwise(
        F.array().cast("array<int>"))
    return placed.join(plan, TREE).withColumn("epoch", F.explode(F.concat(every, last))).drop("epochs", "upto", "seed")


def mix(docs: DataFrame, domains: Mapping[str, str], weights: Mapping[str, Mapping[str, float]],
        share: float = 1.0, max_epochs: int = 4, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The documents' places in the tree with n_tokens, and the plan that mixes them.

    The budget is ``share`` of all tokens; with all of them, the weights alone decide
    what is left out or repeated.  A token is a word between white space.  Sources
    without any token give no document.  ``take`` applies the plan, to this table or to the documents.
    """
    n_tokens = F.size(words(F.col("text"))).cast("long").alias("n_tokens")
    counted = saved(place_in_tree(docs, domains, n_tokens), "mixing")
    plan = plan_mix(counted, share, max_epochs, seed, weights).withColumn("seed", F.lit(seed))
    return counted, saved(plan, "mixing")


def mixed_documents(docs: DataFrame, domains: Mapping[str, str], weights: Mapping[str, Mapping[str, float]],
                    **settings) -> DataFrame:
    """``docs`` at the target weights, with a row for each time a document is taken."""
    _, plan = mix(docs, domains, weights, **settings)
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("doc")
    return take(place_in_tree(docs, domains, whole), plan).select("doc.*")
