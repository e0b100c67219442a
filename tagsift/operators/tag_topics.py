"""Tags grouped into topics by the articles they share, by raising the modularity of the grouping.

Modularity compares the weight of the links inside each group with what chance would put there, so a few tags
that bridge two topics don't merge them. Tags first move between groups, then whole groups merge, until neither
gains anything. Every round is a few joins over links and groups; no task sees the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagsift.operators.pairs import tag_cooccurrence
from tagsift.operators.tags import article_tags
from tagsift.sources.workspace import fresh_path

# Moves that raise modularity by less are left out.
MIN_GAIN = 5e-7


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a written table. A checkpoint would pass on what the optimizer has inferred, which grows with every round."""
    path = fresh_path(df.sparkSession, "tag_topics", "round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _modularity(units: DataFrame, links: DataFrame, total: float) -> float:
    """The grouping's modularity, but for the links inside single units, which no move changes."""
    group = lambda side: units.select(F.col("unit").alias(side), F.col("group").alias(f"group_{side}"))
    inside = links.join(group("a"), "a").join(group("b"), "b").where("group_a = group_b").agg(F.sum("weight")).first()[0]
    share = F.col("degree") / (2 * total)
    chance = units.groupBy("group").agg(F.sum("degree").alias("degree")).agg(F.sum(share * share)).first()[0]
    return (inside or 0) / (2 * total) - chance


def _best_moves(units: DataFrame, links: DataFrame, total: float, name: str) -> DataFrame:
    """``unit, group, to, gain``: the best move of each unit that gains from one; ``name`` begins new groups' names."""
    sizes = units.groupBy("group").agg(F.sum("degree").alias("size"))
    there = units.select(F.col("unit").alias("b"), F.col("group").alias("to"))
    near = links.join(there, "b").groupBy(F.col("a").alias("unit"), "to").agg(F.sum("weight").alias("weight"))
    near = near.join(sizes.withColumnsRenamed({"group": "to", "size": "to_size"}), "to")
    own = near.withColumnsRenamed({"to": "group", "weight": "own"}).drop("to_size")
    rest = units.join(sizes, "group").join(own, ["unit", "group"], "left").fillna(0, ["own"])
    alone = units.select("unit", F.concat(F.lit(name), "unit").alias("to"), F.lit(0).alias("weight"), F.lit(0).alias("to_size"))
    moves = rest.join(near.unionByName(alone), "unit").where("group != to")
    crowding = F.col("degree") * (F.col("to_size") - F.col("size") + F.col("degree")) / (2 * total * total)
    moves = moves.withColumn("gain", (F.col("weight") - F.col("own")) / total - crowding).where(F.col("gain") > MIN_GAIN)
    best = moves.groupBy("unit", "group").agg(F.max(F.struct("gain", "to")).alias("best"))
    return best.select("unit", "group", "best.to", "best.gain")


def _apart(moves: DataFrame) -> DataFrame:
    """Moves that are the best of both groups they touch. Their gains add up, since no two share a group."""
    move = F.struct("gain", "unit")
    touched = moves.select(F.explode(F.array("group", "to")).alias("touched"), move.alias("move"))
    first = touched.groupBy("touched").agg(F.max("move").alias("move"))
    won = first.groupBy(F.col("move.unit").alias("unit")).agg(F.count(F.lit(1)).alias("n")).where("n = 2")
    return moves.join(won, "unit", "left_semi")


def _moved(units: DataFrame, moves: DataFrame) -> DataFrame:
    to = moves.select("unit", "to")
    return _stored(units.join(to, "unit", "left").select("unit", F.coalesce("to", "group").alias("group"), "degree"))


def _settled(units: DataFrame, links: DataFrame, total: float, name: str) -> tuple[DataFrame, int]:
    """Units moved between groups until no single move gains, and the number of rounds that took."""
    rounds, reached = 0, _modularity(units, links, total)
    while True:
        moves = _stored(_best_moves(units, links, total, f"{name}.{rounds} "))
        if moves.isEmpty():
            return units, rounds
        # Half of all moves at once is fast, but together they may lose what each alone would gain.
        half = _moved(units, moves.where(F.pmod(F.xxhash64("unit", F.lit(rounds)), F.lit(2)) == 0))
        found = _modularity(half, links, total)
        if found <= reached + MIN_GAIN:
            half = _moved(units, _apart(moves))
            found = _modularity(half, links, total)
        units, reached, rounds = half, found, rounds + 1


def group_by_links(edges: DataFrame) -> DataFrame:
    """``node, group`` for every node of the undirected ``a, b, weight`` edges, each pair of nodes listed once.

    No move of one node and no merging of two groups would raise modularity by ``MIN_GAIN``.
    """
    both = edges.select("a", "b", "weight").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    links = _stored(both)
    degrees = links.groupBy(F.col("a").alias("unit")).agg(F.sum("weight").alias("degree"))
    nodes = _stored(degrees.select("unit", F.col("unit").alias("group"), "degree"))
    total = (links.agg(F.sum("weight")).first()[0] or 0) / 2
    level = 0
    while total:
        nodes, _ = _settled(nodes, links, total, f"{level}")
        group = lambda side: nodes.select(F.col("unit").alias(side), F.col("group").alias(f"group_{side}"))
        between = links.join(group("a"), "a").join(group("b"), "b").where("group_a != group_b")
        between = between.groupBy(F.col("group_a").alias("a"), F.col("group_b").alias("b")).agg(F.sum("weight").alias("weight"))
        groups = nodes.groupBy(F.col("group").alias("unit")).agg(F.sum("degree").alias("degree"))
        groups = _stored(groups.select("unit", F.col("unit").alias("group"), "degree"))
        merged, rounds = _settled(groups, _stored(between), total, f"{level} merged")
        if not rounds:
            break
        to = merged.select(F.col("unit").alias("group"), F.col("group").alias("to"))
        nodes = _stored(nodes.join(to, "group").select("unit", F.col("to").alias("group"), "degree"))
        level += 1
    return nodes.select(F.col("unit").alias("node"), "group")


def tag_topics(prepared: DataFrame) -> DataFrame:
    """``tag, topic, size``: each tag with its group's commonest tag and number of tags.

    A tag that never shares an article is a group of its own.
    """
    edges = tag_cooccurrence(prepared).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"), F.col("articles").alias("weight"))
    groups = group_by_links(edges).withColumnRenamed("node", "tag")
    used = article_tags(prepared).groupBy("tag").agg(F.count(F.lit(1)).alias("articles"))
    # Groups get names that no lone tag can have.
    tags = _stored(used.join(groups, "tag", "left").withColumn("group", F.struct(F.col("group").isNull(), F.coalesce("group", "tag"))))
    named = tags.groupBy("group").agg(
        F.min(F.struct(-F.col("articles"), "tag"))["tag"].alias("topic"), F.count(F.lit(1)).alias("size")
    )
    return tags.join(named, "group").select("tag", "topic", "size")
