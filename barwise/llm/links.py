"""Links inside large groups, and the connected components that links form.

A group is compared in pairs of parts, so no task holds more than two parts of
it. Tasks return one row per member with its number of links and a smaller
member that it is connected to, never a row per link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.sources.tables import materialize


def paired_parts(rows: DataFrame, group: list[str], member: str, size: int) -> DataFrame:
    """`rows` with columns part, left_part and right_part, for grouping by `group`, left_part and right_part.

    Groups are dealt into parts of about `size` rows by the hash of `member`. A
    row appears once for every part of its group, so each two rows of a group
    meet in exactly one pair of parts, and those of one part where left and
    right are equal.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("_parts"))
    dealt = rows.join(parts, group).withColumn("part", F.pmod(F.xxhash64(member), "_parts").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return dealt.withColumns({"left_part": F.least("part", "_other"), "right_part": F.greatest("part", "_other")}).drop("_other", "_parts")


def link_summary(ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """One row per linked id: node, links (total weight of its partners) and root (smallest id connected to it).

    `left` and `right` hold the positions of each linked pair once.
    """
    links = np.bincount(left, weights[right], len(ids)) + np.bincount(right, weights[left], len(ids))
    order = np.argsort(ids, kind="stable")
    label = np.empty(len(ids), dtype=np.int64)
    label[order] = np.arange(len(ids))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        if (new == label).all():
            break
        label = new
    linked = links > 0
    return pd.DataFrame({"node": ids[linked], "links": links[linked].astype(np.int64), "root": ids[order][label[linked]]})


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Columns node and component (its smallest connected node) for every node of `edges` (node, root).

    Alternates two rewirings until nothing changes: all larger neighbours of a
    node move to its smallest neighbour, then all smaller ones do. The number of
    steps grows with the logarithm of a component's size. Each step is written
    below `folder`, so a lost executor costs no more than the step.
    """
    now = edges.where("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct()
    now, before, step = materialize(now, f"{folder}/0"), None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select("node", F.col("root").alias("component")).unionByName(now.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct())
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = now.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node").select(F.col("other").alias("node"), F.least("node", "least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("e"))
        smaller = smaller.select(F.col("e.node").alias("node"), F.col("e.least").alias("root")).where("node <> root").distinct()
        now = materialize(smaller, f"{folder}/{step}")


def linked_classes(classes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """For each class of equal rows its key, class_id, head_row and n_links.

    `classes` has key, node, first_id (the smallest id of its rows) and copies;
    `links` has what `link_summary` returns. class_id is the smallest id that
    links reach, head_row the node that has it, and n_links the number of other
    rows that are equal or linked.
    """
    joined = components(links.select("node", "root"), folder)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = classes.join(counts, "node", "left").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = grouped.groupBy("component").agg(F.min(F.struct("first_id", "node")).alias("head"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return grouped.join(heads, "component").select("key", F.col("head.first_id").alias("class_id"), F.col("head.node").alias("head_row"), n_links.alias("n_links"))
