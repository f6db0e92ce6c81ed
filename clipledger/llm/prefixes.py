"""Group sets by their rarest elements, keeping all similar pairs and pruning those that share only frequent elements.

This is prefix filtering with a positional bound (Xiao et al., 2008). It is exact, but shuffles every element several
times, so it is reserved for groups that hashing cannot split, such as pages generated from one template.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipledger.llm.rows import salted_join
from clipledger.llm.scratch import materialize


def build_prefix_filter_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(group, node)`` rows such that any two sets with Jaccard similarity >= ``percent`` share a group.

    Each row of ``sets`` has a ``node`` and its distinct ``elements``. With elements sorted by ascending frequency,
    those ``skipped`` before two sets' first shared element are outside the intersection, which bounds the similarity.
    A set is therefore added to an element's group only if it could reach the threshold with the member that skipped
    the fewest elements. Groups with identical members are deduplicated.
    """
    size, skipped = F.col("size"), F.col("skipped")
    elements = sets.select(
        "node",
        F.size("elements").alias("size"),
        F.explode_outer("elements").alias("element"),
    )
    elements = materialize(elements, "elements")
    counts = materialize(elements.groupBy("element").count(), "element-counts")
    rank = F.row_number().over(Window.partitionBy("node").orderBy("count", "element"))
    ranked = salted_join(
        elements, counts, "element", spread_by="node", counted=True
    ).withColumn("skipped", rank - 1)
    prefixes = materialize(
        ranked.filter(
            (F.col("count") > 1) & (100 * (size - skipped) >= percent * size)
        ),
        "prefixes",
    )

    min_skipped = prefixes.groupBy("element").agg(F.min(skipped).alias("least_skipped"))
    could_match = 100 * (size - skipped) >= percent * (size + F.col("least_skipped"))
    members = salted_join(
        prefixes.drop("count"), min_skipped, "element", spread_by="node"
    ).filter(could_match)
    members = materialize(members.select("element", "node"), "prefix-members")
    group_ids = members.groupBy("element").agg(
        F.bit_xor(F.xxhash64("node")).alias("group"), F.count("*").alias("members")
    )
    group_members = salted_join(
        members, group_ids.filter(F.col("members") > 1), "element", spread_by="node"
    )
    return group_members.select("group", "node").distinct()
