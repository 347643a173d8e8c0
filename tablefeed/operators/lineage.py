"""Graph traversals for job and directory lineage, supporting arbitrary depth and cycles.

Both traversals grow their search depth geometrically, so a chain of n edges takes about log n passes. Each
pass is materialized in shared storage, which truncates the query plan and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefeed.plans import lookup, materialize_counting, union_all

EDGE_COLUMNS = ["upstream_path", "downstream_path"]
JUMPS_PER_PASS = 3

# Join row budget per pass: factor * (single-hop join rows + known pairs). Joins within the base budget are always allowed.
JOIN_BUDGET_FACTOR = 4
BASE_JOIN_BUDGET = 10_000_000


def resolve_restart_chains(jobs: DataFrame) -> DataFrame:
    """Return each job's root job, its restart depth, and the number of jobs sharing that root.

    Uses pointer jumping: each job repeatedly follows its ancestor's pointer until it reaches a root.
    Depths are contiguous, so once no job resolves at the maximum depth searched, all unresolved jobs
    are in a cycle or lead into one. Their result columns are null.
    """
    is_resolved, depth = F.col("done"), F.col("depth")
    parents = jobs.select(
        F.col("job_id").alias("resumed_from"), F.col("job_id").alias("parent")
    )
    links = lookup(
        jobs.select("job_id", "resumed_from"), parents, ["resumed_from"], "left"
    ).select(
        "job_id",
        F.coalesce("parent", "job_id").alias("ancestor"),
        F.col("parent").isNotNull().cast("long").alias("depth"),
        F.col("parent").isNull().alias("done"),
    )
    resolved_links, depth_limit = [], 1
    while True:
        links, (frontier_count, unresolved_count) = materialize_counting(
            links, is_resolved & (depth == depth_limit - 1), ~is_resolved
        )
        if not frontier_count or not unresolved_count:
            break
        pointers = union_all([*resolved_links, links]).toDF(
            "ancestor", "next_ancestor", "next_depth", "next_done"
        )
        resolved_links.append(links.filter(is_resolved))
        links = links.filter(~is_resolved)
        for _ in range(JUMPS_PER_PASS):
            links = lookup(links, pointers, ["ancestor"]).select(
                "job_id",
                F.col("next_ancestor").alias("ancestor"),
                (depth + F.col("next_depth")).alias("depth"),
                F.col("next_done").alias("done"),
            )
        depth_limit *= JUMPS_PER_PASS + 1
    job_roots = union_all([*resolved_links, links]).select(
        "job_id",
        F.when(is_resolved, F.col("ancestor")).alias("root_job_id"),
        F.when(is_resolved, depth).cast("int").alias("restart_depth"),
    )
    chain_sizes = job_roots.groupBy("root_job_id").agg(F.count("*").alias("chain_size"))
    return lookup(job_roots, chain_sizes, ["root_job_id"], "left").select(
        *job_roots.columns, "chain_size"
    )


def find_downstream_folders(
    jobs: DataFrame, free_work: int = BASE_JOIN_BUDGET
) -> DataFrame:
    """Return the transitive closure of directory lineage with minimum hop counts, excluding self-pairs.

    Any shortest path longer than the current search depth has a prefix of exactly that length, so each
    pass extends only those frontier pairs, joining them to known pairs of up to ``stride`` hops.
    """
    hops = F.col("hops")
    endpoints_differ = F.col("upstream_path") != F.col("downstream_path")
    new_pairs = jobs.select(
        F.col("input_path").alias("upstream_path"),
        F.col("target_path").alias("downstream_path"),
    )
    new_pairs = (
        new_pairs.filter(endpoints_differ).distinct().withColumn("hops", F.lit(1))
    )
    pass_results, known_count, search_depth = [], 0, 1
    while True:
        new_pairs, (new_count, frontier_count) = materialize_counting(
            new_pairs, F.lit(True), hops == search_depth
        )
        pass_results.append(new_pairs)
        known_pairs = union_all(pass_results)
        known_count = known_count + new_count
        if not frontier_count:
            return known_pairs
        frontier = new_pairs.filter(hops == search_depth).select(
            "upstream_path", F.col("downstream_path").alias("via")
        )
        outgoing_pairs = known_pairs.withColumnRenamed("upstream_path", "via")
        stride = search_depth
        if search_depth > 1 and frontier_count * known_count > free_work:
            stride = min(
                search_depth, _choose_stride(frontier, outgoing_pairs, known_count)
            )
        new_pairs = (
            lookup(frontier, outgoing_pairs.filter(hops <= stride), ["via"])
            .filter(endpoints_differ)
            .groupBy(*EDGE_COLUMNS)
            .agg((F.min(hops) + search_depth).alias("hops"))
            .join(known_pairs, EDGE_COLUMNS, "left_anti")
        )
        search_depth += stride


def _choose_stride(
    frontier: DataFrame, outgoing_pairs: DataFrame, known_count: int
) -> int:
    """Return the largest power-of-two stride whose join cardinality fits the budget.

    On chains, a long stride joins no more rows than it outputs. On dense graphs, it would generate
    many duplicates of each pair, so single hops are cheaper.
    """
    in_degrees = frontier.groupBy("via").agg(F.count("*").alias("arrivals"))
    hop_exponent = F.when(F.col("hops") == 1, 0).otherwise(
        F.length(F.bin(F.col("hops") - 1))
    )
    out_degrees = outgoing_pairs.groupBy("via", hop_exponent.alias("power")).agg(
        F.count("*").alias("departures")
    )
    join_size = F.sum(F.col("arrivals").cast("double") * F.col("departures"))
    join_sizes = dict(
        in_degrees.join(out_degrees, "via").groupBy("power").agg(join_size).collect()
    )
    budget = JOIN_BUDGET_FACTOR * (join_sizes.get(0, 0) + known_count)
    exponents = range(max(join_sizes, default=0) + 1)
    return 1 << max(
        exponent
        for exponent in exponents
        if sum(join_sizes.get(i, 0) for i in range(exponent + 1)) <= budget
    )
