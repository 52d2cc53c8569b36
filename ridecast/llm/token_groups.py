"""Exact set-similarity self-join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and the matrix stores each group's token
union. A set's overlap with the union is an upper bound on its overlap with any member, so only
sets that pass the resulting similarity bound are compared with the members. The matrix is sparse
and is probed with prefix filtering: similar sets must share one of their rarest tokens, so groups
with no tokens in common are never compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.arrays import lengths_to_segment_ids
from ridecast.llm.components import connected_components
from ridecast.llm.staging import stage
from ridecast.storage.workspace import discard_materialized

MAX_GROUP_MEMBERS = 512
MAX_GROUP_TOKENS = 2**18

_MATCHES_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "n_links": pa.int64()}
)


def _union_tokens(tokens: Column) -> Column:
    return F.array_distinct(F.flatten(tokens))


def _build_token_group_matrix(sets: DataFrame, max_group_members: int) -> DataFrame:
    """Build one row per group with its ``members``, their token ``union`` and their prefix tokens.

    A family that exceeds the group size limits is hash-partitioned into multiple ``parts``.
    """
    load_factor = F.greatest(
        F.count("*") / max_group_members, F.sum(F.size("tokens")) / MAX_GROUP_TOKENS
    )
    large_families_df = stage(
        sets.groupBy("family")
        .agg(F.ceil(load_factor).alias("parts"))
        .where("parts > 1")
    )
    member = F.struct("node", "copies", "size", "tokens", "n_probed", "n_indexed")

    def union_prefixes(length_field: str) -> Column:
        return _union_tokens(
            F.transform("members", lambda m: F.slice(m.tokens, 1, m[length_field]))
        )

    matrix_df = stage(
        sets.join(large_families_df, "family", "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        .groupBy("family", "linked", "parts", "part")
        .agg(F.collect_list(member).alias("members"))
        .select(
            F.array_min("members.node").alias("group"),
            "family",
            "linked",
            "parts",
            "members",
            F.size("members").alias("n_members"),
            F.array_min("members.size").alias("min_size"),
            F.sort_array(_union_tokens(F.col("members.tokens"))).alias("union"),
            union_prefixes("n_probed").alias("probed"),
            union_prefixes("n_indexed").alias("indexed"),
        )
    )
    discard_materialized(large_families_df)
    return matrix_df


def _locate_tokens(
    sets: pa.StructArray, union: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and union position of each token found in the sorted ``union``."""
    tokens = sets.field("tokens")
    values = tokens.flatten().to_numpy()
    set_idx = lengths_to_segment_ids(tokens.value_lengths().to_numpy())
    positions = np.minimum(np.searchsorted(union, values), len(union) - 1)
    in_union = union[positions] == values
    return set_idx[in_union], positions[in_union]


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check each pair against the Jaccard threshold, given its overlap and summed set sizes."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def _prune_queries(
    queries: pa.StructArray, union: np.ndarray, min_size: int, threshold: Fraction
) -> pa.StructArray:
    """Drop queries that cannot match a group, given its token union and minimum set size."""
    overlap = np.bincount(_locate_tokens(queries, union)[0], minlength=len(queries))
    size_sums = queries.field("size").to_numpy() + np.maximum(overlap, min_size)
    return queries.filter(_meets_jaccard_threshold(overlap, size_sums, threshold))


def _build_bitsets(sets: pa.StructArray, union: np.ndarray) -> np.ndarray:
    set_idx, positions = _locate_tokens(sets, union)
    bits = np.zeros((len(sets), len(union) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits,
        (set_idx, positions >> 6),
        np.uint64(1) << (positions & 63).astype(np.uint64),
    )
    return bits


def _match_group_members(
    queries: pa.StructArray | None,
    members: pa.StructArray,
    union: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int, int]]:
    """Match queries to members by exact Jaccard similarity; self-join if ``queries`` is None.

    Yields only the edges needed to preserve connectivity, plus each set's link counts.
    """
    is_self_join = queries is None
    nodes, sizes, copies = (
        members.field(name).to_numpy() for name in ("node", "size", "copies")
    )
    member_bits = _build_bitsets(members, union)
    roots = nodes.copy()
    link_counts = np.zeros_like(copies)
    queries, query_bits = (
        (members, member_bits)
        if is_self_join
        else (queries, _build_bitsets(queries, union))
    )
    fields = (queries.field(name).to_pylist() for name in ("node", "size", "copies"))
    for bitset, node, size, weight in zip(query_bits, *fields, strict=True):
        nonzero = np.flatnonzero(bitset)
        overlap = np.bitwise_count(member_bits[:, nonzero] & bitset[nonzero]).sum(
            axis=1, dtype=np.int64
        )
        is_match = _meets_jaccard_threshold(overlap, sizes + size, threshold) & (
            nodes != node
        )
        if matched_roots := set(roots[is_match].tolist()):
            yield from ((node, root, 0) for root in matched_roots if root != node)
            yield node, node, int(copies[is_match].sum())
            roots[np.isin(roots, list(matched_roots))] = min(matched_roots)
            link_counts[is_match] += 0 if is_self_join else weight
    yield from (
        (node, node, n) for node, n in zip(nodes, link_counts, strict=True) if n
    )


def _find_matches(
    matrix_df: DataFrame, pairs_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find matches across candidate (``asking``, ``group``) pairs and within unlinked groups."""

    def match_row(row: pa.StructScalar) -> Iterable[tuple[int, int, int]]:
        queries = row["queries"].values
        union = row["union"].values.to_numpy()
        if queries is not None:
            if not len(
                queries := _prune_queries(
                    queries, union, row["min_size"].as_py(), threshold
                )
            ):
                return ()
        return _match_group_members(queries, row["members"].values, union, threshold)

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                match for row in batch.to_struct_array() for match in match_row(row)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(matches, pa.struct(_MATCHES_SCHEMA))
            )

    queries_df = matrix_df.select(
        F.col("group").alias("asking"), F.col("members").alias("queries")
    )
    cross_group_df = pairs_df.join(queries_df, "asking").join(matrix_df, "group")
    within_group_df = matrix_df.where("NOT linked AND n_members > 1")
    candidates_df = cross_group_df.unionByName(
        within_group_df, allowMissingColumns=True
    )
    candidates_df = candidates_df.select("queries", "members", "union", "min_size")
    return stage(
        candidates_df.mapInArrow(
            verify_candidates, "node long, other long, n_links long"
        )
    )


def _find_candidate_pairs(matrix_df: DataFrame) -> DataFrame:
    """Return group pairs that share a prefix token, excluding pairs within one linked family."""
    sides_df = matrix_df.withColumn("side", F.expr("IF(linked, family, `group`)"))
    probes_df = sides_df.select(
        F.col("side").alias("a"), F.explode("probed").alias("token")
    )
    index_df = sides_df.select(
        F.col("side").alias("b"), F.explode("indexed").alias("token")
    )
    candidates_df = (
        probes_df.distinct()
        .join(index_df.distinct(), "token")
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return (
        candidates_df.join(
            sides_df.select(F.col("side").alias("a"), F.col("group").alias("asking")),
            "a",
        )
        .join(sides_df.select(F.col("side").alias("b"), "group"), "b")
        .select("asking", "group")
    )


def _link_large_families(
    large_families_df: DataFrame, threshold: Fraction, max_group_members: int
) -> tuple[DataFrame, DataFrame]:
    """Compare each part of a large family with its first part and regroup by connected component.

    A cluster of near-duplicates becomes one ``linked`` family whose parts are not compared again,
    keeping the cost linear in its size. Returns the links and the new matrix rows.
    """
    parts_df = large_families_df.select("family", F.col("group").alias("asking"))
    first_parts_df = parts_df.groupBy("family").agg(F.min("asking").alias("group"))
    pairs_df = parts_df.join(first_parts_df, "family").where("asking <> group")
    matches_df = _find_matches(
        large_families_df, pairs_df.select("asking", "group"), threshold
    )
    roots_df = connected_components(matches_df.select("node", "other"))
    discard_materialized(matches_df)
    regrouped_df = (
        large_families_df.select("family", F.inline("members"))
        .join(
            roots_df.union(roots_df.select("root", "root").distinct()), "node", "left"
        )
        .withColumns(
            {
                "family": F.coalesce("root", "family"),
                "linked": F.col("root").isNotNull(),
            }
        )
    )
    return roots_df, _build_token_group_matrix(regrouped_df, max_group_members)


def cluster_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    count_links: bool,
    max_group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return each ``node`` with its component ``root`` and, if ``count_links``, its ``n_links``.

    Each row of ``sets`` has a ``node`` id, the number of ``copies`` it represents, its ``size``,
    its potentially shared ``tokens`` (rarest first), the prefix lengths ``n_probed`` and
    ``n_indexed``, and a ``family`` partition key that similar sets tend to share.
    """
    matrix_df = _build_token_group_matrix(
        sets.withColumn("linked", F.lit(False)), max_group_members
    )
    large_families_df = matrix_df.where("parts > 1")
    link_dfs = []
    staged_dfs = [matrix_df]
    if not count_links and not large_families_df.isEmpty():
        family_links_df, regrouped_df = _link_large_families(
            large_families_df, threshold, max_group_members
        )
        matrix_df = matrix_df.where("parts = 1").union(regrouped_df)
        link_dfs.append(family_links_df)
        staged_dfs.append(regrouped_df)
    pairs_df = stage(_find_candidate_pairs(matrix_df))
    matches_df = _find_matches(matrix_df, pairs_df, threshold)
    roots_df = connected_components(
        reduce(DataFrame.union, link_dfs, matches_df.select("node", "other"))
    )
    discard_materialized(pairs_df, *link_dfs, *staged_dfs)
    clusters_df = sets.join(roots_df, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root"
    )
    if not count_links:
        return clusters_df
    degrees_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return clusters_df.join(degrees_df, "node", "left").fillna({"n_links": 0})
