import random
from collections import Counter
from itertools import combinations

from ridecast.llm.components import connected_components
from ridecast.llm.jaccard_join import near_duplicate_groups
from ridecast.llm.queries import similar_documents
from ridecast.session import settings
from tests.llm.corpus import (
    row_multiset,
    apply_random_edits,
    make_df,
    lower_ascii,
    generate_text,
    split_words,
)


def reference_jaccard_join(rows, shingle_size, threshold_pct):
    doc_words = [split_words(lower_ascii(text)) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + bool(words))
        }
        for words in doc_words
    ]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0] for member in components[i] if rows[member][0] is not None
        ]
        yield doc_id, len(shingles[i]), min(member_ids, default=None), degrees[i]


def make_near_duplicate_rows():
    """Build a near-duplicate cluster, a chain with dissimilar ends, and a pair exactly at the Jaccard threshold."""
    base_text = generate_text(1, 120)
    chain_words = split_words(generate_text(2, 400))
    texts = [
        *(apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(60)),
        *[base_text] * 3,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    return list(
        zip(random.Random(3).sample(range(999), len(texts)), texts, strict=True)
    )


def test_report_matches_reference_on_edge_case_rows(spark, corpus_dir, rows):
    expected = Counter(row[:3] for row in reference_jaccard_join(rows, 3, 90))
    assert row_multiset(similar_documents(spark, corpus_dir)) == expected


def test_cluster_split_across_groups_stays_connected(spark):
    rows = make_near_duplicate_rows()
    result_df = near_duplicate_groups(
        make_df(spark, rows), group_members=5, bucket_records=3000
    )
    assert row_multiset(result_df) == Counter(
        row[:3] for row in reference_jaccard_join(rows, 5, 80)
    )


def test_link_counts_match_reference(spark):
    rows = make_near_duplicate_rows()
    result_df = near_duplicate_groups(
        make_df(spark, rows), count_links=True, group_members=7
    )
    assert row_multiset(result_df) == Counter(reference_jaccard_join(rows, 5, 80))


def test_finds_connected_components_across_partitions(spark):
    nodes = random.Random(4).sample(range(1000), 80)
    paths = nodes[:50], nodes[50:]
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)]
    random.Random(5).shuffle(edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots_df = connected_components(
            make_df(spark, edges, "a long, b long").select("a", "b")
        )
    assert row_multiset(roots_df) == Counter(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
