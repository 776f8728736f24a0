"""SimHash fingerprints, edges and connected components match a brute-force all-pairs reference."""

import random
from collections import Counter

import pytest
import xxhash

from clickrank.llm import jobs
from clickrank.llm.components import EDGES_PER_BLOCK, connected_components
from clickrank.llm.simhash import link_similar_fingerprints, drop_near_duplicates
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_rows, get_query_plan, read_table_records, rows
from tests.llm.corpora import generate_text, add_clashing_columns, split_words


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[i : i + 3]), 42):064b}"
        for i in starts
    ]
    bits = ("1" if 2 * votes.count("1") > len(votes) else "0" for votes in zip(*hashes))
    return int("0" + "".join(bits), 2)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, has_edge):
    labels = {}
    for root in sorted(nodes):
        stack = [root] if labels.setdefault(root, root) == root else []
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in labels and has_edge(node, other)
            ]
            labels |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return labels


def test_components_match_all_pairs_reference(spark, corpus_dir):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in read_table_records(corpus_dir, "documents")
    }
    labels = reference_connected_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 2,
    )
    expected = [
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(jobs.group_near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_radius_and_connect_all_similar_pairs(spark, radius):
    rng = random.Random(radius)
    bits = [-(2**63), 2**62, *(2**position for position in range(4 + 4 * radius))]
    values = {sum(bit for bit in bits if rng.random() < 0.5) for _ in range(60)}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in [*values, *values]], "fingerprint long"
    )
    edges = rows(link_similar_fingerprints(fingerprints_df, radius))
    assert len(set(edges)) == len(edges)
    assert all(
        high > low and hamming_distance(high, low) <= radius for high, low in edges
    )
    components = reference_connected_components(
        values, lambda a, b: (max(a, b), min(a, b)) in edges
    )
    assert components == reference_connected_components(
        values, lambda a, b: hamming_distance(a, b) <= radius
    )


def test_variant_generation_partitions_cannot_be_coalesced(spark):
    fingerprints_df = spark.range(100).selectExpr("id % 9 AS fingerprint")
    assert "REPARTITION_BY_NUM" in get_query_plan(
        link_similar_fingerprints(fingerprints_df)
    )


@pytest.mark.parametrize("block_links", [1, 25, EDGES_PER_BLOCK])
def test_long_chain_and_large_star_each_form_one_component(spark, block_links):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(5000, leaf) for leaf in range(1000, 3000)]
    edges_df = create_local_df(spark, edges, "high long, low long")
    components_df = connected_components(edges_df, block_links=block_links)
    nodes = {node for edge in edges for node in edge}
    assert_rows(components_df, [(node, 0 if node < 40 else 1000) for node in nodes])


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(0, 500)
    other_text = generate_text(1, 500)
    input_rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, other_text),
        (None, other_text),
    ]
    input_rows += [(8, None), (7, " ")]
    docs = add_clashing_columns(
        create_local_df(spark, input_rows, "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "id"), [(3, "id"), (7, "id"), (9, "id")])


def test_dedup_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, without_broadcasts
):
    texts = [generate_text(seed, 200) for seed in range(4)]
    input_rows = [
        (1, texts[0]),
        (2, texts[0]),
        (2, texts[1]),
        (3, texts[2]),
        (3, texts[2].upper()),
    ]
    input_rows += [
        (None, texts[3]),
        (None, texts[3]),
        (None, texts[3].upper()),
        (None, texts[0]),
    ]
    deduped_df = drop_near_duplicates(
        create_local_df(spark, input_rows, "doc_id long, text string")
    )
    actual = [(doc_id, fingerprint(text)) for doc_id, text in rows(deduped_df)]
    assert Counter(actual) == Counter(zip([1, 2, 3, None], map(fingerprint, texts)))
