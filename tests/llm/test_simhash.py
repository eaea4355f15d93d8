import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from logsilt.llm import plans, simhash
from logsilt.llm.components import component_roots
from logsilt.llm.simhash import (
    hamming_ball_edges,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from logsilt.llm.tables import Workspace
from logsilt.session import overridden
from tests.llm.corpus import (
    make_df,
    min_non_null_id,
    make_edge_case_rows,
    generate_text,
    count_row_occurrences,
    encode_utf8,
    write_tables,
)


def reference_fingerprint(text):
    words = encode_utf8(text).lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            {node: low if root == high else root for node, root in roots.items()}
            if low != high
            else roots
        )
    return roots


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def group_cluster_members(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = find_component_roots(fingerprints, brute_force_near_pairs(fingerprints, 3))
    members = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        members[roots[fingerprint]].append((doc_id, fingerprint))
    return list(members.values())


def corpus():
    words = generate_text("drifting", 400).split()
    return [
        *make_edge_case_rows(),
        *((100 + n, " ".join(words[2 * n :])) for n in range(40)),
    ]


def test_fingerprints_and_clusters_match_brute_force(spark, tmp_path):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", min_non_null_id(dict(members)))
        for members in group_cluster_members(corpus())
        for doc_id, fingerprint in members
    )
    assert (
        max(
            len({fingerprint for _, fingerprint in members})
            for members in group_cluster_members(corpus())
        )
        > 5
    )
    assert (
        count_row_occurrences(
            plans.near_copies(
                *write_tables(spark, tmp_path, documents=make_df(spark, corpus()))
            )
        )
        == expected
    )


def test_keeps_one_complete_row_per_cluster(spark):
    docs_df = make_df(spark, corpus())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert count_row_occurrences(deduped_df, "doc_id") == Counter(
        (min_non_null_id(dict(members)),) for members in group_cluster_members(corpus())
    )


@pytest.mark.parametrize("distance", range(5))
def test_hamming_ball_components_match_brute_force(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "_VARIANTS_AT_ONCE", 50_000)
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    perturbed = [
        c ^ sum(1 << bit for bit in rng.sample(range(64), distance + n % 2))
        for n, c in enumerate(centres)
    ]
    dense_cluster = [centres[2] ^ rng.getrandbits(14) << 50 for _ in range(60)]
    fingerprints = {value - 2**63 for value in (*centres, *perturbed, *dense_cluster)}
    edges = hamming_ball_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), distance
    ).collect()
    assert all(((high ^ low) % 2**64).bit_count() <= distance for high, low in edges)
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("links_at_once", [1, 50, 10_000])
def test_finds_connected_components_of_long_paths_stars_and_cycles(
    spark, links_at_once
):
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(400, 700))]
    edges += [rng.sample(range(1_000, 1_200), 2) for _ in range(150)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    batch_size_override = overridden(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(links_at_once)
    )
    with Workspace(spark) as workspace, batch_size_override:
        actual = dict(component_roots(edges_df, workspace, links_at_once).collect())
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_handles_empty_input(spark):
    assert near_duplicate_clusters(make_df(spark, [])).count() == 0
