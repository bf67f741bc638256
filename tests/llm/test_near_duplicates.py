"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunloam.llm import near_duplicates, queries
from sunloam.llm.arrays import Ragged
from sunloam.llm.bucket_pairs import find_cross_group_pairs, build_parity_bitmaps
from sunloam.llm.components import connected_components
from sunloam.llm.min_max_hash import BandingConfig, shingle_sets
from sunloam.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from sunloam.llm.prefix_filter import find_candidate_nodes
from tests.compare import assert_results_equal
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    words_of,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NUMBERS = [str(number) for number in range(1000)]

TEXTS = [
    *(
        replace_random_words(generate_text(1, 150), seed, seed % 7)
        for seed in range(80)
    ),
    *(
        f"{generate_text(2, 60)} {generate_text(seed + 100, seed)}"
        for seed in range(25)
    ),
    *(" ".join(NUMBERS[start : start + 100]) for start in range(0, 120, 8)),
    *(" ".join(NUMBERS[300 : 304 + size]) for size in (100, 80)),
    *(" ".join(NUMBERS[500 : 504 + size]) for size in (100, 79)),
    "Three Short\twords",
    "three short words",
    "three short",
    "École",
    "école",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *zip(random.Random(1).sample(range(1000), len(TEXTS)), TEXTS),
    (None, TEXTS[0]),
]


def shingles(text, width=5):
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words
    }


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.fixture(scope="module")
def groups():
    sets = [shingles(text) for _, text in ROWS]
    pairs = combinations(range(len(ROWS)), 2)
    edges = (
        (left, right) for left, right in pairs if is_similar(sets[left], sets[right])
    )
    return reference_components(range(len(ROWS)), edges)


def min_doc_id(group):
    return min((ROWS[i][0] for i in group if ROWS[i][0] is not None), default=None)


def test_groups_match_all_pairs_reference(cluttered, groups):
    expected = [
        (
            doc_id,
            len(shingles(text)),
            min_doc_id(groups[i]),
            doc_id == min_doc_id(groups[i]),
        )
        for i, (doc_id, text) in enumerate(ROWS)
    ]
    assert Counter(group_near_duplicates(cluttered(ROWS)).collect()) == Counter(
        expected
    )


def test_finds_edges_between_non_leader_nodes(frame, groups):
    class SingleBucketBanding(BandingConfig):
        def buckets(self, sets):
            return Ragged(np.zeros(len(sets), np.int64), np.arange(len(sets) + 1))

    actual = group_near_duplicates(
        frame(DOCS_SCHEMA, ROWS), SimilarityConfig(banding=SingleBucketBanding())
    ).collect()
    expected = ((doc_id, min_doc_id(groups[i])) for i, (doc_id, _) in enumerate(ROWS))
    assert Counter((row.doc_id, row.component_id) for row in actual) == Counter(
        expected
    )


def test_deduplication_keeps_one_row_per_group(cluttered, groups):
    expected = [
        next(ROWS[i] for i in group if ROWS[i][0] == min_doc_id(group))
        for group in set(map(frozenset, groups.values()))
    ]
    docs_df = cluttered(ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(cluttered):
    assert group_near_duplicates(cluttered([])).collect() == []


def test_shingle_hashing_preserves_set_and_intersection_sizes():
    hashed_sets = (
        shingle_sets(pa.array(TEXTS[-12:] + TEXTS[:12]), 5).lists().to_pylist()
    )
    raw_sets = map(shingles, TEXTS[-12:] + TEXTS[:12])
    for (left, raw_left), (right, raw_right) in combinations(
        zip(hashed_sets, raw_sets), 2
    ):
        assert (len(left), len({*left} & {*right})) == (
            len(raw_left),
            len(raw_left & raw_right),
        )


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    items = np.random.default_rng(2).integers(1 << 62, size=(4000, 4))
    left, right = (
        BandingConfig().signatures(
            Ragged(subset.ravel(), np.arange(0, subset.size + 1, 3))
        )
        for subset in (items[:, :3], items[:, 1:])
    )
    estimates = (left == right).mean(axis=0)
    assert len(left) == 2 * BandingConfig().permutations
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / len(left)


def test_banding_miss_rate_matches_prediction():
    items = np.random.default_rng(3).integers(1 << 62, size=(5000, 50))
    banding = BandingConfig(20, 5)
    left, right = (
        banding.buckets(
            Ragged(subset.ravel(), np.arange(0, subset.size + 1, 45))
        ).values
        for subset in (items[:, :45], items[:, 5:])
    )
    observed_miss_rate = (left != right).reshape(len(items), -1).all(axis=1).mean()
    assert observed_miss_rate == pytest.approx(banding.miss_rate(0.8), rel=0.25)
    assert BandingConfig().miss_rate(0.8) < 2e-7


def test_connected_components_on_path_and_star_graphs(frame):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    groups = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(frame("left long, right long", edges)).collect()
    assert dict(actual) == {
        node: min(group) for node, group in groups.items() if node != min(group)
    }


def test_prefix_filter_excludes_nodes_sharing_only_boilerplate(frame):
    boilerplate = list(range(70))
    boilerplate_rows = [
        (node, node, [*boilerplate, *range(100 * node, 100 * node + 10)])
        for node in range(1, 200)
    ]
    same_group_rows = [(node, 500, list(range(-50, 0))) for node in range(500, 600)]
    duplicate_row = 0, 0, boilerplate_rows[6][2]
    sets_df = frame(
        "node long, group long, items array<long>",
        [*boilerplate_rows, *same_group_rows, duplicate_row],
    )
    assert sorted(find_candidate_nodes(sets_df, 80).collect()) == [(0,), (7,)]


@pytest.mark.parametrize("tile", [1024, 9])
def test_tiling_and_parity_bitmaps_preserve_cross_group_edges(frame, tile):
    hashed_sets = shingle_sets(pa.array(TEXTS), 5)
    sets = list(map(shingles, TEXTS))
    bitmaps = build_parity_bitmaps(hashed_sets).binaries().to_pylist()
    get_group = lambda node: max(node, 30)
    rows = [
        (node, get_group(node), len(items), bitmaps[node], 0, [0])
        for node, items in enumerate(sets)
    ]
    schema = "node long, group long, size int, parity binary, bucket long, buckets array<long>"
    assignments_df = frame(schema, rows)
    members_df = assignments_df.drop("group", "bucket")
    pairs_df = find_cross_group_pairs(
        assignments_df.select("bucket", "node", "group"), members_df, 80, 20, tile
    )
    cross_group_pairs = {
        pair
        for pair in combinations(range(len(sets)), 2)
        if len(set(map(get_group, pair))) > 1
    }
    edges = {
        (left, right)
        for left, right in cross_group_pairs
        if is_similar(sets[left], sets[right])
    }
    assert edges <= (pairs := set(pairs_df.collect())) <= cross_group_pairs and len(
        pairs
    ) < 1.5 * len(edges)


@pytest.mark.parametrize("split", [False, True])
def test_templated_texts_require_few_exact_comparisons(
    spark, monkeypatch, tmp_path, split
):
    slots = np.random.default_rng(1).integers(4, size=(1500, 20))
    slots[:100, 5:] = slots[100:200, 5:]
    texts = [
        " ".join(
            f"w{i}" if i % 10 != 5 else f"s{i}v{slot_values[i // 10]}"
            for i in range(200)
        )
        for slot_values in slots
    ]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    sets = [shingles(text, 4) for text in texts]
    pair_counts = []
    original_confirmed = near_duplicates._confirmed
    candidate_pairs = np.argwhere(
        np.triu((slots[:, None] != slots).sum(axis=2) < 9, 1)
    ).tolist()
    edges = [
        (left, right)
        for left, right in candidate_pairs
        if is_similar(sets[left], sets[right])
    ]
    groups = reference_components(range(len(texts)), edges)

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    if split:
        result_df = group_near_duplicates(
            spark.createDataFrame(docs), SimilarityConfig(4, crowd=60)
        )
    else:
        result_df = queries.near_duplicate_groups(spark, str(tmp_path))
    components = dict(result_df.select("doc_id", "component_id").collect())
    assert components == {doc_id: min(group) for doc_id, group in groups.items()}
    assert sum(pair_counts) < 3 * len(edges)


def test_query_matches_reference_sql(spark, tables, stated):
    expected = stated("near_duplicate_groups", tables)
    assert_results_equal(queries.near_duplicate_groups(spark, tables), expected)
