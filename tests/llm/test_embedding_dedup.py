from collections import Counter

import numpy as np
import pytest

from eventlens.llm import embedding_dedup
from eventlens.llm.embedding_dedup import near_duplicates
from eventlens.llm.lattice import LatticeHash, nearest_points, neighbour_steps
from tests.llm.corpus import to_multiset, compute_component_ids, table

HASHING = LatticeHash(min_cosine=0.98)
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine
) -> np.ndarray:
    """Return random unit vectors with exactly this ``cosine`` similarity to ``unit_vectors``."""
    direction = rng.normal(size=unit_vectors.shape)
    direction = normalize_vectors(
        direction - unit_vectors * np.vecdot(direction, unit_vectors)[:, None]
    )
    return cosine * unit_vectors + np.sqrt(1 - np.square(cosine)) * direction


def cells_collide(cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
    return ((cells_a == cells_b[..., :1]) | (cells_b == cells_a[..., :1])).any(
        axis=(-1, -2)
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    steps = neighbour_steps()
    nearest = nearest_points(points)
    assert (
        len(np.unique(steps, axis=0)) == 240
        and (np.square(steps).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ steps.T).max() <= 1


@pytest.mark.parametrize("dimension", [16, 64, 768])
def test_pairs_at_threshold_collide_and_random_pairs_rarely_do(dimension):
    rng = np.random.default_rng(dimension)
    vectors = normalize_vectors(rng.normal(size=(2000, dimension)))
    cells = HASHING.cells(vectors)
    assert (
        cells_collide(cells, HASHING.cells(rotate_to_cosine(rng, vectors, 0.98))).mean()
        > 0.98
    )
    assert cells_collide(cells[1:], cells[:-1]).mean() < 0.02


def test_candidates_grow_subquadratically_with_high_recall():
    rng = np.random.default_rng(0)
    vectors = rotate_to_cosine(rng, normalize_vectors(np.ones((3000, 64))), 0.7**0.5)
    counts, bin_edges = np.histogram(np.vecdot(vectors[1:], vectors[:-1]), 20)
    n_candidates = []
    for n_vectors in (10_000, 160_000):
        hashing = HASHING.refined_for(bin_edges[1:], counts / counts.sum() * n_vectors)
        cells = hashing.cells(vectors)
        assert (
            cells_collide(
                cells, hashing.cells(rotate_to_cosine(rng, vectors, 0.98))
            ).mean()
            > 0.98
        )
        n_candidates.append(
            cells_collide(cells[:150, None], cells[150:]).mean() * n_vectors**2
        )
    assert n_candidates[1] < 6**2 * n_candidates[0]


def test_hash_is_refined_for_highly_similar_vectors(spark, monkeypatch):
    def spy_cell_links(
        placed, nodes, hashing, shard_rows, cell_links=embedding_dedup._cell_links
    ):
        used_hashes.append(hashing)
        return cell_links(placed, nodes, hashing, shard_rows)

    used_hashes, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(embedding_dedup, "_cell_links", spy_cell_links)
    vectors = rotate_to_cosine(rng, normalize_vectors(np.ones((3000, 64))), 0.85**0.5)
    rows = [
        *enumerate(
            np.vstack([vectors, rotate_to_cosine(rng, vectors[:500], 0.981)]).tolist()
        )
    ]
    n_links = to_multiset(
        near_duplicates(table(spark, VECTOR_SCHEMA, rows), HASHING), "n_links"
    )
    assert (
        used_hashes[0].n_blocks > HASHING.n_blocks
        and 970 < n_links[1,] <= 1000
        and len(n_links) == 2
    )


def test_links_match_brute_force(spark, no_broadcasts, monkeypatch):
    # With this margin, no vector is close enough to be assigned to a clique.
    monkeypatch.setattr(embedding_dedup, "_ROUNDING_MARGIN", 1)
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(300, 64)))
    borderline = rotate_to_cosine(
        rng, base_vectors[:200], rng.uniform(0.975, 0.99, (200, 1))
    )
    cluster = rotate_to_cosine(
        rng, base_vectors[[0] * 200], rng.uniform(0.985, 0.999, (200, 1))
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.989))
    vectors = np.vstack([base_vectors, borderline, cluster, *chain, cluster[[0] * 100]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.random(len(vectors)) < 0.1

    is_similar = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(is_similar, False)
    cells = HASHING.cells(vectors)
    is_linked = is_similar & cells_collide(cells[:, None], cells)
    assert is_linked.sum() > 0.99 * is_similar.sum()

    rows = [*zip(ids, vectors.tolist(), labels.astype(int).tolist())]
    actual = near_duplicates(
        table(spark, VECTOR_SCHEMA, rows), HASHING, within="label", shard_rows=16
    )
    components = compute_component_ids(ids, np.argwhere(is_linked))
    expected = zip(
        ids, is_linked.sum(axis=1).tolist(), components, np.equal(ids, components)
    )
    assert to_multiset(actual, *RESULT_COLUMNS) == Counter(expected)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def spy_into_tiles(entries, into_tiles=embedding_dedup.into_tiles):
        tile_row_counts.append((tiles := into_tiles(entries)).count())
        return tiles

    tile_row_counts = []
    rng = np.random.default_rng(1)
    monkeypatch.setattr(embedding_dedup, "into_tiles", spy_into_tiles)
    centres = normalize_vectors(rng.normal(size=(500, 64)))
    clusters = rotate_to_cosine(rng, centres[[0] * 4000 + [1] * 500], 0.999)
    vectors = np.vstack(
        [centres, clusters, rotate_to_cosine(rng, centres[[0] * 10], 0.994)]
    )
    is_similar = (vectors @ vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)

    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual = near_duplicates(table(spark, VECTOR_SCHEMA, rows), HASHING, shard_rows=32)
    components = [*range(500), *[0] * 4000, *[1] * 500, *[0] * 10]
    expected = zip(range(len(vectors)), is_similar.sum(axis=1).tolist(), components)
    assert to_multiset(actual, "vec_id", "n_links", "component_id") == Counter(expected)
    assert tile_row_counts[0] < 40 * len(vectors)


def test_invalid_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid * 2, start=100)]
    rows += [(50, [1.0, 2.0], None), (51, [1.0, 2.0], None), (52, [1.0, 2.0], 2)]
    rows += [(53, [1.0, 2.0, 0.0], 1), (54, [-1.0, -2.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(7, [1.0, 2.0], 1)] * 2 + [
        (None, [1e-300, 2e-300], 1),
        (9, [1e300, 2e300], 1),
    ]
    expected += [(7, 3, 7, True)] * 2 + [(None, 3, 7, False), (9, 3, 7, False)]
    actual = near_duplicates(table(spark, VECTOR_SCHEMA, rows), HASHING, within="label")
    assert to_multiset(actual, *RESULT_COLUMNS) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(table(spark, VECTOR_SCHEMA, []), HASHING).count() == 0
