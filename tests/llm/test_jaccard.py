import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shutterkeep.llm import signature_groups, specs
from shutterkeep.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from shutterkeep.llm.partenum import compute_signatures
from shutterkeep.llm.queries import near_duplicate_components
from shutterkeep.llm.shingles import ShingleSets
from tests.support import collect_sorted_rows


def make_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force(texts, threshold=Fraction(3, 4), width=5):
    """Return all similar pairs, plus each document's shingle count and connected component."""
    sets = [make_shingles(text, width) for text in texts]
    edges = {
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }
    labels = list(range(len(texts)))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return edges, [
        (doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts(seed):
    """Generate edited and truncated copies, a chain of overlapping texts and a shared prefix."""
    rng = random.Random(seed)

    def random_words(size):
        return [f"w{rng.randrange(10**6)}" for _ in range(size)]

    def make_variant(base):
        copy = base[: len(base) - rng.choice([0, 0, rng.randrange(len(base) // 3 + 1)])]
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(["the", *random_words(1)])
        return copy

    bases = [random_words(size) for size in (6, 12, 36, 68, 130)]
    passage = random_words(55)
    chain = random_words(200)
    texts = [make_variant(base) for base in bases for _ in range(25)]
    texts += [make_variant(bases[-1]) for _ in range(120)] + [bases[2]] * 40
    texts += [passage + random_words(rng.randrange(40)) for _ in range(50)]
    texts += [chain[start : start + 60] for start in range(0, 140, 7)]
    texts += [random_words(rng.randrange(90)) for _ in range(40)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def make_docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(9, 10), Fraction(1)]),
    st.floats(0, 1),
    st.sampled_from([64, 60, 20]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_selected_signature(
    n_common, threshold, split, bits, seed
):
    rng = np.random.default_rng(seed)
    n_different = int(n_common / threshold) - n_common
    n_left_only = round(n_different * split)
    # With few bits, all hashes land in the first partitions, so empty signatures are required.
    hashes = rng.integers(1, 2**bits, n_common + n_different, np.uint64)
    left = hashes[: n_left_only + n_common]
    right = hashes[n_left_only:]
    sets = ShingleSets(np.concatenate([left, right]), np.array([len(left), len(right)]))
    signatures = compute_signatures(sets, threshold)
    posted = signatures.posted()
    _, inverse, frequencies = np.unique(signatures.values[posted], False, True, True)
    counts = np.ones(posted.shape, np.int64)
    counts[posted] = (frequencies + rng.integers(0, 3, len(frequencies)))[inverse]
    selected = signatures.rarest(counts)
    values = signatures.values[selected]
    set_indices = signatures.owners_of(selected)
    assert set(values[set_indices == 0]) & set(values[set_indices == 1])


@pytest.mark.parametrize(
    ("threshold", "width", "tile_weight"),
    [
        (Fraction(3, 4), 5, 500_000),
        (Fraction(3, 4), 5, 6000),
        (Fraction(1, 2), 2, 20_000),
    ],
)
def test_components_match_brute_force(
    stressed, monkeypatch, threshold, width, tile_weight
):
    monkeypatch.setattr(signature_groups, "SHINGLES_PER_SHARD", 5000)
    monkeypatch.setattr(signature_groups, "SHINGLES_PER_HOME", 4000)
    monkeypatch.setattr(signature_groups, "MAX_CROWDED", 100)
    texts = make_near_duplicate_texts(tile_weight)
    result = jaccard_components(
        make_docs_df(stressed, texts), float(threshold), width, tile_weight=tile_weight
    )
    assert collect_sorted_rows(result) == brute_force(texts, threshold, width)[1]


def test_pairs_and_membership_cover_all_similar_pairs(spark):
    texts = make_near_duplicate_texts(7)
    members, pairs = jaccard_pairs(make_docs_df(spark, texts), tile_weight=9000)
    representatives = dict(collect_sorted_rows(members, "doc_id", "representative_id"))
    edges = (
        sorted((representatives[left], representatives[right]))
        for left, right in brute_force(texts)[0]
    )
    sets = [make_shingles(text, 5) for text in texts]
    assert collect_sorted_rows(pairs) == sorted(
        {
            (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            for a, b in edges
            if a != b
        }
    )
    assert all(
        sets[doc_id] == sets[rep_id] for doc_id, rep_id in representatives.items()
    )


def test_shared_passage_produces_no_candidates(spark):
    passage = " ".join(f"shared{n}" for n in range(60))
    texts = [
        f"{passage} " + " ".join(f"{doc_id}x{n}" for n in range(150))
        for doc_id in range(200)
    ]
    docs = make_docs_df(spark, texts)
    config = signature_groups.SimilarityConfig(5, Fraction(3, 4))
    profiles = signature_groups.profile_sets(docs, config)
    assert signature_groups.find_candidates(docs, profiles, config).isEmpty()


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = [None, "", " \n", " \n", "One two", "one\x0bTWO ", "one\xa0two", "É", "é"]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g x y",
        long_text,
        long_text[9:],
    ]
    expected = brute_force(texts)[1]
    assert [label for *_, label in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
        11,
        12,
        12,
    ]
    assert (
        collect_sorted_rows(jaccard_components(make_docs_df(spark, texts))) == expected
    )
    assert jaccard_components(make_docs_df(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(stressed):
    rows = [
        (-3, "copy"),
        (1, "Copy"),
        (2, "twice"),
        (2, "twice"),
        (None, "copy"),
        (4, None),
    ]
    docs = stressed.createDataFrame(
        [(*row, 7, 8, 9) for row in rows],
        "doc_id long, text string, id int, row int, component_id int",
    )
    expected = [(None, "copy"), (-3, "copy"), (2, "twice"), (4, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, 7, 8, 9) for row in expected
    ]


def test_sample_matches_reference_sql(assert_matches_sql):
    assert_matches_sql(near_duplicate_components, specs.NEAR_DUPLICATE_COMPONENTS)
