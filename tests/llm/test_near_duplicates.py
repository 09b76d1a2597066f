"""Test the Chosen Path similarity join against a brute-force baseline on synthetic documents."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from policymart.llm.near_duplicates import (
    ChosenPaths,
    drop_near_duplicates,
    near_duplicate_groups,
)
from policymart.llm.near_duplicates.shingles import shingle_sets
from policymart.llm.near_duplicates.sketches import minwise_tokens
from policymart.llm.near_duplicates.tiles import outsider_tiles
from policymart.sources.tables import literal_table
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_words,
    check_and_collect_texts,
    with_extra_columns,
)


def shingles(text):
    words = corpora.words(corpora.lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(texts):
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(sets[n]), labels[n], labels[n] == n, 1) for n in range(len(texts))]


def edge_case_texts():
    rng = random.Random(3)
    base = random_words(1, 120)
    shared_prefix = random_words(2, 60)
    chain = random_words(3, 200)

    def replace_random_words(count):
        positions = rng.sample(range(len(base)), count)
        return [
            f"edit{rng.random()}" if n in positions else word
            for n, word in enumerate(base)
        ]

    word_lists = [
        *(replace_random_words(n % 6) for n in range(60)),
        *(shared_prefix + random_words(100 + n, 5 + n) for n in range(30)),
        *(chain[start : start + 100] for start in range(0, 100, 10)),
        *(random_words(4, 104)[:length] for length in (104, 79)),
        *(random_words(5, 104)[:length] for length in (104, 78)),
        random_words(6, 60_000),
        random_words(6, 59_000),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\n B",
        "b a",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "paths",
    [
        ChosenPaths(),
        ChosenPaths(node_size=4, max_steps=1, block_shingles=1000, block_texts=8),
    ],
    ids=["usual", "crowded"],
)
def test_components_match_brute_force(spark, paths):
    texts = edge_case_texts()
    groups = near_duplicate_groups(
        with_extra_columns(documents(spark, enumerate(texts))), paths
    )
    assert sorted(map(tuple, groups.collect())) == brute_force_components(texts)


def test_pairs_at_threshold_collide_and_pass_sketch_filter():
    texts = [
        " ".join(random_words(n, 404)[:length])
        for n in range(500)
        for length in (404, 304)
    ]
    paths = ChosenPaths()
    tokens = minwise_tokens(*shingle_sets(pa.array(texts), 5))
    nodes = paths.first_nodes(tokens)
    sketches = tokens.astype(np.uint8)
    assert (tokens[0::2] == tokens[1::2]).mean() == pytest.approx(0.75, abs=0.005)
    assert (nodes[0::2] == nodes[1::2]).any(axis=1).all()
    assert paths.look_alike(sketches[0::2], sketches[1::2]).all()
    assert not (nodes[:-2] == nodes[2:]).any()


def test_tiles_have_bounded_size_and_cover_all_outsider_pairs(spark):
    rows = [(1, n, "", n < 30, 30, 600) for n in range(600)]
    schema = "group long, doc_id long, payload string, is_outsider boolean"
    members = literal_table(
        spark, rows, f"{schema}, outsider_weight long, group_weight long"
    )
    tiles = {}
    for tile, doc_id, _ in outsider_tiles(members, 20).collect():
        tiles.setdefault(tile, set()).add(doc_id)
    assert max(map(len, tiles.values())) < 70
    for outsider_id in range(30):
        assert (
            len(set().union(*(tile for tile in tiles.values() if outsider_id in tile)))
            == 600
        )


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(random_words(1, 80))
    other_text = " ".join(random_words(2, 80))
    expected = [
        (1, text),
        (4, other_text),
        (5, None),
        (6, None),
        (7, ""),
        (None, text),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (2, text.upper().replace("É", "é").replace("Ü", "ü")),
        (3, f"{text} x"),
    ]
    docs = with_extra_columns(documents(spark, expected + duplicates))
    assert check_and_collect_texts(drop_near_duplicates(docs), docs) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
