"""Similarity classes, against a comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from meterhouse import session
from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm import jaccard_join, metric_join, queries
from meterhouse.llm.components import connected_components
from meterhouse.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from meterhouse.llm.metric_join import RegionSettings
from meterhouse.session import scratch_tables
from tests.checks import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    run_reference_sql,
    documents,
    apply_random_edits,
    lower_ascii,
    random_words,
    split_words,
)

SMALL_REGIONS = RegionSettings(leaf_sets=8, pivots=4, block_sets=25)


def get_shingles(text, length):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[at : at + length]) for at in starts}


def find_connected_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unsettled := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unsettled:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_similar_pairs(sets, threshold):
    return [
        (a, b)
        for (a, one), (b, other) in combinations(enumerate(sets), 2)
        if one and other and len(one & other) >= threshold * len(one | other)
    ]


def brute_force_clusters(rows, settings):
    ids = [doc_id for doc_id, _ in rows]
    sets = [get_shingles(text, settings.shingle_words) for _, text in rows]
    pairs = find_similar_pairs(sets, Fraction(str(settings.similarity)))
    pairs = [(a, b) for a, b in pairs if None not in (ids[a], ids[b])]
    links = Counter(row for pair in pairs for row in pair)
    roots = find_connected_components([(ids[a], ids[b]) for a, b in pairs])
    return Counter(
        (i, len(sets[row]), roots.get(i, i), links[row]) for row, i in enumerate(ids)
    )


@pytest.mark.parametrize(("words", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_classes_and_link_counts_equal_those_of_all_pairs(spark, words, similarity):
    rng = random.Random(words)
    hot = random_words(rng, 120)
    boilerplate = random_words(rng, 80)
    long = random_words(rng, 20_000)
    texts = [apply_random_edits(rng, hot, rng.randrange(5)) for _ in range(110)]
    texts += [boilerplate + random_words(rng, rng.randrange(25)) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(1, 9), vocabulary=3) for _ in range(60)]
    texts += [long, apply_random_edits(rng, long, 150), random_words(rng, 100)]
    for _ in range(90):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rows = list(
        zip(rng.sample(range(-99, 900), len(texts)), map(" ".join, texts), strict=True)
    )
    rows += [
        *rows[:5],
        (None, rows[0][1]),
        (rows[0][0], rows[-1][1]),
        (901, rows[1][1].upper()),
    ]
    rows += enumerate(EDGE_CASE_TEXTS * 2, start=2**62)
    settings = JaccardSettings(words, similarity, SMALL_REGIONS)
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows), settings)
    ) == brute_force_clusters(rows, settings)


def test_twins_are_compared_once_whether_or_not_they_link_with_each_other(
    spark, monkeypatch
):
    def page(name, number, stamps):
        own = [f"{name}-{number}-{stamp}" for stamp in range(stamps)]
        return " ".join([*(f"{name}{word}" for word in range(100)), *own])

    kinds = [("close", 2), ("apart", 9), ("bridged", 9)]
    texts = [
        page(name, number, stamps) for name, stamps in kinds for number in range(100)
    ]
    rows = list(enumerate([*texts, texts[0], texts[100], page("bridged", 0, 0)]))
    joined, settings = set(), JaccardSettings(1, 0.9)

    def join_and_note(leaves, *arguments):
        joined.update(collect_multiset(leaves, "set_id"))
        return metric_join.join_leaves(leaves, *arguments)

    monkeypatch.setattr(jaccard_join, "join_leaves", join_and_note)
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows), settings)
    ) == brute_force_clusters(rows, settings)
    assert len(joined) == 2


def make_near_duplicates(rng, words, edits, count):
    """Copies with words replaced from so small a vocabulary that they are no twins."""
    for _ in range(count):
        copy = list(words)
        for place in rng.sample(range(len(words)), edits):
            copy[place] = f"other{rng.randrange(30)}"
        yield " ".join(copy)


def test_near_copies_close_to_their_centre_are_linked_without_a_comparison(
    spark, monkeypatch
):
    rng = random.Random(8)
    rows = list(
        enumerate(make_near_duplicates(rng, random_words(rng, 100), edits=2, count=300))
    )
    compared = []
    settings = JaccardSettings(1, 0.9, RegionSettings(block_sets=25))

    def join_and_note(leaves, *arguments):
        compared.append(leaves.count())
        return metric_join.join_leaves(leaves, *arguments)

    monkeypatch.setattr(jaccard_join, "join_leaves", join_and_note)
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows), settings)
    ) == brute_force_clusters(rows, settings)
    assert compared == [0]


@pytest.mark.usefixtures("narrow_lanes")
def test_links_in_around_and_between_balls_count_once_when_nothing_is_broadcast(spark):
    rng = random.Random(9)
    first = random_words(rng, 100)
    centres = [first, first[4:] + random_words(rng, 4), random_words(rng, 100)]
    crowd = [(0, 25), (1, 30), (2, 30), (3, 15), (5, 10), (7, 5)]
    texts = [
        text
        for words in centres
        for kind in crowd
        for text in make_near_duplicates(rng, words, *kind)
    ]
    rows = list(zip(rng.sample(range(999), len(texts)), texts, strict=True))
    settings = JaccardSettings(1, 0.9, SMALL_REGIONS)
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows), settings)
    ) == brute_force_clusters(rows, settings)


def test_pairs_right_on_the_threshold_are_linked_whatever_their_size(spark):
    rows = []
    for size in range(10, 400, 10):
        # The words that differ are the longest, which is the worst case for the sets' heads.
        words = [f"{size}-{n}" + "x" * 30 * (n >= 0.9 * size) for n in range(size + 1)]
        for extra, stop in enumerate([size * 9 // 10, size, size + 1]):
            rows.append((size + extra, " ".join(words[:stop])))
    settings = JaccardSettings(1, 0.9)
    for kept in (1, 2):
        pairs = [row for row in rows if row[0] % 10 in (0, kept)]
        found = cluster_near_duplicates(documents(spark, pairs), settings)
        assert set(collect_multiset(found, "n_links")) == {(2 - kept,)}


def test_voronoi_regions_shrink_the_work_and_find_each_link_once(spark):
    rng = random.Random(4)
    sets = [set(range(start, start + 150)) for start in rng.sample(range(400), 300)]
    threshold = Fraction(19, 20)
    table = create_local_dataframe(
        spark,
        [(n, n, 1, sorted(each), 0, len(each), []) for n, each in enumerate(sets)],
        "set_id long, doc_id long, copies long, shingles array<long>, "
        "region long, n_shingles long, marks array<long>",
    )
    members = table.select("region", "set_id", "n_shingles", "marks")
    arguments = (
        members,
        table.select(table.columns[:4]),
        threshold,
        RegionSettings(40, 8, 50),
    )
    with scratch_tables(spark) as store:
        leaves = metric_join.split_into_leaf_regions(*arguments, store)
        sizes = collect_multiset(leaves, "region").values()
        found = (
            metric_join.join_leaves(leaves, *arguments[1:3])
            .groupBy("set_id")
            .sum("links")
        )
        links = dict(found.collect())
    assert len(sizes) > 8
    assert sum(size**2 for size in sizes) < len(sets) ** 2 / 2
    assert links == Counter(
        n for pair in find_similar_pairs(sets, threshold) for n in pair
    )


def test_components_of_chains_stars_and_loops(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(300, 400)),
        (500, 500),
        (7, 7),
    ]
    with scratch_tables(spark) as store:
        links = create_local_dataframe(spark, edges, "a long, b long")
        found = dict(connected_components(links, store).collect())
    assert found == {
        node: root
        for node, root in find_connected_components(edges).items()
        if node != root
    }


def test_one_row_of_each_class_stays_with_its_columns(spark):
    text, other = (" ".join(random_words(random.Random(seed), 100)) for seed in (6, 7))
    stay = [(1, text), (4, other), (5, None), (6, ""), (7, ""), (None, text)]
    go = [(2, text), (3, f"{text} more"), (4, other), (5, None), (3, text)]
    result = drop_near_duplicates(documents(spark, go + stay))
    assert result.dtypes == documents(spark, stay).dtypes
    assert collect_multiset(result) == collect_multiset(documents(spark, stay))


def test_an_empty_table_has_no_classes_and_a_similarity_of_zero_is_refused(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        JaccardSettings(similarity=0)


def test_the_job_matches_its_definition(spark, city_dir):
    found = collect_records(queries.jaccard_components(spark, city_dir))
    assert_same_rows(found, run_reference_sql("jaccard_components", city_dir))


def test_tables_of_shingles_are_gone_before_the_next_step_needs_the_disk(
    spark, monkeypatch
):
    tables = {}
    on_disk = {}
    as_table = session._as_table

    def noted(frame, path):
        tables[urlparse(path).path] = frame.columns
        return as_table(frame, path)

    def watched(step):
        def run(*arguments):
            result = step(*arguments)
            on_disk[step.__name__] = [
                set(tables[path]) for path in tables if Path(path).exists()
            ]
            return result

        return run

    monkeypatch.setattr(session, "_as_table", noted)
    for step in (jaccard_join._outlines, jaccard_join._links):
        monkeypatch.setattr(jaccard_join, step.__name__, watched(step))
    words = random_words(random.Random(1), 100)
    rows = [(1, " ".join(words)), (2, " ".join(words[1:]))]
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows))
    ) == brute_force_clusters(rows, JaccardSettings())
    assert not any("head" in columns for columns in on_disk["_outlines"])
    assert {"set_id", "n_shingles", "shingle", "count"} in on_disk["_outlines"]
    assert not any({"shingle", "count"} <= columns for columns in on_disk["_links"])
