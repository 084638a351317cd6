from collections import defaultdict
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import jobs
from starloom.llm.components import label_components
from starloom.llm.simhash import CoveringCode, drop_near_duplicates, simhash_groups
from starloom.llm.tiles import replicate_to_tiles
from tests.llm.corpus import (
    as_if_huge,
    documents,
    in_order,
    min_reachable_ids,
    make_words,
)
from tests.support import create_dataframe, read_output_table, collect_sorted_rows


def reference_fingerprint(text, shingle_size=3):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    hashes = [
        xxhash.xxh64(b" ".join(tokens[n : n + shingle_size]), seed=42).intdigest()
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    doc_ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = min_reachable_ids(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return in_order(zip(doc_ids, fingerprints, component_ids))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_groups_match_brute_force_on_edge_case_rows(spark):
    base_words = make_words(1, 400)
    edited_texts = [
        " ".join([*base_words[:n], "edit", *base_words[n + 1 :]])
        for n in range(0, 400, 7)
    ]
    rows = [
        *enumerate(edited_texts, 100),
        *[(n, "one  SAME\ttext\nhere") for n in range(200, 290)],
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Word"),
            (5, "two words"),
            (6, "ÉÉ\xa0é x"),
        ],
        *[
            (7, "repeated row here"),
            (7, "repeated row here"),
            (7, "same id, other text"),
        ],
        *[
            (None, "no id at all"),
            (None, edited_texts[0]),
            (-(2**63), " ".join(make_words(2, 70_000))),
        ],
    ]
    with as_if_huge(spark):
        groups_df = simhash_groups(documents(spark, rows))
    actual = collect_sorted_rows(groups_df, "doc_id", "fingerprint", "component_id")
    assert in_order(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == reference_groups(rows)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs_pdf = read_output_table(sample_dir, "documents")
    expected = reference_groups(list(zip(docs_pdf.doc_id, docs_pdf.text)))
    actual = collect_sorted_rows(jobs.group_near_duplicates(spark, sample_dir))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in expected
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_every_hamming_neighbor_probes_a_home_anchor(spark, distance):
    rng = Random(distance)
    base_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    pairs = [
        (a, a ^ sum(1 << bit for bit in rng.sample(range(64), distance)))
        for a in base_fingerprints
    ]
    nodes_df = create_dataframe(
        spark,
        [(to_signed_int64(fingerprint),) for fingerprint in set(sum(pairs, ()))],
        "node bigint",
    )
    code = CoveringCode(distance)
    home_anchors = defaultdict(set)
    probed_anchors = defaultdict(set)
    for node, anchor, is_home in code.place(nodes_df).collect():
        probed_anchors[node].add(anchor)
        if is_home:
            home_anchors[node].add(anchor)
    assert all(
        home_anchors[to_signed_int64(a)] & probed_anchors[to_signed_int64(b)]
        for a, b in pairs
    )
    assert {len(anchors) for anchors in home_anchors.values()} == {code.parts}
    # A 32-bit part has 529 bit strings within Hamming distance 2, and one in 32 is an anchor.
    assert sum(map(len, probed_anchors.values())) < 1.05 * 529 / 32 * code.parts * len(
        probed_anchors
    )


def test_tiles_have_bounded_size_and_join_each_pair_once(spark):
    assignments_df = spark.range(150).selectExpr(
        "id AS node", "id < 140 AS cell", "id % 3 = 0 AS is_home"
    )
    tiled_df = replicate_to_tiles(assignments_df, ("cell",), 20)
    probes_df = tiled_df.filter("is_probe").alias("p")
    residents_df = tiled_df.filter("is_resident").alias("r")
    expected = [
        (a, b) for a in range(150) for b in range(0, 150, 3) if (a < 140) == (b < 140)
    ]
    assert (
        collect_sorted_rows(
            probes_df.join(residents_df, ["cell", "tile"]), "p.node", "r.node"
        )
        == expected
    )
    assert tiled_df.groupBy("cell", "tile").count().agg(F.max("count")).first()[0] < 60


def test_labels_chain_and_star_components_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.components.LINKS_PER_BLOCK", 60)
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(400, n) for n in range(300, 400)]
        + [(7, 7)]
    )
    edges = create_dataframe(
        spark, Random(1).sample(edges, len(edges)), "a bigint, b bigint"
    ).repartition(8)
    nodes_df = spark.range(402).selectExpr("id AS node", "1000 - id AS first_id")
    expected = [701] * 300 + [600] * 101 + [599]
    assert collect_sorted_rows(
        label_components(nodes_df, edges), "node", "component_id"
    ) == [*enumerate(expected)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c, d = (" ".join(make_words(seed, 50)) for seed in range(4))
    rows = [(5, a), (3, a.upper()), (None, a), (8, b), (8, b), (9, None), (10, "")]
    docs_df = documents(spark, [*rows, (None, c), (None, c), (8, d)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(3, a.upper()), (8, b), (8, d), (9, None), (None, c)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "node") == in_order(
        (*r, "own node") for r in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_negative_max_distance():
    with pytest.raises(ValueError, match="max_distance"):
        CoveringCode(-1)
