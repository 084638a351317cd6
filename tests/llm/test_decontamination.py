import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm import jobs
from starloom.llm.decontamination import (
    SeedSettings,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpus import (
    as_if_huge,
    documents,
    in_order,
    with_conflicting_columns,
    make_words,
)
from tests.support import create_dataframe, read_output_table, collect_sorted_rows


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "item_id bigint, text string")
    )


def hash_words(text):
    return np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", (text or "").casefold())]
    )


def reference_overlaps(docs, items):
    """Find overlaps by brute force, comparing every benchmark n-gram at every document offset."""
    matches_by_span = {}
    for doc_id, text in set(docs):
        doc_hashes = hash_words(text)
        for item_id, item_text in items:
            item_hashes = hash_words(item_text)
            ngram_size = min(len(item_hashes), 13)
            if not 8 <= ngram_size <= len(doc_hashes):
                continue
            for ngram in sliding_window_view(item_hashes, ngram_size):
                distances = (sliding_window_view(doc_hashes, ngram_size) != ngram).sum(
                    axis=1
                )
                for offset in np.flatnonzero(
                    distances <= (2 if ngram_size == 13 else 0)
                ).tolist():
                    key = doc_id, text, offset, offset + ngram_size
                    matches_by_span.setdefault(key, []).append(
                        (item_id, distances[offset])
                    )
    return in_order(
        (key[0], *key[2:], *map(min, zip(*matches)))
        for key, matches in matches_by_span.items()
    )


def test_overlaps_match_brute_force_on_edge_cases(spark):
    item = make_words(1, 13)
    long_item = make_words(2, 30)
    short_item = make_words(3, 9)

    def substitute_words(*positions):
        return " ".join(
            "other" if n in positions else word for n, word in enumerate(item)
        )

    texts = [
        f"before {substitute_words(*positions)} after"
        for positions in combinations(range(13), 2)
    ]
    texts += [
        substitute_words(1, 6, 11),
        substitute_words(),
        " ".join(item[:7]),
        " ".join(item[7:]),
        None,
        "",
    ]
    texts += [
        " ".join(item[:12]),
        "“" + ",\n".join(long_item[5:25]).upper() + "”",
        "a b c",
    ]
    texts += [
        " ".join([*make_words(4, 30_000), *long_item]),
        "x " + " ".join(short_item),
        " ".join(short_item[:8]),
    ]
    docs = [*enumerate(texts), (None, substitute_words(3)), (0, texts[0])]
    items = [
        (5, item),
        (4, item),
        (6, long_item),
        (6, long_item),
        (7, short_item),
        (8, "a b c".split()),
    ]
    items = [
        *((item_id, " ".join(words)) for item_id, words in items),
        (9, None),
        (10, ""),
    ]
    with as_if_huge(spark):
        overlaps_df = find_overlaps(
            documents(spark, docs), make_benchmark_df(spark, items)
        ).drop("text_hash")
    expected = reference_overlaps(docs, items)
    assert collect_sorted_rows(overlaps_df) == expected
    assert {row[0] for row in expected} == {*range(78), 79, 85, 87, 88, None}


def test_drops_only_contaminated_rows(spark):
    item = "Ärger " + " ".join(make_words(1, 9))
    rows = [
        (1, item.upper()),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(None, item)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (2, None),
        (2, None),
        (None, "clean"),
    ]
    flags = collect_sorted_rows(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "contaminated"
    )
    assert flags == [
        (1, False),
        (1, True),
        (2, False),
        (2, False),
        (None, False),
        (None, True),
    ]


def test_empty_inputs_have_no_overlaps(spark):
    rows = [(1, " ".join(make_words(1, 20)))]
    assert (
        drop_contaminated(documents(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )
    assert (
        flag_contaminated(documents(spark, []), make_benchmark_df(spark, rows)).count()
        == 0
    )


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedSettings(substitutions=3)
    with pytest.raises(ValueError, match="start and end"):
        SeedSettings(masks=("0111",))


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs_pdf, benchmark_pdf = (
        read_output_table(sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = reference_overlaps(
        zip(docs_pdf.doc_id, docs_pdf.text),
        list(zip(benchmark_pdf.item_id, benchmark_pdf.text)),
    )
    flags_pdf = jobs.flag_benchmark_overlaps(spark, sample_dir).toPandas()
    assert (
        len(flags_pdf) == len(docs_pdf)
        and flags_pdf.n_overlaps.sum() == len(expected) > 0
    )
    assert set(flags_pdf.doc_id[flags_pdf.contaminated]) == {row[0] for row in expected}
