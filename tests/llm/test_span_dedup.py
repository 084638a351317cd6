import re
from random import Random
from unittest.mock import Mock

import pytest

from starloom.llm import jobs, span_dedup
from starloom.llm.sentences import SpanSettings
from starloom.llm.span_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm.corpus import (
    as_if_huge,
    documents,
    in_order,
    make_prose,
    sentences,
    make_words,
)
from tests.support import get_physical_plan, read_output_table, collect_sorted_rows


def reference_deduplicate_spans(docs):
    """Yield each text without previously seen sentence spans that meet the length threshold."""
    seen_spans = set()
    for doc in docs:
        removed_indices = set()
        for start in range(len(doc)):
            for end in range(start + 1, len(doc) + 1):
                span = tuple(doc[start:end])
                n_words = len(" ".join(span).split())
                if n_words >= 50 or n_words >= 30 and len(span) >= 3:
                    if span in seen_spans:
                        removed_indices.update(range(start, end))
                    seen_spans.add(span)
        yield " ".join(
            sentence for n, sentence in enumerate(doc) if n not in removed_indices
        )


def get_deduplicated_texts(spark, texts, settings=SpanSettings()):
    deduplicated_df = remove_repeated_spans(
        documents(spark, list(enumerate(texts))), settings
    )
    return [text for _, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_removals_match_brute_force_regardless_of_partitioning(spark, n_partitions):
    rng = Random(1)
    passages = [sentences(seed, 2 + seed, shortest=1, longest=40) for seed in range(8)]

    def sample_excerpt():
        passage = rng.choice(passages)
        return passage[rng.randint(0, 1) :] + sentences(rng.random(), rng.randint(0, 2))

    docs = [sample_excerpt() + sample_excerpt() for _ in range(60)] + [passages[5]] * 30
    rows = [(n, " ".join(doc)) for n, doc in enumerate(docs)]
    with as_if_huge(spark):
        shuffled_df = documents(spark, rng.sample(rows, len(rows))).repartition(
            n_partitions
        )
        actual = collect_sorted_rows(
            remove_repeated_spans(shuffled_df), "doc_id", "text", "removed_chars"
        )
    rows_with_expected = zip(rows, reference_deduplicate_spans(docs))
    assert actual == [
        (n, expected, len(text) - len(expected))
        for (n, text), expected in rows_with_expected
    ]


def test_removes_duplicate_passage_and_preserves_surrounding_layout(spark):
    passage = make_prose(1, 8)
    texts = [
        f" {passage}\n",
        f"in the middle {passage} of a sentence",
        "Title\n\n" + passage.replace(" ", "  ") + " Next  line.\n\nLast.",
        "Yes. No. Maybe. Yes. No. Maybe.  ",
    ]
    expected = [
        texts[0],
        "in the middle of a sentence",
        "Title\nNext  line.\n\nLast.",
        texts[3],
    ]
    assert get_deduplicated_texts(spark, texts) == expected
    strict_split_texts = get_deduplicated_texts(
        spark, texts, SpanSettings(split_at_capitals=False)
    )
    assert strict_split_texts[1] == f"in the middle {sentences(1, 1)[0]} of a sentence"


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_removes_short_span_shared_by_many_distinct_texts(spark, n_partitions):
    # All three snippets are synthetic test data.
    common_span = "Sign up. It is free. Join now."
    rare_span = "Yes. No. Maybe."
    entity_name = "Big Blue Sky Club"
    threshold = SpanSettings().common_texts
    doc_ids = [*range(threshold - 1), None]
    rows = [(doc_id, f"own{doc_id}. {common_span} more{doc_id}") for doc_id in doc_ids]
    unchanged_rows = [
        rows[0],
        *(
            (100 + n, f"a{n % (threshold - 1)}. {rare_span}")
            for n in range(3 * threshold)
        ),
    ]
    unchanged_rows += [
        (200 + n, f"b{n} met the {entity_name} at c{n}") for n in range(threshold)
    ]
    with as_if_huge(spark):
        docs_df = documents(spark, rows + unchanged_rows).repartition(n_partitions)
        actual = collect_sorted_rows(remove_repeated_spans(docs_df), "doc_id", "text")
    trimmed_rows = [(doc_id, f"own{doc_id}. more{doc_id}") for doc_id in doc_ids[1:]]
    assert actual == in_order([rows[0], *trimmed_rows, *unchanged_rows])


def test_removes_most_of_unpunctuated_duplicate_passage(spark):
    passage, prefix, suffix = (" ".join(make_words(seed, 120)) for seed in range(3))
    first, second = get_deduplicated_texts(
        spark, [passage, f"{prefix} {passage} {suffix}"]
    )
    assert first == passage
    assert (
        second.startswith(prefix)
        and second.endswith(suffix)
        and len(second.split()) < 270
    )


@pytest.mark.parametrize("longest", [6, 25, 60, 400])
def test_trims_fifty_word_duplicate_at_any_offset(spark, longest):
    source_words = " ".join(
        sentences(longest, 2_000, shortest=1, longest=longest)
    ).split()
    excerpts = [source_words[start : start + 50] for start in range(0, 5_000, 50)]
    unique_docs = [
        [f"own{n}x{position}" for position in range(40)] for n in range(len(excerpts))
    ]
    texts_with_excerpts = [
        " ".join(words[:20] + excerpt + words[20:])
        for words, excerpt in zip(unique_docs, excerpts)
    ]
    first_text, *trimmed_texts = get_deduplicated_texts(
        spark, [" ".join(source_words), *texts_with_excerpts]
    )
    assert first_text == " ".join(source_words)
    for unique_words, tokens in zip(
        unique_docs, map(str.split, trimmed_texts), strict=True
    ):
        assert tokens[:20] + tokens[-20:] == unique_words and len(tokens) <= 60


def test_spans_do_not_cross_document_boundaries(spark):
    passage = make_words(1, 70)
    texts = [" ".join(passage), " ".join(passage[:45]), " ".join(passage[45:])]
    single_partition_df = documents(spark, list(enumerate(texts))).coalesce(1)
    assert collect_sorted_rows(
        remove_repeated_spans(single_partition_df), "doc_id", "text"
    ) == list(enumerate(texts))


@pytest.mark.parametrize("n_partitions", [1, 3])
def test_merges_overlapping_spans_without_sorting_documents(spark, n_partitions):
    a = make_prose(1, 40)
    b = make_prose(2, 40)
    unique_text = make_prose(3, 1)
    rows = list(enumerate([f"{a} {b}", f"{a} {b}", f"{a} {unique_text} {b}"]))
    with as_if_huge(spark):
        docs_df = documents(spark, rows).repartitionByRange(n_partitions, "doc_id")
        actual = collect_sorted_rows(
            find_repeated_spans(docs_df), "doc_id", "starts", "ends"
        )
        assert "Sort" not in get_physical_plan(remove_repeated_spans(docs_df))
    ends = [len(text) for _, text in rows]
    assert actual == [
        (1, [0], [ends[1]]),
        (2, [0, ends[2] - len(b)], [len(a), ends[2]]),
    ]


def test_preserves_columns_on_edge_case_rows(spark):
    a = make_prose(1, 8)
    b = make_prose(2, 8)
    long_text = make_prose(3, 20_000)
    rows = [
        (1, a),
        (1, a),
        (1, b),
        (None, a),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, f"{long_text} {b}"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeated_spans(docs_df)
    assert deduplicated_df.dtypes == [*docs_df.dtypes, ("removed_chars", "bigint")]
    expected = [*rows[:3], (None, ""), *rows[4:7], (5, long_text)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "span") == in_order(
        (*r, "own span") for r in expected
    )


def test_empty_input_and_null_or_empty_texts_are_unchanged(spark):
    assert get_deduplicated_texts(spark, []) == []
    assert get_deduplicated_texts(spark, [None, ""]) == [None, ""]


def test_job_removes_long_duplicate_spans_and_preserves_unique_texts(spark, sample_dir):
    docs_pdf = read_output_table(sample_dir, "documents").sort_values("doc_id")
    deduplicated_texts = dict(
        collect_sorted_rows(
            jobs.cut_repeated_passages(spark, sample_dir), "doc_id", "text"
        )
    )

    def get_ngrams(text, size):
        tokens = re.findall(r"\S+", text, re.ASCII)
        return {tuple(tokens[n : n + size]) for n in range(len(tokens) - size + 1)}

    seen_input_ngrams = set()
    seen_output_ngrams = set()
    for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text):
        ngrams = get_ngrams(text, 30)
        if len(ngrams) == len(text.split()) - 29 and ngrams.isdisjoint(
            seen_input_ngrams
        ):
            assert deduplicated_texts[doc_id] == text
        assert get_ngrams(deduplicated_texts[doc_id], 50).isdisjoint(seen_output_ngrams)
        seen_input_ngrams |= ngrams
        seen_output_ngrams |= get_ngrams(deduplicated_texts[doc_id], 50)
    assert "" in deduplicated_texts.values()


@pytest.mark.parametrize("cells, most_joined", [(1 << 20, 70), (1, 300)])
def test_texts_without_duplicate_spans_skip_join(
    spark, cells, most_joined, monkeypatch
):
    join_spy = Mock(wraps=span_dedup.join_decisions)
    monkeypatch.setattr(span_dedup, "join_decisions", join_spy)
    monkeypatch.setattr("starloom.llm.documents.MAX_FILTER_CELLS", cells)
    texts = [make_prose(n, 8) for n in range(240)]
    with as_if_huge(spark):
        assert (
            get_deduplicated_texts(spark, texts + [texts[1]] * 60) == texts + [""] * 60
        )
    assert 60 <= join_spy.call_args.args[0].count() <= most_joined
