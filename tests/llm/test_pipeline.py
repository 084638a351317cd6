import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom import cli
from starloom.llm import jobs, stages
from starloom.sources.workspace import materialize
from tests.llm.corpus import documents, make_prose, with_conflicting_columns, make_words
from tests.llm.test_packing import check_and_get_sequence_lengths
from tests.llm.test_quality import make_spam
from tests.support import get_physical_plan, collect_sorted_rows

ITEM = make_prose(900, 3)
PASSAGE = make_prose(901, 8)
CLEAN_DOCS = {n: make_prose(n, 6 + n % 20) for n in range(120)}
SPAM_DOCS = {n: make_spam(n) for n in range(200, 260)}
# Synthetic defects: duplicates of clean documents, a shared passage and an edited benchmark item.
DUPLICATE_DOCS = {300: CLEAN_DOCS[3], 301: CLEAN_DOCS[19].replace(". ", ".  ", 1)}
SHARED_PASSAGE_DOCS = {
    310: f"{make_prose(310, 9)} {PASSAGE}",
    311: f"{make_prose(311, 9)} {PASSAGE} {make_prose(312, 2)}",
}
CONTAMINATED_DOCS = {
    320: f"{make_prose(320, 9)} {ITEM.replace(ITEM.split()[6], 'changed')}"
}


def write_corpus(data_dir, texts, labels):
    tables = {
        "documents": {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
            "n_chars": pa.array(map(len, texts.values()), pa.int64()),
        },
        "labels": {
            "doc_id": pa.array(labels, pa.int64()),
            "quality": pa.array(labels.values(), pa.int32()),
        },
        "benchmark": {"item_id": [1, 2], "text": [ITEM, " ".join(make_words(902, 20))]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    labels = dict.fromkeys(CLEAN_DOCS, 1) | dict.fromkeys(SPAM_DOCS, 0)
    data_dir = write_corpus(
        tmp_path,
        CLEAN_DOCS
        | SPAM_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS,
        labels,
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    *filtered_dfs, packed_df = run_stages(spark, docs_df, data_dir).values()

    trimmed_docs = SHARED_PASSAGE_DOCS | {
        311: f"{make_prose(311, 9)} {make_prose(312, 2)}"
    }
    expected = [
        CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS,
    ]
    expected += [
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs,
    ]
    for filtered_df, texts in zip(filtered_dfs, expected, strict=True):
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(filtered_df, "doc_id", "text", "n_chars") == [
            (*r, len(r[1])) for r in texts.items()
        ]
    assert {row.doc_id for row in packed_df.collect()} == set(expected[-1])
    assert max(check_and_get_sequence_lengths(packed_df)) <= 1024


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[1]),
        (3, CLEAN_DOCS[1]),
        (None, CLEAN_DOCS[2]),
        (None, None),
    ]
    docs_df = documents(spark, [*rows, (4, make_prose(4_000, 10_000))])
    *_, filtered_df, packed_df = run_stages(
        spark, docs_df, write_corpus(tmp_path, {}, {1: None})
    ).values()
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (3,), (4,), (None,)]
    assert collect_sorted_rows(packed_df.filter("doc_id = 1"), "piece", "length") == [
        (0, 1)
    ]


def test_span_removal_udf_is_evaluated_once(spark, tmp_path):
    deduplicated_df = stages.cut_repeats(
        spark, documents(spark, SHARED_PASSAGE_DOCS.items()), str(tmp_path)
    )
    assert get_physical_plan(deduplicated_df).count("ArrowEvalPython") == 1


def test_job_runs_from_cli(spark, sample_dir, out_dir):
    arguments = [
        "cut_repeated_passages",
        sample_dir,
        "--min-words",
        "20",
        "--save",
        out_dir,
    ]
    assert cli.main(arguments, spark, [jobs]) == 0
    assert spark.read.parquet(out_dir).columns == ["doc_id", "text", "removed_chars"]


@pytest.mark.parametrize(
    "texts", [{}, {7: CLEAN_DOCS[7], 8: CLEAN_DOCS[7], **CONTAMINATED_DOCS}]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts, {}))
    assert collect_sorted_rows(packed_df, "doc_id", "piece", "offset") == (
        [(7, 0, 0)] if texts else []
    )
