import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import jobs
from starloom.llm.bins import best_fit_decreasing, improve_by_swaps
from starloom.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from starloom.llm.tokenization import BatchEncoder, read_tokenizer
from tests.llm.corpus import (
    as_if_huge,
    documents,
    in_order,
    make_prose,
    with_conflicting_columns,
)
from tests.support import create_dataframe, read_output_table, collect_sorted_rows


def reference_token_ids(texts, tokenizer_json=None):
    tokenizer = Tokenizer.from_str(tokenizer_json or read_tokenizer())
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(text for _, text in rows)
    ):
        token_ids = np.array([*token_ids, 2], "<u4")
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def check_and_get_sequence_lengths(packed_df):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr("starloom.llm.texts.CHUNK_BYTES", 5_000)
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = Random(1)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x00\xa0\x85 　",
        *"ab Z1.'é日😀“",
        "'s",
        "the",
        "42",
    ]
    fragments += ["<|endoftext|>", "'ll"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(4_000)
    ]
    encoder = BatchEncoder(tokenizer_json)
    for batch in (["skipped", None, *texts, ""], ["skipped", "", None], ["skipped"]):
        actual = [
            token_ids[start:end].tolist()
            for _, token_ids, offsets in encoder.encode(pa.array(batch)[1:])
            for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == reference_token_ids(batch[1:], tokenizer_json)


def test_edge_case_documents_round_trip_through_splitting_and_packing(spark):
    rows = [(n, make_prose(n, n % 5)) for n in range(150)]
    rows += [
        (7, rows[7][1]),
        (None, "no id"),
        (200, None),
        (201, " a" * 63),
        (202, " a" * 64),
    ]
    rows += [(203, make_prose(203, 5_000))]
    expected = in_order(reference_pieces(rows, 64))
    with as_if_huge(spark):
        packed_df = pack_pieces(
            tokenize_pieces(documents(spark, rows), 64, 2), 64, pool_size=50
        )
        assert (
            collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
            == expected
        )
        assert max(check_and_get_sequence_lengths(packed_df)) == 64
        sequences = assemble_sequences(packed_df).collect()
    unpacked = []
    for row in sequences:
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        unpacked += [
            (doc_id, token_ids.tobytes())
            for doc_id, token_ids in zip(row.doc_ids, pieces)
        ]
    assert Counter(unpacked) == Counter((piece[0], piece[-1]) for piece in expected)


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    pieces_df = create_dataframe(
        spark, [(4,), (4,), (8,), (9,), (0,), (None,)], "length int"
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 8)
    expected = [(0, None), (4, 0), (4, 4), (8, 0), (9, None), (None, None)]
    assert collect_sorted_rows(packed_df, "length", "offset", "row") == [
        (*row, "own row") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_pieces(documents(spark, []), 8, 2), 8).count() == 0


@pytest.mark.parametrize(
    ("start", "capacity", "fills"),
    [
        ([[6], [3]], 10, [9]),
        ([[5, 4], [5, 3]], 10, [10, 7]),
        ([[12, 3, 3], [8, 9]], 20, [20, 15]),
        ([[5, 4], [4, 3, 2], [2]], 10, [10, 10]),
    ],
    ids=["move", "one for one", "two for one", "until a bin is empty"],
)
def test_local_search_applies_each_move_type(start, capacity, fills):
    # Pad with bins that cannot be improved so the search does not stop early at the lower bound.
    bins = [[100 * size for size in items] for items in start] + [
        [100 * capacity - 99]
    ] * 30
    sizes = sum(bins, [])
    item_indices = iter(range(100))
    indexed_bins = [[next(item_indices) for _ in items] for items in bins]
    improved_bins = improve_by_swaps(indexed_bins, sizes, 100 * capacity)
    totals = [sum(sizes[item] for item in items) for items in improved_bins]
    assert (
        sorted((total // 100 for total in totals if total % 100 == 0), reverse=True)
        == fills
    )


@pytest.mark.parametrize(
    ("low", "high", "saved"), [(200, 500, 0.03), (1, 1023, 0), (1, 9, 0)]
)
def test_swaps_preserve_items_and_match_or_beat_best_fit(low, high, saved):
    sizes = np.random.default_rng(1).integers(low, high, 3_000, endpoint=True).tolist()
    n_baseline_bins = len(best_fit_decreasing(sizes, 1024))
    bins = improve_by_swaps(best_fit_decreasing(sizes, 1024), sizes, 1024)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert all(0 < sum(sizes[item] for item in items) <= 1024 for items in bins)
    assert len(bins) <= (1 - saved) * n_baseline_bins


def test_jobs_pack_sample_data_efficiently(spark, sample_dir):
    docs_pdf = read_output_table(sample_dir, "documents")
    expected_pieces = reference_pieces(list(zip(docs_pdf.doc_id, docs_pdf.text)), 1024)
    packed_df = jobs.pack_documents(spark, sample_dir)
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == in_order(
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in expected_pieces
    )
    sequence_lengths = check_and_get_sequence_lengths(packed_df)
    piece_lengths = [piece[3] for piece in actual]
    assert max(sequence_lengths) <= 1024 and len(sequence_lengths) <= len(
        best_fit_decreasing(piece_lengths, 1024)
    )
    assert jobs.build_sequences(spark, sample_dir).count() == len(sequence_lengths)
