import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cylmart.llm import queries, stream_vbyte
from cylmart.llm.arrays import lengths_to_offsets
from cylmart.llm.corpus import read_table
from cylmart.llm.token_files import read_token_files, write_token_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    build_rows_with_edge_cases,
)


def compute_expected_encodings(
    rows: list[tuple], tokenizer_path: str, end_id: int
) -> list[tuple]:
    hf_tokenizer, rows = Tokenizer.from_file(tokenizer_path), sort_rows(rows)
    encodings = [
        np.array(
            [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id],
            "<u4",
        )
        for _, text in rows
    ]
    starts = accumulate(map(len, encodings), initial=0)
    return [
        (doc_id, start, len(token_ids), token_ids.tobytes())
        for (doc_id, _), start, token_ids in zip(rows, starts, encodings)
    ]


def test_encoding_matches_stream_vbyte_format():
    control, data = stream_vbyte.encode(
        np.array([1, 256, 65536, 1 << 24, 255]), lengths_to_offsets([5])
    )
    assert control[0].as_py() == bytes([0b11100100, 0])
    assert data[0].as_py() == bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0])
    with pytest.raises(ValueError, match="do not fit"):
        stream_vbyte.decode(control, pa.array([data[0].as_py()[:-1]]), np.array([5]))


@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
@settings(deadline=None)
def test_stream_vbyte_round_trips_batches_and_single_rows(rows):
    counts = np.array(list(map(len, rows)))
    values = [value for row in rows for value in row]
    control, data = stream_vbyte.encode(
        np.array(values, np.uint32), lengths_to_offsets(counts)
    )
    assert stream_vbyte.decode(control, data, counts).tolist() == values
    assert (
        stream_vbyte.decode(control[-1:], data[-1:], counts[-1:]).tolist() == rows[-1]
    )


def test_files_preserve_token_order_and_rank_ids_by_frequency(
    spark, tokenizer, tmp_path, small_batches
):
    rows = build_rows_with_edge_cases(
        generate_text(seed, seed, "south") for seed in range(100)
    )
    expected = compute_expected_encodings(rows, tokenizer, 70_000)
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer,
        end_id=70_000,
        tokens_per_part=60_000,
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected
    doc_ids_by_part = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted((tmp_path / "parts").glob("*.parquet"))
    ]
    assert len(doc_ids_by_part) > 2
    assert sum(doc_ids_by_part, []) == [doc_id for doc_id, *_ in expected]
    token_counts = Counter(
        np.frombuffer(b"".join(ids for *_, ids in expected), "<u4").tolist()
    )
    counts_by_rank = [
        token_counts[token]
        for token in json.loads((tmp_path / "manifest.json").read_text())["id_of_rank"]
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)


def test_rows_with_same_id_are_distributed_across_part_files(
    spark, tokenizer, tmp_path
):
    rows = [(None, generate_text(seed, 50)) for seed in range(200)]
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer, end_id=0, tokens_per_part=5000
    )
    starts, counts, ids = zip(
        *collect_sorted_rows(
            read_token_files(spark, str(tmp_path)), "start", "n_tokens", "ids"
        )
    )
    assert list(starts) == list(accumulate(counts[:-1], initial=0))
    assert sorted(ids) == sorted(
        expected_ids
        for *_, expected_ids in compute_expected_encodings(rows, tokenizer, 0)
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "parts").glob("*.parquet")
        )
        < 70
    )


def test_empty_input_round_trips(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer, end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_round_trips_all_sample_documents(spark, sample_dir, tokenizer):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_encodings(rows, tokenizer, 0)
    ]
    assert collect_sorted_rows(queries.token_files(spark, sample_dir)) == expected
