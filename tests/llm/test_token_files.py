"""Test that token files round-trip losslessly, preserve order and are encoded compactly."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from creditloom.llm import queries
from creditloom.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from creditloom.sources.tables import local_table, read_table
from tests.llm.corpora import reference_token_ids, load_reference_tokenizer
from tests.support import collect_tuples


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def write(spark, rows, output_dir) -> None:
    df = local_table(
        spark, [(*row, "own") for row in rows], "doc_id long, ids binary, start string"
    )
    write_token_files(df.repartition(3), str(output_dir))


def test_lengths_and_data_are_separate_streams():
    values = np.array([255, 256, 65_536, 2**32 - 1, 0, 65_535, 2**24, 2**24 - 1], "<u4")
    control, data = encode_values(values)
    assert control.tolist() == [0b11_10_01_00, 0b10_11_01_00]
    assert data[:6].tolist() == [255, 0, 1, 0, 0, 1] and len(data) == 20
    assert decode_values(control, data).tolist() == values.tolist()


def test_every_control_byte_round_trips():
    rng = np.random.default_rng(1)
    shifts = 8 * rng.integers(4, size=40_000)
    values = (rng.integers(2**32, size=40_000) >> shifts).astype("<u4")
    control, data = encode_values(values)
    assert len(set(control)) == 256 and np.array_equal(
        decode_values(control, data), values
    )


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    long_doc_tokens = np.random.default_rng(2).integers(200_000, size=300_001)
    sorted_rows = [
        (None, as_bytes([9])),
        (-4, None),
        (0, b""),
        (3, as_bytes([70_000] * 1000)),
        (5, as_bytes([1, 2])),
        (5, as_bytes([1, 2])),
        (5, as_bytes([0, 0, 0])),
        *[(doc_id, as_bytes(range(doc_id % 7))) for doc_id in range(10, 400)],
        (2**62, as_bytes(long_doc_tokens)),
        (2**62 + 1, as_bytes([4])),
    ]
    write(spark, sorted_rows[::-1], tmp_path)
    offsets = accumulate([len(ids or b"") // 4 for _, ids in sorted_rows], initial=0)
    result_df = read_token_files(spark, str(tmp_path)).orderBy("doc_id", "start")
    assert collect_tuples(result_df.select("doc_id", "start", "ids")) == [
        (doc_id, offset, ids or b"")
        for (doc_id, ids), offset in zip(sorted_rows, offsets)
    ]

    files = (tmp_path / "documents").glob("shard=*/part-*")
    files = sorted(files, key=lambda path: int(path.parent.name.removeprefix("shard=")))
    stored_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert len(files) > 4 and [row["doc_id"] for row in stored_rows] == [
        row[0] for row in sorted_rows
    ]
    assert (stored_rows[3]["control"], stored_rows[3]["data"]) == (
        bytes(250),
        bytes(1000),
    )


@pytest.mark.parametrize("placeholder", [None, -1])
def test_null_or_placeholder_ids_do_not_skew_shards(spark, tmp_path, placeholder):
    sorted_rows = [(placeholder, as_bytes(range(size))) for size in range(1, 1000)]
    sorted_rows += [(doc_id, as_bytes([1])) for doc_id in range(1000)]
    write(spark, sorted_rows[::-1], tmp_path)
    result_df = read_token_files(spark, str(tmp_path))
    assert (
        collect_tuples(result_df.orderBy("start").select("doc_id", "ids"))
        == sorted_rows
    )
    assert (
        max(size for _, size in collect_tuples(result_df.groupBy("shard").count()))
        < 300
    )


def test_empty_table_round_trips_but_uncommitted_output_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write(spark, [], tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_tokenizer(spark, small_dir):
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    expected = []
    offset = 0
    for row in read_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = reference_token_ids(tokenizer, row.text, 2)
        expected.append((row.doc_id, offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert sorted(collect_tuples(queries.token_files(spark, small_dir))) == expected
