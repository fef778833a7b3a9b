"""Round-trip tests for bit-packed token files, covering full and partial reads."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, values
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.bit_packing import (
    PackedReader,
    PackedWriter,
    min_bit_width,
    pack,
    unpack,
)
from tillhouse.llm.token_files import read_token_files, write_token_files

TOKENS_SCHEMA = "doc_id bigint, tokens array<int>"


def test_min_bit_width_for_vocabulary_size():
    assert [min_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_matches_little_endian_integer_and_round_trips(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=131)
    packed_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes((131 * bits + 7) // 8, "little")
    assert unpack(pack(ids, bits), bits, 5, 126).tolist() == ids[5:].tolist()


@pytest.mark.parametrize("wrong", [-1, 8])
def test_pack_rejects_out_of_range_id(wrong):
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([0, wrong]), 3)


def test_reader_supports_range_reads_and_rejects_truncated_file(tmp_path):
    ids = np.random.default_rng(0).integers(2**11, size=1000)
    path = tmp_path / "ids"
    writer = PackedWriter(path.open("wb"), bits=11, block_ids=37)
    for chunk in np.array_split(ids, 7):
        writer.write(chunk)
    writer.close()
    with path.open("rb") as stream:
        reader = PackedReader(stream)
        for start, count in [(0, 1000), (36, 2), (999, 1), (1000, 0), (74, 37)]:
            assert (
                reader.read(start, count).tolist()
                == ids[start : start + count].tolist()
            )
        with pytest.raises(IndexError):
            reader.read(999, 2)
    path.write_bytes(path.read_bytes()[:-3])
    with path.open("rb") as stream, pytest.raises(
        ValueError, match="not a complete file"
    ):
        PackedReader(stream)


def test_corpus_round_trips_in_doc_id_order(spark, many_partitions, tmp_path):
    rng = random.Random(5)
    output_dir = tmp_path / "a corpus"
    token_lists = [
        [rng.randrange(600) for _ in range(rng.randrange(200))] for _ in range(300)
    ]
    rows = [
        (None, [7]),
        (-5, None),
        (-4, [1]),
        (-4, [1]),
        (-1, [9] * 20_000),
        *enumerate(token_lists),
    ]
    shuffled_df = with_conflicting_columns(
        make_df(spark, TOKENS_SCHEMA, rng.sample(rows, len(rows)))
    )
    write_token_files(
        shuffled_df,
        F.col("tokens"),
        str(output_dir),
        600,
        2,
        shard_ids=1500,
        block_ids=256,
    )

    ids_with_eos = [[*(ids or []), 2] for _, ids in rows]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    expected = [
        (row[0], start, ids) for row, start, ids in zip(rows, starts, ids_with_eos)
    ]
    shards = sorted((output_dir / "shards").iterdir())
    written_ids = []
    for shard in shards:
        with shard.open("rb") as stream:
            reader = PackedReader(stream)
            written_ids += reader.read(0, reader.count).tolist()
    assert written_ids == [token_id for ids in ids_with_eos for token_id in ids]
    assert len(shards) > 8
    assert sum(shard.stat().st_size for shard in shards) < 11 / 8 * len(written_ids)

    # An orphaned shard from a lost executor is not in the index, so reads ignore it.
    (output_dir / "shards" / "0000000-00000-lost.tok").write_bytes(b"half a shard")
    assert values(read_token_files(spark, str(output_dir))) == expected
    filtered_df = read_token_files(
        spark, str(output_dir), F.col("doc_id").isin(3, 4, 200)
    )
    assert values(filtered_df) == [row for row in expected if row[0] in (3, 4, 200)]


def test_empty_corpus_can_be_written_but_not_overwritten(spark, tmp_path):
    args = make_df(spark, TOKENS_SCHEMA, []), F.col("tokens"), str(tmp_path), 10
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
