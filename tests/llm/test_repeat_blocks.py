"""Blocks of sorted rows: whole keys, in order, and of about the stated size."""

from __future__ import annotations

import pyarrow as pa

from delaycast.llm.repeats import BLOCK_BYTES, whole_groups


def test_large_batches_are_cut_between_keys():
    # Three rows a key, in batches of many times a block's size that part some keys.
    keys = [i // 3 for i in range(30_000)]
    rows = pa.table({"key": pa.array(keys, pa.int64()), "bytes": pa.array([b"x" * 300] * len(keys), pa.binary())})
    blocks = list(whole_groups(iter(rows.to_batches(max_chunksize=10_000)), "key"))
    assert [k for b in blocks for k in b["key"].to_pylist()] == keys
    assert all(b["key"][0].as_py() > a["key"][-1].as_py() for a, b in zip(blocks, blocks[1:]))
    assert max(b.nbytes for b in blocks) < 1.5 * BLOCK_BYTES


def test_a_key_larger_than_a_block_stays_whole():
    keys = [1] * 10 + [2] * 9000 + [3] * 10
    rows = pa.table({"key": pa.array(keys, pa.int64()), "bytes": pa.array([b"x" * 300] * len(keys), pa.binary())})
    blocks = [b["key"].to_pylist() for b in whole_groups(iter(rows.to_batches(max_chunksize=1000)), "key")]
    assert [k for b in blocks for k in b] == keys
    assert sum(2 in b for b in blocks) == 1


def test_no_rows():
    assert list(whole_groups(iter([]), "key")) == []
