"""What a turn of the ranking moves: one short number for each node that a block gives to."""

from __future__ import annotations

import pyarrow as pa

from quarry.operators.link_rank import _links_in, _packed, _shared

BLOCK = 1 << 16


def test_a_block_sends_four_bytes_for_each_node_that_it_links_to():
    # Nodes 0 and 2 of block 0 lead to two nodes of block 1 and to one of block 3; node 1 has no links.
    last = 3 * BLOCK + BLOCK - 1
    rows = [(0, BLOCK + 5), (2, last), (2, BLOCK + 5), (0, last), (0, BLOCK + 7), (2, BLOCK + 7)]
    packed = _packed(pa.table({"source": [s for s, _ in rows], "target": [t for _, t in rows]}))
    assert packed["target_block"].to_pylist() == [1, 3]
    assert packed["sharing"].to_pylist() == [2, 2]
    shared = _shared(packed, pa.table({"block": [0], "ranks": [[0.375, 0.25, 0.75]]}))
    assert shared["shares"].type == pa.list_(pa.float32())
    assert shared.to_pylist() == [
        {"block": 1, "source_block": 0, "shares": [0.375, 0.375]},
        {"block": 3, "source_block": 0, "shares": [0.375]},
        {"block": 0, "source_block": -1, "shares": [0.375, -0.25, 0.75]},
    ]
    into = packed.select(["targets", "counts"]).append_column("block", packed["target_block"])
    assert _links_in(into.slice(0, 1))["links_in"].to_pylist() == [[0, 0, 0, 0, 0, 2, 0, 2]]
    assert _links_in(into.slice(1, 1))["links_in"].to_pylist()[0][-1] == 2
