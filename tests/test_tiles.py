"""Sums over the partners of keys, on pairs built here."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from marquee.operators.tiles import pair_tiles


def test_partner_sums_read_packed_pairs(spark):
    """User 7 rated every movie and movie -3 was rated by every user; large ids don't fit 32 bits."""
    rng = np.random.default_rng(11)
    users, items = [7, *range(2**40, 2**40 + 300)], [-3, *range(100, 180)]
    pairs = {(u, i): float(rng.integers(1, 6)) for u in users for i in items if u == 7 or i == -3 or rng.random() < 0.5}
    tiles = pair_tiles(spark.createDataFrame([(*k, v) for k, v in pairs.items()], "u long, i int, v double"), "u", "i", "v", len(pairs))
    stored = tiles.rows.select("partner").collect()
    assert len(stored) <= tiles.blocks**2 and sum(len(r["partner"]) for r in stored) == 4 * len(pairs)
    for side, (key, other) in enumerate((("u", "i"), ("i", "u"))):
        numbers = {k: float(rng.normal()) for k in (items, users)[side]}
        expected = defaultdict(lambda: [0, 0.0, 0.0])
        for pair, value in pairs.items():
            for at, more in enumerate((1, value, numbers[pair[1 - side]])):
                expected[pair[side]][at] += more
        sums = tiles.partner_sums(key, spark.createDataFrame([*numbers.items()], f"{other} long, number double"), "number")
        found = {r[key]: [r["n"], r["total"], r["sum"]] for r in tiles.totals(key).join(sums, key).collect()}
        assert found.keys() == expected.keys()
        assert all(np.allclose(found[k], expected[k]) for k in found)
