"""Targets of corpus sources against sharing by hand, and rates over two margins."""

import random

import pytest

from tillroll.llm.source_mix import balanced_rates, source_targets


def shared_by_hand(sizes, weights, cap):
    targets, left, waiting = {s: 0.0 for s in sizes}, float(sum(sizes.values())), {s for s in sizes if sizes[s]}
    while waiting:
        share = left / sum(weights[s] for s in waiting)
        full = {s for s in waiting if share * weights[s] > cap * sizes[s]}
        for s in full or waiting:
            targets[s] = min(float(cap * sizes[s]), share * weights[s])
        left -= sum(targets[s] for s in full)
        waiting = waiting - full if full else set()
    return targets


@pytest.mark.parametrize("count,spread", [(1, 1), (4, 1), (7, 3), (5_000, 6)])
def test_sources_share_by_weight_up_to_their_limit(spark, count, spread):
    dice = random.Random(count)
    sizes = {f"é{i}" if i % 2 else f"Z{i}": int(10 ** dice.uniform(0, spread)) for i in range(count)} | {None: 40, "": 0}
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    expected = shared_by_hand(sizes, {s: 1 + i % 3 for i, s in enumerate(order)}, 3)
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"), (1, 2, 3), 3).collect()
    assert {r["source"]: r["number"] for r in found} == {s: i + 1 for i, s in enumerate(order)}
    assert {r["source"]: r["target"] for r in found} == pytest.approx(expected)


def test_rates_meet_the_targets_of_two_margins(spark):
    cells = [("a", "x", 100, 90.0, 120.0), ("a", "y", 50, 90.0, 80.0), ("b", "x", 30, 110.0, 120.0), ("b", "y", 60, 110.0, 80.0)]
    found = balanced_rates(spark.createDataFrame(
        cells, "source string, lang string, cell_size long, target_source double, target_lang double"), ["source", "lang"]).collect()
    for margin in ("source", "lang"):
        for value in {r[margin] for r in found}:
            rows = [r for r in found if r[margin] == value]
            assert sum(r["rate"] * r["cell_size"] for r in rows) == pytest.approx(rows[0][f"target_{margin}"], rel=1e-6)
