"""Hard negatives against a plain search of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import hard_negatives


def brute_force(rows, anchors):
    found = set()
    rows = {k: (label, np.array(v, object)) for k, label, v in rows if label is not None and v}
    for own in anchors & rows.keys():
        label, vector = rows[own]
        scored = sorted((-int(v @ vector), k, other) for k, (other, v) in rows.items() if k != own and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found |= {(own, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(near, 1)}
    return found


def test_equals_a_plain_search(spark, monkeypatch):
    """Odd rows: no label, no vector, another width, ties and repeated rows."""
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 50)
    random = np.random.default_rng(4)
    rows = [(k, int(k % 3), random.integers(-9, 10, 20).tolist()) for k in range(230)]
    rows += [(230, None, rows[0][2]), (231, 1, None), (232, 1, []), (235, 0, [1, 2]), (236, 1, [3, 4]), (240, 0, [5, 6]), (237, 2, rows[10][2]), (250, 9, rows[10][2])]
    table = spark.createDataFrame([*rows, rows[5], rows[7]], "vec_id long, label int, levels array<long>").withColumn("rank", F.lit("x")).repartition(4)
    found = hard_negatives.mine_hard_negatives(table.where("size(levels) > 0"), F.col("vec_id") % 5 == 0).collect()
    expected = brute_force(rows, set(range(0, 300, 5)))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 300
    assert hard_negatives.mine_hard_negatives(table.where("false"), F.lit(True)).isEmpty()


def test_anchors_reach_all_tiles_without_a_broadcast(spark, capsys):
    tiles = hard_negatives.to_tiles(spark.range(9).selectExpr("id as vec_id", "id % 2 as label", "array(id) as levels", "cast(array() as array<bigint>) as positives"), 3)
    found = hard_negatives.match_tiles(tiles, tiles, 3, lambda own, label, chosen, ids, labels, scores: ((own, int(k)) for k in ids), ["own", "other"])
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(tuple(r) for r in found.collect()) == [(own, other) for own in range(9) for other in range(9)]


def test_products_are_exact():
    random = np.random.default_rng(4)
    for shape, width in (((70, 90), 33), ((1, 5), 3), ((64, 64), 64), ((40, 0), 7)):
        a, b = (random.integers(-(1 << 28), 1 << 28, (n, width)) for n in shape)
        assert (hard_negatives.products(a, b) == a @ b.T).all()
    large = np.array([[1 << 40, 1]])
    assert hard_negatives.products(large, np.array([[1, 1 << 61]])).tolist() == [[(1 << 40) + (1 << 61)]]
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives.products(large, large)


def test_levels(spark):
    odd = [[0.5, -0.001], None, [], [None, 1.0], [float("nan")], [float("inf")]]
    table = spark.createDataFrame([(v,) for v in odd], "v array<double>")
    assert [r[0] for r in table.select(hard_negatives.to_levels(F.col("v"))).collect()] == [[128, -1], None, None, None, None, None]
