"""How blocks of vectors meet: each pair once, without a broadcast of all copies."""

import numpy as np
from pyspark.sql import functions as F

from panelkit.llm import exact_search, vectors


def test_queries_reach_all_blocks_without_a_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 20)
    monkeypatch.setattr(vectors, "MOST_SLOTS", 3)
    matrix = np.random.default_rng(5).integers(-9, 10, (200, 6))
    table = spark.createDataFrame([(k, v) for k, v in enumerate(matrix.astype(float).tolist())], "vec_id long, embedding array<double>")
    found = exact_search.exact_top_k(table.where(F.col("vec_id") % 4 == 0), table, 5, whole=True)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    expected = set()
    for own in range(0, 200, 4):
        best = sorted((-int(matrix[own] @ v), k) for k, v in enumerate(matrix) if k != own)[:5]
        expected |= {(own, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
