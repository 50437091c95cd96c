"""The dense search replicates a query once per shard and still probes few clusters."""

import numpy as np
import pyarrow as pa

from seealso.operators import dense_search
from seealso.operators.dense import to_matrix, normalize_rows
from tests.support import rows


def test_query_is_replicated_once_per_shard_and_probes_few_clusters(spark, monkeypatch):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(20, 8)), 30, axis=0) + rng.normal(
        0, 0.2, (600, 8)
    )
    points = normalize_rows(points)
    probe_tables = []
    original_lay_out = dense_search._lay_out
    monkeypatch.setattr(dense_search, "TILE_SIDE", 300)
    monkeypatch.setattr(
        dense_search,
        "_lay_out",
        lambda *args: probe_tables.append(args[0].toArrow()) or original_lay_out(*args),
    )
    vectors_df = spark.createDataFrame(
        pa.table({"id": range(600), "values": points.tolist()})
    )
    actual = rows(
        dense_search.nearest_by_dot_product(vectors_df, 5).select(
            "query", "rank", "target"
        )
    )
    expected = np.argsort(-points @ points.T, axis=1)[:, 1:6]
    assert [target for _, _, target in actual] == expected.ravel().tolist()

    assert (
        max(
            len(shards)
            for probes in probe_tables
            for shards in probes["shards"].to_pylist()
        )
        <= 2
    )
    cluster_masks = [
        np.unpackbits(to_matrix(probes["clusters"]).view(np.uint8))
        for probes in probe_tables
    ]
    assert np.concatenate(cluster_masks).sum() < 0.2 * 600 * 48
