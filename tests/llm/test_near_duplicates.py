"""Which fingerprints are linked, and which document of a group stays."""

import numpy as np
import pytest

from tripcast.config import work_dir
from tripcast.llm.simhash import drop_near_duplicates, fingerprint_links


def test_one_document_of_each_group_stays_whatever_its_id(documents):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a"), "x"), (None, text("b"), "x"), (None, text("b"), "x"), (1, text("c"), "x"), (1, text("d"), "x"),
            (2, text("d"), "x"), (None, text("d"), "x"), (3, None, "x")]
    kept = sorted((r.text or "", r.doc_id or 0) for r in drop_near_duplicates(documents(rows)).collect())
    assert kept == sorted([("", 3), (text("a"), 0), (text("b"), 0), (text("c"), 1), (text("d"), 1)])


@pytest.mark.parametrize("radius", [0, 1, 2, 5])
def test_links_join_exactly_the_fingerprints_within_the_radius(spark, radius):
    rng = np.random.default_rng(3)
    loose = rng.integers(0, 2**64, 300, np.uint64)
    # Half of the values agree in their lower 40 bits and fill several tiles.
    crowded = (rng.integers(0, 2**24, 2500, np.uint64) << np.uint64(40)) | np.uint64(12345)
    flips = np.uint64(1) << rng.integers(0, 64, (600, radius + 1), np.uint64)
    near = np.concatenate([loose, crowded[:300]]) ^ np.bitwise_xor.reduce(flips, axis=1)
    values = np.unique(np.concatenate([loose, crowded, near, np.array([0, 1, 2**63, 2**64 - 1], np.uint64)]))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    work_dir(spark)
    found = fingerprint_links(prints, radius).toPandas().to_numpy().view(np.uint64).reshape(-1, 2)
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= radius, 1))
    group = lambda links: [min(c) for c in components(len(values), links.tolist())]
    assert group(np.searchsorted(values, found)) == group(close)


def components(nodes, links):
    """The component of each node, by merging sets."""
    own = [{i} for i in range(nodes)]
    for a, b in links:
        if own[a] is not own[b]:
            small, large = sorted((own[a], own[b]), key=len)
            large |= small
            for node in small:
                own[node] = large
    return own
