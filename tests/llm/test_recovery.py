"""Results do not depend on anything that only an executor holds."""

import pytest

from orderloom.llm import queries


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.simhash_dedup, queries.warc_round_trip]
)
def test_results_outlive_shuffle_files_and_cached_blocks(
    cluster_like, data_folder, query
):
    result = query(cluster_like, data_folder("sf0.001"))
    before = sorted(result.collect())

    context = cluster_like.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for cached in context.getPersistentRDDs().values():
        cached.unpersist(True)
    assert sorted(result.collect()) == before
