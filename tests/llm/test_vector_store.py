import math

import numpy as np
import pytest

from musterbook.folders import VersionedFolder
from musterbook.llm.neighbours import index_vectors, nearest_neighbours
from musterbook.llm.vector_store import open_index, save_index
from musterbook.workspace import release
from tests.llm.support import table
from tests.llm.test_neighbours import VECTORS_SCHEMA, recall


def test_saved_index_survives_temp_table_cleanup_and_failed_save(
    spark, tmp_path, through_spark, monkeypatch
):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(400, 40)).tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index_dir = through_spark(tmp_path / "index")
    built_index = index_vectors(vectors_df)
    save_index(built_index, index_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedFolder, "publish", lambda *_: 1 / 0)
        save_index(
            built_index._replace(pages=built_index.pages.limit(1), probes=0), index_dir
        )
    release(built_index.pages)

    loaded_index = open_index(spark, index_dir)
    assert (loaded_index.probes, loaded_index.recall) == (
        built_index.probes,
        built_index.recall,
    )
    assert all(map(np.array_equal, loaded_index.geometry, built_index.geometry))
    exhaustive_index = loaded_index._replace(probes=len(loaded_index.geometry.centres))
    neighbours_df = nearest_neighbours(
        exhaustive_index, vectors_df.filter("vec_id % 20 = 0"), significance=math.inf
    )
    assert recall(neighbours_df, vectors, range(0, 400, 20)) == 1


def test_empty_index_round_trips_and_missing_index_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_index(spark, str(tmp_path))
    save_index(index_vectors(table(spark, [], VECTORS_SCHEMA)), str(tmp_path))
    assert nearest_neighbours(
        open_index(spark, str(tmp_path)), table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    ).isEmpty()
