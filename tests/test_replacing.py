"""Every job that writes its result: after a second run, readers of its one path see the second result only."""

from __future__ import annotations

import os

import pytest

from sociable.plans import jobs
from sociable.session import output_dir
from sociable.sources.sinks import current_result, replacing
from tests.conftest import data_root

#: Each job, the name of its output, and the folder in it whose lines or rows are those that the job returns.
JOBS = [
    (jobs.friend_edge_ingest, "friend_edge_ingest", "edges"),
    (jobs.trust_ranking_job, "trust_ranking", "leaderboard"),
    (jobs.graph_export_job, "graph_export", "vertex_labels"),
    (jobs.write_edge_shards, "edge_shards", ""),
    (jobs.write_circle_labels, "circle_labels", ""),
    (jobs.write_community_vertex_files, "community_vertices", ""),
    (jobs.write_community_edge_files, "community_edges", ""),
    (jobs.write_roc_lines, "roc_lines", ""),
    (jobs.most_trusted_written, "need_pay", ""),
    (jobs.trust_leaderboard_written, "leaderboard", ""),
    (jobs.split_friend_edges_written, "friend_edge_split", ""),
]


@pytest.mark.parametrize("job, name, part", JOBS, ids=[name for _, name, _ in JOBS])
def test_second_run_replaces_the_first(spark, tmp_path, job, name, part):
    """The input folder is a link that leads to other tables in the second run."""
    link, path = str(tmp_path / "tables"), output_dir(spark, name, str(tmp_path / "tables"))
    sizes, folders = [], set()
    for tables in ("sf0.01", "sf0.001"):
        new = str(tmp_path / tables)
        os.symlink(os.path.join(data_root(), tables), new)
        os.replace(new, link)
        returned = job(spark, link).count()
        folder = f"{current_result(spark, path)}/{part}"
        kind = "parquet" if any(f.endswith(".parquet") for _, _, files in os.walk(folder) for f in files) else "text"
        assert spark.read.format(kind).load(folder).count() == returned
        sizes.append(returned)
        folders.add(folder)
    assert len(folders) == 2
    # Always 50 members are paid, and these tables have no community larger than the average of all vertices.
    assert sizes[0] != sizes[1] or name in ("need_pay", "community_vertices", "community_edges")


def test_a_failed_run_replaces_nothing(spark, tmp_path):
    path = str(tmp_path / "out")
    with replacing(spark, path) as out:
        spark.range(3).write.parquet(f"{out}/rows")
    with pytest.raises(ValueError), replacing(spark, path) as out:
        spark.range(5).write.parquet(f"{out}/rows")
        raise ValueError
    assert spark.read.parquet(f"{current_result(spark, path)}/rows").count() == 3
