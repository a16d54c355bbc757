"""The command-line runner resolves a job by module path and passes parameters."""

from __future__ import annotations

from gridiron.__main__ import main


def test_runs_a_job_and_writes(spark, small, scratch):
    main(["plans.leaderboards.top_players_by_total", small, "table=qb_game_logs", "yard_column=passing_yards",
          "stat=td_passes", "n=3", "--write", f"{scratch}/out"])
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert len(rows) == 3 and rows[0]["total"] >= rows[-1]["total"]


def test_cluster_tables_read_an_existing_labelling(spark, small, scratch):
    from gridiron.plans.clusters import cluster_members_table, cluster_profiles_table, qb_performance_clusters

    labelled = qb_performance_clusters(spark, small, out=scratch, with_elbow=False)
    profiles = cluster_profiles_table(spark, small, labelled_from=scratch).collect()
    assert sum(r.games for r in profiles) == labelled.count()
    members = cluster_members_table(spark, small, labelled_from=scratch).collect()
    assert sum(r.games for r in members) == labelled.count()
