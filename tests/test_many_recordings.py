import uuid

from sigwin.jobs.ingestion import ingest_tree
from sigwin.sinks.reports import read_report
from tests.test_recordings import write_recording


def test_coalesces_small_recordings_into_few_tasks_and_output_files(
    spark, tmp_path, out
):
    for i in range(300):
        write_recording(tmp_path, f"tree/s{i % 3}/tracker/{i}.parquet")
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        file_stats = ingest_tree(spark, str(tmp_path / "tree"), out).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [row.n_rows for row in file_stats] == [2] * 300

    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < 50
    )
    assert (
        len(read_report(spark, out, "gaze_samples").inputFiles())
        <= sc.defaultParallelism
    )
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )
