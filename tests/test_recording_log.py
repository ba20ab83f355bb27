from pathlib import Path

from sigwin.sinks.recording_log import RecordingLog, AffectedRecordings


def test_large_append_limits_file_count_and_is_readable_with_small_appends(spark, out):
    log = RecordingLog(spark, out)
    large_df = spark.range(300).selectExpr(
        "string(id % 7) AS subject", "string(id) AS source_file", "0 AS version"
    )
    log.append(large_df)
    assert len(list(Path(out).rglob("*.parquet"))) <= 64
    small_df = large_df.filter("source_file = '8'").selectExpr(
        "subject", "source_file", "1 AS version"
    )
    assert log.read(AffectedRecordings.of(small_df), like=small_df).collect() == [
        ("1", "8", 0)
    ]
    log.append(small_df)
    assert sorted(
        log.read(AffectedRecordings.of(small_df), like=small_df).collect()
    ) == [("1", "8", 0), ("1", "8", 1)]
    assert (
        log.read(AffectedRecordings.of(large_df), like=small_df).count()
        == log.read(AffectedRecordings(None), like=small_df).count()
        == 301
    )
