"""Check that listing and opening many result files does not require a Spark task or JVM call per file."""

from unittest.mock import patch

from ringwright.sources.files import list_data_files
from ringwright.sources.text_files import read_lines


def test_listing_many_files_uses_few_jvm_calls_and_tasks(spark, tmp_path):
    file_names = sorted(f"résultat {i}.tsv" for i in range(1_000))
    sc = spark.sparkContext
    for name in [*file_names, "_SUCCESS", ".hidden"]:
        (tmp_path / name).write_text("a line\n")

    client = sc._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        paths = list_data_files(spark, str(tmp_path))
    assert paths == [f"file:{tmp_path}/{name}" for name in file_names]
    assert (
        sum(call.args[0].startswith("c\n") for call in send_command_spy.call_args_list)
        < 100
    )

    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    lines_df = read_lines(spark, paths)
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - previous_job_ids
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= 4 * sc.defaultParallelism
    )
    assert lines_df.count() == len(file_names)
