"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from ringwright.plans.statements import expand_subqueries
from ringwright.sources.tables import KEYS, read_table
from ringwright.streaming import jobs
from ringwright.streaming.inbox import read_table_stream, read_text_stream
from ringwright.streaming.sinks import KeyedTable
from tests.exported import id_list_inputs
from tests.support import (
    assert_matches_sql,
    to_multiset,
    session_setting,
    read_table_rows,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


def delete_last_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash after that batch's output was written."""
    commits_dir = Path(job_dir, "checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def replay_with_restart(spark, data, table_name, build_job, tmp_path):
    """Stream a table's rows in random order as three single-file micro-batches, simulating a crash after the second."""
    table = pq.read_table(f"{data}/{table_name}.parquet")
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    shuffled_indices = Random(1).sample(range(len(table)), len(table))
    input_dir.mkdir()
    for parts in ([0, 1], [2]):
        for part in parts:
            pq.write_table(
                table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
            )
        job = build_job(
            read_table_stream(spark, str(input_dir), table_name, files_per_batch=1),
            job_dir,
        )
        job.catch_up()
        delete_last_commit(job_dir)
    return to_multiset(job.result())


def group_by_key(rows, n_key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:n_key_columns]].append(row[n_key_columns:])
    return groups.items()


def test_id_queue(spark, awkward_data, tmp_path):
    def build_job(lines, job_dir):
        return jobs.id_queue(lines, read_table(spark, awkward_data, "samples"), job_dir)

    expected = Counter(
        (sample_id, structure)
        for sample_id, structure, _ in id_list_inputs(awkward_data)
    )
    assert replay_with_restart(
        spark, awkward_data, "id_list_lines", build_job, tmp_path
    ) == to_multiset((*k, n) for k, n in expected.items())


def test_fragment_counts(spark, awkward_data, tmp_path):
    rows = read_table_rows(
        awkward_data, "loaded_fragments", "source", "fragment_h4", "id", "created"
    )
    expected = [
        (
            *key,
            len({record_id for record_id, _ in group}),
            len(group),
            max(created for _, created in group),
        )
        for key, group in group_by_key(rows, 2)
        if key[1] is not None
    ]
    assert replay_with_restart(
        spark, awkward_data, "loaded_fragments", jobs.fragment_counts, tmp_path
    ) == to_multiset(expected)


def test_load_progress(spark, awkward_data, tmp_path):
    loaded_rows = read_table_rows(
        awkward_data, "loaded_fragments", "source", "created", "fragment_h4", *KEYS
    )
    rows = [
        (
            source,
            created.replace(second=0, microsecond=0),
            keys == [None] * 5,
            fragment is None,
        )
        for source, created, fragment, *keys in loaded_rows
    ]
    expected = [
        (
            *key,
            len(group),
            sum(failed for failed, _ in group),
            group.count((False, True)),
        )
        for key, group in group_by_key(rows, 2)
    ]
    assert replay_with_restart(
        spark, awkward_data, "loaded_fragments", jobs.load_progress, tmp_path
    ) == to_multiset(expected)


def test_parent_register(spark, awkward_data, tmp_path):
    rows = read_table_rows(
        awkward_data, "loaded_fragments", "h4", "created", "source", "id", "h5"
    )
    expected = [
        (key, *min(row[:3] for row in group), len({row[3] for row in group} - {None}))
        for (key,), group in group_by_key(rows, 1)
        if key is not None
    ]
    assert replay_with_restart(
        spark, awkward_data, "loaded_fragments", jobs.parent_register, tmp_path
    ) == to_multiset(expected)


def test_every_result_file_is_loaded_exactly_once(spark, given_data, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    files = list(
        group_by_key(
            sorted(
                read_table_rows(
                    given_data, "result_lines", "file_name", "line_no", "line_text"
                )
            ),
            1,
        )
    )
    for file_batch in (files[1::2], files[::2]):
        for (file_name,), lines in file_batch:
            (input_dir / file_name).write_text(
                "".join(f"{text}\n" for _, text in lines), encoding="utf-8-sig"
            )
        job = jobs.result_file_load(read_text_stream(spark, str(input_dir)), job_dir)
        job.catch_up()
        delete_last_commit(job_dir)

    select_clause = "SELECT id, h1, h2, h3, h4, h5, fragment_h4, fragment_smiles, 'INBOX' AS source, file_name AS batch_file"
    loaded_df = job.result().filter("created IS NOT NULL").drop("created")
    assert_matches_sql(
        loaded_df, given_data, expand_subqueries(select_clause + " FROM ${good_lines}")
    )
    malformed_sql = """SELECT file_name AS batch_file, line_text
        FROM result_lines JOIN ${result_line_parse} USING (file_name, line_no) WHERE shape = 'malformed'"""
    assert_matches_sql(
        jobs.read_malformed_lines(spark, job_dir),
        given_data,
        expand_subqueries(malformed_sql),
    )


def test_keyed_table_reads_from_latest_snapshot_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    def build_updates(batch_id):
        return spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id} AS version"
        )

    table = KeyedTable(
        spark, str(tmp_path), build_updates(0).schema, ["id"], snapshot_every=2
    )
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(build_updates(batch_id), batch_id)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()

    assert to_multiset(table.read()) == to_multiset(
        [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    )
    assert {Path(path).parent.name[-1] for path in table.read().inputFiles()} == {
        "2",
        "3",
    }
