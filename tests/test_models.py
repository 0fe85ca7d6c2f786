"""Evaluate the ML jobs against held-out labels, synthetic patterns and brute-force results."""

from collections import Counter, defaultdict
from hashlib import md5
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import when

from ringwright.operators.fragment_sets import Holdings
from ringwright.plans.models import activity
from ringwright.plans.models.families import Centres, library_clusters
from ringwright.sources.tables import read_table
from tests.support import (
    to_multiset,
    read_fragment_sets,
    make_loaded_rows,
    read_table_rows,
    write_tables,
)


def held_out(struc_id):
    return md5(struc_id.encode()).hexdigest()[-1] in "0123"


def auc(scores, labels):
    positives, negatives = (
        np.array([scores[struc_id] for struc_id in labels if labels[struc_id] == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def mean_hit_rates(fragment_sets, train_labels):
    """Return a baseline score for each ID: the mean smoothed hit rate of its fragments."""
    tested_counts = Counter(
        key for struc_id in train_labels for key in fragment_sets[struc_id]
    )
    hit_counts = Counter(
        key
        for struc_id in train_labels
        if train_labels[struc_id]
        for key in fragment_sets[struc_id]
    )
    prior = 5 * mean(train_labels.values())
    return {
        struc_id: mean(
            (hit_counts[key] + prior) / (tested_counts[key] + 5) for key in keys
        )
        for struc_id, keys in fragment_sets.items()
    }


def test_activity_model_reports_correct_held_out_auc_above_threshold(
    spark, larger_data, tmp_path
):
    fragment_sets = read_fragment_sets(larger_data)
    scores = defaultdict(dict)
    labels = defaultdict(dict)
    for row in activity.activity_model(spark, larger_data, str(tmp_path)).collect():
        scores[row.assay_id][row.id] = row.score
    for struc_id, assay_id, active in read_table_rows(
        larger_data, "assay_labels", "id", "assay_id", "active"
    ):
        if struc_id in fragment_sets and active in (0, 1):
            labels[assay_id][struc_id] = max(active, labels[assay_id].get(struc_id, 0))

    report = (
        spark.read.parquet(f"{tmp_path}/held_out_auc")
        .filter("least(n_active, n_inactive) >= 50")
        .collect()
    )
    assert report
    for row in report:
        held_out_labels = {
            struc_id: active
            for struc_id, active in labels[row.assay_id].items()
            if held_out(struc_id)
        }
        train_labels = {
            struc_id: active
            for struc_id, active in labels[row.assay_id].items()
            if not held_out(struc_id)
        }
        assert row.auc == pytest.approx(auc(scores[row.assay_id], held_out_labels))
        assert row.auc > max(
            0.6,
            auc(mean_hit_rates(fragment_sets, train_labels), held_out_labels) - 0.02,
        )


def test_activity_scores_depend_only_on_fragments_and_training_labels(
    spark, awkward_data, tmp_path, monkeypatch
):
    fragment_sets = read_fragment_sets(awkward_data)
    fragments_df, labels_df = (
        read_table(spark, awkward_data, name)
        for name in ("loaded_fragments", "assay_labels")
    )
    rows = activity.activity_model(spark, awkward_data, str(tmp_path)).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (assay_id, struc_id, held_out(struc_id))
        for assay_id in range(1, 6)
        for struc_id in fragment_sets
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert len(
        {(row.assay_id, fragment_sets[row.id], row.score) for row in rows}
    ) == 5 * len(set(fragment_sets.values()))

    flipped_df = labels_df.withColumn(
        "active",
        when(activity.is_held_out(), 1 - labels_df.active).otherwise(labels_df.active),
    )
    assert to_multiset(
        activity.activity_model(
            spark, {"loaded_fragments": fragments_df, "assay_labels": flipped_df}
        )
    ) == to_multiset(rows)

    monkeypatch.setattr(activity, "ASSAYS_PER_PASS", 2)
    rescored_df = activity.ActivityModel.load(spark, str(tmp_path)).score(
        Holdings.of(fragments_df)
    )
    assert to_multiset(rescored_df) == to_multiset(
        (row.assay_id, row.id, row.score) for row in rows
    )


def assert_cluster_quality(cluster_by_id, fragment_sets):
    fragment_counts = Counter(key for keys in fragment_sets.values() for key in keys)
    points = np.array(
        [[key in keys for key in fragment_counts] for keys in fragment_sets.values()],
        float,
    )

    def compute_squared_distances(labels):
        unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
        distances = np.stack(
            [
                ((points - points[labels == label].mean(0)) ** 2).sum(1)
                for label in unique_labels
            ],
            1,
        )
        return distances[np.arange(len(points)), cluster_indices], distances.min(1)

    top_fragment = min(fragment_counts, key=lambda key: (-fragment_counts[key], key))
    assigned_distances, nearest_distances = compute_squared_distances(
        np.array([cluster_by_id[struc_id] for struc_id in fragment_sets])
    )
    assert cluster_by_id.keys() == fragment_sets.keys()
    assert 10 <= len(set(cluster_by_id.values())) and set(
        cluster_by_id.values()
    ) <= set(range(20))
    assert len(
        {(keys, cluster_by_id[struc_id]) for struc_id, keys in fragment_sets.items()}
    ) == len(set(fragment_sets.values()))
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(
            np.array([top_fragment in keys for keys in fragment_sets.values()])
        )[0].sum()
    )


def test_clusters_are_compact_and_saved_centroids_reproduce_assignments(
    spark, data, tmp_path
):
    cluster_by_id = dict(library_clusters(spark, data, str(tmp_path)).collect())
    assert_cluster_quality(cluster_by_id, read_fragment_sets(data))
    reassigned = dict(
        Centres.load(spark, str(tmp_path))
        .assign(read_table(spark, data, "loaded_fragments"))
        .collect()
    )
    assert (
        mean(
            reassigned[struc_id] == cluster_by_id[struc_id]
            for struc_id in cluster_by_id
        )
        >= 0.95
    )


def test_fewer_than_k_distinct_sets_get_separate_clusters_even_if_large(
    spark, as_if_huge, tmp_path
):
    fragment_sets = {
        "A": "ab",
        "B": "ab",
        "C": "a",
        "D": "abcdefghijklmnopqrstuvwxyz",
        "E": "zyxwvutsrqponmlkjihgfedcba",
    }
    cluster_by_id = dict(
        library_clusters(
            spark,
            write_tables(tmp_path, loaded_fragments=make_loaded_rows(fragment_sets)),
        ).collect()
    )
    assert (
        cluster_by_id["A"] == cluster_by_id["B"]
        and cluster_by_id["D"] == cluster_by_id["E"]
        and len(set(cluster_by_id.values())) == 3
    )
