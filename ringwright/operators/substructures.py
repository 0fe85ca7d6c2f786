"""Substructure search: join query graphs to the target graphs that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, size

from ringwright.functions.matching import (
    SCREEN_WORDS,
    lies_within,
    serialize_for_search,
    search_traits,
)
from ringwright.operators.columns import with_computed
from ringwright.operators.skew import (
    balanced_join,
    has_hot_key,
    hot_keys_from_counts,
    estimate_hot_keys,
    get_shuffle_partitions,
    tiled_join,
)
from ringwright.sources.scratch import materialize


def _compute_search_features(graphs: DataFrame) -> DataFrame:
    """Materialize each graph's ``key``, serialized ``form``, bond count (``size``) and ``search_traits`` fields."""
    feature_cols = {
        "form": serialize_for_search("graph"),
        "size": size("graph.bonds"),
        "traits": search_traits("graph"),
    }
    features = graphs.repartition(get_shuffle_partitions(graphs)).withColumns(
        feature_cols
    )
    return materialize(
        features.select("key", "form", "size", "traits.*"), "search-forms"
    )


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{side}_{name}" for name in df.columns if name != "code"}
    )


def _screen_candidates(
    queries: DataFrame,
    query_codes_sql: str,
    targets: DataFrame,
    target_codes_sql: str,
    n_words: int,
) -> DataFrame:
    """Return pairs where the target has the query's rarest code and all its bits in the first ``n_words`` screen words."""
    query_codes = queries.selectExpr("key", f"explode({query_codes_sql}) AS code")
    target_codes = targets.selectExpr("key", f"explode({target_codes_sql}) AS code")
    screen_cols = [
        "key",
        "size",
        *(f"screen[{word}] AS screen{word}" for word in range(n_words)),
    ]
    code_counts = materialize(
        target_codes.groupBy("code").agg(count("*").alias("n")), "code-counts"
    )
    rarest_codes = (
        balanced_join(query_codes, code_counts, ["code"], "left")
        .groupBy("key")
        .agg(expr("min_by(code, nvl(n, 0)) code"))
    )
    query_entries = materialize(
        rarest_codes.join(queries.selectExpr(*screen_cols), "key"), "rarest-codes"
    )
    matched_codes = balanced_join(
        target_codes,
        query_entries.select("code"),
        ["code"],
        "semi",
        hot_keys_from_counts(code_counts, ["code"], "n"),
    )
    target_entries = materialize(
        matched_codes.join(targets.selectExpr(*screen_cols), "key"), "wanted-codes"
    )

    bit_checks = (
        f"part_screen{word} & ~whole_screen{word} = 0" for word in range(n_words)
    )
    join_condition = expr(" AND ".join(["part_size <= whole_size", *bit_checks]))
    pairs = tiled_join(
        _prefix_columns(query_entries, "part"),
        _prefix_columns(target_entries, "whole"),
        "code",
        join_condition,
    )
    return pairs.select("part_key", "whole_key")


def containments(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all pairs where the query (``part_key``) is a substructure of the target (``whole_key``).

    Both inputs need a unique ``key`` and a ``graph`` with at least one bond. Each query is joined only
    to targets that have its rarest link (a ring plus the path to another ring), using a tiled join to
    handle skew. Queries without small rings, and graphs too dense to enumerate links for, are joined on
    plain walks instead. Bit screens then remove most false positives before the exact match. No stage
    drops a true match.
    """
    queries = _compute_search_features(queries)
    targets = _compute_search_features(targets)
    sparse_targets = targets.filter("links IS NOT NULL")
    dense_targets = targets.filter("links IS NULL")
    pairs = _screen_candidates(
        queries,
        "if(size(links) > 0, links, walks)",
        sparse_targets,
        "concat(links, walks)",
        SCREEN_WORDS,
    )
    if not dense_targets.isEmpty():
        pairs = pairs.union(
            _screen_candidates(
                queries, "walks", dense_targets, "walks", SCREEN_WORDS // 2
            )
        )
    pairs = materialize(pairs, "screened-pairs")

    # Co-locate each target's pairs so it is read only once, but salt targets with too many pairs for one task.
    hot_keys = estimate_hot_keys(pairs, ["whole_key"])
    salt = expr(
        f"if({has_hot_key(['whole_key'], hot_keys)}, hash(part_key), 0)"
        if hot_keys
        else "0"
    )
    for side, features in ("whole", targets), ("part", queries):
        pairs = balanced_join(
            pairs,
            _prefix_columns(features.select("key", "form"), side),
            [f"{side}_key"],
        )
    pairs = pairs.repartition(
        get_shuffle_partitions(pairs), "whole_key", salt
    ).sortWithinPartitions("whole_key")
    match_results = with_computed(pairs, found=lies_within("part_form", "whole_form"))
    return match_results.filter("found").select("part_key", "whole_key")
