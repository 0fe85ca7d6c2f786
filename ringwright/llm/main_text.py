"""Extract article text from web pages using a wrapper (page template) inferred from all pages of each host.

Each task aligns its pages map-side, so only partial wrappers are shuffled and merged, regardless of
how many pages a host has. Each page is then matched against its host's wrapper (see ``articles``).
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lower, nvl, pmod, regexp_extract

from ringwright.llm import wrappers
from ringwright.llm.arrays import split_batches
from ringwright.llm.articles import extract_page_text
from ringwright.llm.markup import parse_page
from ringwright.llm.wrappers import Term
from ringwright.operators.skew import (
    balanced_join,
    hot_keys_from_counts,
    ensure_parallelism,
)
from ringwright.sources.scratch import materialize

# A task flushes its partial wrappers after reading this much HTML.
# Each host's wrappers are then pre-merged in up to MERGE_GROUPS salted groups.
BYTES_PER_INFERENCE = 16 * 1024**2
MERGE_GROUPS = 64

# Limit on serialized wrapper bytes per batch and in the wrapper cache. A larger wrapper is handled alone, unsplit.
_WRAPPER_BYTES = 2 * 1024**2
_WRAPPERS_SCHEMA = "host string, pages bigint, wrapper binary"


def _wrapper_row(host: str, wrapper: Term) -> dict:
    return {"host": host, "pages": wrapper.seen, "wrapper": wrappers.to_bytes(wrapper)}


def _wrapper_batches(
    host_wrappers: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for host, wrapper in host_wrappers:
        rows.append(_wrapper_row(host, wrapper))
        if (batch_bytes := batch_bytes + len(rows[-1]["wrapper"])) > _WRAPPER_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _infer_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    host_wrappers: dict[str, Term] = {}
    bytes_read = 0
    for batch in split_batches(batches, "html"):
        if bytes_read > BYTES_PER_INFERENCE:
            yield from _wrapper_batches(host_wrappers.items())
            host_wrappers, bytes_read = {}, 0
        bytes_read += batch.nbytes
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            wrapper = wrappers.build_literal_wrapper(parse_page(html))
            host_wrappers[host] = (
                wrappers.merged(host_wrappers[host], wrapper)
                if host in host_wrappers
                else wrapper
            )
    yield from _wrapper_batches(host_wrappers.items())


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return _wrapper_batches(
        (
            host,
            reduce(
                wrappers.merged,
                (wrappers.from_bytes(row["wrapper"]) for row in host_rows),
            ),
        )
        for host, host_rows in groupby(rows, itemgetter("host"))
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(
        regexp_extract(
            "url",
            r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )
    return pages.select(
        col("page_id").cast("bigint"), "url", nvl(host, lit("")).alias("host"), "html"
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all of its ``pages``. Pages without a host are skipped."""
    wrappers_df = ensure_parallelism(
        _with_host(pages).filter("host != ''").select("host", "html")
    ).mapInArrow(_infer_partial_wrappers, _WRAPPERS_SCHEMA)
    for keys in ["host", pmod(F.hash("wrapper"), lit(MERGE_GROUPS))], ["host"]:
        wrappers_df = (
            wrappers_df.repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
            .mapInArrow(_merge_wrappers, _WRAPPERS_SCHEMA)
        )
    return wrappers_df


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cache, cached_bytes = {}, 0

    def load_wrapper(serialized: bytes) -> Term:
        nonlocal cached_bytes
        if serialized not in cache:
            if (cached_bytes := cached_bytes + len(serialized)) > _WRAPPER_BYTES:
                cache.clear()
                cached_bytes = len(serialized)
            cache[serialized] = wrappers.from_bytes(serialized)
        return cache[serialized]

    for batch in split_batches(batches, "html"):
        pages = zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist())
        texts = [
            extract_page_text(html, serialized and load_wrapper(serialized))
            for html, serialized in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(
    pages: DataFrame, site_wrappers: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text is the article's blocks in page order, joined by blank lines, without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and comments. Wrappers are inferred from
    ``pages`` unless ``site_wrappers`` from an earlier ``infer_wrappers`` call is provided.

    Null HTML and pages without an article produce an empty string. A page without a host or a wrapper
    is extracted from its own markup alone. Duplicate rows are preserved, other columns are ignored,
    and empty input gives empty output.
    """
    site_wrappers = (
        materialize(infer_wrappers(pages), "wrappers")
        if site_wrappers is None
        else site_wrappers
    )
    hot_keys = hot_keys_from_counts(site_wrappers, ["host"], "pages")
    joined = balanced_join(
        ensure_parallelism(_with_host(pages)),
        site_wrappers.select("host", "wrapper"),
        ["host"],
        "left",
        hot_keys,
    )
    texts = joined.mapInArrow(
        _extract_text_batches, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))
