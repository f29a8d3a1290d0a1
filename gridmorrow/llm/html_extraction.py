"""Main text extraction from web pages, using each host's most common content paths.

On a single page, a long notice or discussion can outscore a short article. However, pages from the
same host share a few templates. Each page therefore votes for the normalized tag and class paths of
its top-scoring container and of sibling content containers. A second pass extracts every page using
the top-voted paths for its host.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.frames import to_valid_utf8, lookup_table, materialize
from gridmorrow.llm.html_pages import ParsedPage
from gridmorrow.llm.words import runs

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def rank_content_paths(
    pages: DataFrame, min_share: float = 0.1, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with its ``winners``, an array of (``votes``, ``path``) in descending order.

    Votes count distinct texts per path, so duplicate pages and site-wide notices cannot dominate.
    A path needs at least ``min_votes`` and ``min_share`` of its host's votes, which limits each host
    to ``1 / min_share`` paths. Votes are only counted, never collected, so this scales to hosts of
    any size.
    """
    page_votes = _with_host(pages).select("host", "html").dropna()
    page_votes = page_votes.mapInArrow(
        _emit_path_votes, "host string, path long, text_hash long"
    )
    vote_counts = materialize(
        page_votes.groupBy("host", "path").agg(
            F.count_distinct("text_hash").alias("votes")
        )
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("cast"))
    return (
        vote_counts.join(lookup_table(host_totals, _host_bytes()), "host")
        .filter(
            F.col("votes") >= F.greatest(F.lit(min_votes), min_share * F.col("cast"))
        )
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False).alias(
                "winners"
            )
        )
    )


def extract_main_text(
    pages: DataFrame, ranked_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from rows of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text``, ``path`` and ``by_vote``. The text comes from the page's
    highest-ranked path and any ranked siblings with at least half as many votes, excluding menus,
    ads, forms, comments and other boilerplate. Character references are decoded, whitespace within
    a block is collapsed, and blocks are joined with ``\\n`` in document order. ``ranked_paths`` may
    come from an earlier crawl; by default it is computed from ``pages``. A page with no ranked path,
    such as one with a null URL, falls back to its own top-scoring containers.

    Pages without main text, including null and empty ones, yield an empty string. Malformed HTML is
    parsed to the end, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are preserved, other
    columns are ignored, and empty input produces an empty result.
    """
    ranked_paths = rank_content_paths(pages) if ranked_paths is None else ranked_paths
    return (
        _with_host(pages)
        .join(
            lookup_table(ranked_paths, _host_bytes() + 32 * F.size("winners")),
            "host",
            "left",
        )
        .mapInArrow(
            _extract_text_batches,
            "page_id long, url string, text string, path string, by_vote boolean",
        )
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        host.alias("host"),
        to_valid_utf8("html").alias("html"),
    )


def _host_bytes() -> Column:
    return F.octet_length("host")


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[row_slice] for batch in batches for row_slice in runs(batch["html"])
    ):
        votes = [
            (
                row_index,
                container.path,
                xxhash.xxh3_64_intdigest(page.text_of(container).encode()) >> 1,
            )
            for row_index, page in enumerate(map(ParsedPage, batch["html"].to_pylist()))
            for container in page.best_parts()
        ]
        if votes:
            row_indices, paths, hashes = map(list, zip(*votes))
            yield pa.record_batch(
                {
                    "host": batch["host"].take(row_indices),
                    "path": paths,
                    "text_hash": hashes,
                }
            )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def extract_page(
        source: str, ranked_paths: list[dict] | None
    ) -> tuple[str, str | None, bool]:
        page = ParsedPage(source)
        votes = {entry["path"]: entry["votes"] for entry in ranked_paths or ()}
        matches = page.containers_at(list(votes))
        siblings = (
            container for container in matches if container.parent is matches[0].parent
        )
        selected = [
            container
            for container in siblings
            if 2 * votes[container.path] >= votes[matches[0].path]
        ]
        containers = selected or page.best_parts()
        return (
            page.text_of(*containers),
            containers[0].describe() if containers else None,
            bool(matches),
        )

    for batch in (
        batch[row_slice] for batch in batches for row_slice in runs(batch["html"])
    ):
        texts, paths, by_vote = zip(
            *map(extract_page, batch["html"].to_pylist(), batch["winners"].to_pylist())
        )
        extracted = {
            "text": pa.array(texts),
            "path": pa.array(paths, "string"),
            "by_vote": pa.array(by_vote),
        }
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"]} | extracted
        )
