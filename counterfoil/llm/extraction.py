"""Main text extraction from web pages, using per-host voting on the content's DOM path.

Each page scores its containers and votes for the generalised tag-and-class path of the best one.
Spark aggregates the votes by host, then each page is parsed again using its host's consensus paths.
This locates the article even on pages where it is shorter than the surrounding boilerplate.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterfoil.llm.frames import workspace
from counterfoil.llm.markup import Container, Page, parse_page
from counterfoil.llm.ragged import split_batches_by_size
from counterfoil.operators.joins import skew_aware_join, join_dimension
from counterfoil.sources.files import materialize

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
)

# Fraction of a child's score added to its parent, and multiplier for containers named as articles.
_SCORE_DECAY = 0.65
_ARTICLE_HINT_BOOST = 2.0

# Containers that share the selected path are kept if they reach this fraction of the best score.
_SIBLING_SCORE_RATIO = 0.2

# A container within the article is treated as navigation if its link density exceeds this.
_MAX_LINK_DENSITY = 0.6

# `variant` distinguishes different pages that share an id.
_PAGE_KEY = ("page_id", "variant")
_PATH_VOTE_SCHEMA = (
    "page_id long, variant long, host string, path string, place long, vote boolean, "
    "wording long, page long"
)


def extract_main_text(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Extract the article text of every page, given `page_id`, `url` and `html`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed;
    article headings are kept. Character references are decoded, and blocks are joined by a single
    newline. A page with no host, or with none of its host's consensus paths, falls back to its own
    best-scoring container. Each row is one page, so duplicate rows produce duplicate results.

    Returns `page_id`, `url`, `text` (empty if there is none), the `path` it was extracted from, and
    `by_consensus`.

    Args:
        min_pages: Minimum number of a host's pages that must agree on a path.
    """
    df = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
        F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias(
            "html"
        ),
    )
    df = df.withColumn("variant", F.xxhash64("host", "html"))
    with workspace(pages.sparkSession, "extraction") as save:
        votes = save(
            df.where("host IS NOT NULL")
            .drop("url")
            .mapInArrow(_emit_path_votes, _PATH_VOTE_SCHEMA)
        )
        consensus_paths = save(_aggregate_path_votes(votes, min_pages))
        page_paths = materialize(
            _resolve_page_paths(votes, consensus_paths), "page-paths"
        )
    return skew_aware_join(df, page_paths, _PAGE_KEY, "left").mapInArrow(
        _extract_batches,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )


def _aggregate_path_votes(votes: DataFrame, min_pages: int) -> DataFrame:
    """Return one row per host and path classified as content or as boilerplate (`is_fixed`).

    A path is content if most pages that contain it vote for it. It is boilerplate if its text is
    identical across pages whose articles differ.
    """
    path_stats = votes.where("wording > 0").groupBy("host", "path")
    path_stats = path_stats.agg(
        F.count("*").alias("pages"),
        F.count_if("vote").alias("votes"),
        F.expr("min(wording) = max(wording) AND min(page) < max(page) AS is_fixed"),
    )
    has_consensus = (F.col("votes") >= min_pages) & (
        2 * F.col("votes") > F.col("pages")
    )
    return path_stats.where(
        F.when(F.col("is_fixed"), F.col("pages") >= min_pages).otherwise(has_consensus)
    )


def _resolve_page_paths(votes: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Return each page's content path index (`winner`) and boilerplate path indices (`fixed`).

    If a page has several content paths, the one with the most votes is selected.
    """
    page_paths = votes.select(*_PAGE_KEY, "host", "path", "place")
    page_paths = join_dimension(page_paths, consensus_paths, ["host", "path"]).where(
        "is_fixed IS NOT NULL"
    )
    sort_key = F.struct(-F.col("votes"), -F.col("pages"), "path", "place")
    return page_paths.groupBy(*_PAGE_KEY).agg(
        F.min(F.when(~F.col("is_fixed"), sort_key))["place"].alias("winner"),
        F.collect_set(F.when(F.col("is_fixed"), F.col("place"))).alias("fixed"),
    )


def _distinct_paths(page: Page) -> list[str]:
    """Return a page's distinct container paths in document order."""
    return list(dict.fromkeys(container.path for container in page.containers))


def _score_containers(page: Page) -> dict[Container, float]:
    """Score each container by its non-link text length, giving deeper text less weight."""
    scores = dict.fromkeys(page.containers, 0.0)
    for block in page.blocks:
        scores[block.container] += len(block.text) - block.link_chars
    for container in reversed(page.containers[1:]):
        scores[container.parent] += _SCORE_DECAY * scores[container]
    return {
        node: score * (_ARTICLE_HINT_BOOST if node.named_article else 1)
        for node, score in scores.items()
    }


def _select_best_container(page: Page, scores: dict[Container, float]) -> Container:
    """Return the highest-scoring container, or its enclosing article element if it has one."""
    best = ancestor = max(page.containers, key=scores.get)
    while ancestor and not ancestor.steps[-1].startswith("article"):
        ancestor = ancestor.parent
    return ancestor or best


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and path with its index, vote, and path and page text checksums.

    The path checksum (`wording`) is 0 if the path has no text.
    """
    for batch in split_batches_by_size(batches, "html"):
        votes = []
        for row in batch.to_pylist():
            page = parse_page(row["html"])
            checksums: Counter[Container] = Counter()
            for block in page.blocks:
                checksums[block.container] += zlib.crc32(block.text.encode()) + 1
            path_checksums: Counter[str] = Counter()
            for container in reversed(page.containers):
                checksums[container.parent] += checksums[container]
                path_checksums[container.path] += checksums[container]
            best_path = _select_best_container(page, _score_containers(page)).path
            page_fields = (row["page_id"], row["variant"], row["host"])
            votes += [
                (
                    *page_fields,
                    path,
                    index,
                    path == best_path,
                    path_checksums[path],
                    path_checksums["body"],
                )
                for index, path in enumerate(_distinct_paths(page))
            ]
        if votes:
            names = [*_PAGE_KEY, "host", "path", "place", "vote", "wording", "page"]
            yield pa.record_batch([pa.array(column) for column in zip(*votes)], names)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "html"):
        rows = batch.select(["html", "winner", "fixed"]).to_pylist()
        articles = [
            _extract_article(row["html"], row["winner"], row["fixed"] or ())
            for row in rows
        ]
        columns = [
            batch["page_id"],
            batch["url"],
            *(pa.array(column) for column in zip(*articles)),
        ]
        yield pa.record_batch(
            columns, ["page_id", "url", "text", "path", "by_consensus"]
        )


def _extract_article(
    html: str, content_index: int | None, boilerplate_indices: Sequence[int]
) -> tuple[str, str, bool]:
    """Return a page's main text, its path, and whether that path was chosen by host consensus."""
    page = parse_page(html)
    paths = _distinct_paths(page)
    boilerplate_paths = {paths[index] for index in boilerplate_indices}
    by_path, boilerplate = defaultdict(list), set()
    for container in page.containers:
        by_path[container.path].append(container)
        if container.path in boilerplate_paths or container.parent in boilerplate:
            boilerplate.add(container)
    page.blocks = [block for block in page.blocks if block.container not in boilerplate]

    scores = _score_containers(page)
    consensus_path = None if content_index is None else paths[content_index]
    path = consensus_path or _select_best_container(page, scores).path
    min_score = _SIBLING_SCORE_RATIO * max(
        scores[container] for container in by_path[path]
    )
    content_nodes = {
        node
        for node in by_path[path]
        if scores[node] >= min_score or node.named_article
    }

    chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        chars[block.container] += len(block.text)
        link_chars[block.container] += 0 if block.is_heading else block.link_chars
    for container in reversed(page.containers):
        chars[container.parent] += chars[container]
        link_chars[container.parent] += link_chars[container]
    for container in page.containers:
        if (
            container.parent in content_nodes
            and link_chars[container] <= _MAX_LINK_DENSITY * chars[container]
        ):
            content_nodes.add(container)
    text = "\n".join(
        block.text for block in page.blocks if block.container in content_nodes
    )
    return text, path, consensus_path is not None
