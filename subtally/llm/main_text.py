"""Extract the main text of web pages using per-host voting on DOM paths.

Scoring a page in isolation is unreliable: its comment section may be longer than its article.
Pages from the same host share a few templates, so each page votes for the path of its best
container, and the most-voted paths are then applied to all of the host's pages.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from subtally.llm.frames import materialize, sanitize_text
from subtally.llm.html_tree import Element, TextRun, is_heading, parse_html
from subtally.llm.words import rebatch_by_bytes
from subtally.operators.skew import join_dimension

# Tags that can contain an article, mapped to their score multipliers.
CONTAINER_WEIGHTS = {
    "article": 4.0,
    "main": 2.0,
    "section": 1.0,
    "div": 1.0,
    "td": 1.0,
    "body": 1.0,
}

# Score multipliers for containers with the headline, or with a class or id such as "story".
HEADLINE_BONUS, NAME_BONUS = 1.5, 1.5

# Fraction of a container's unweighted score that propagates to its parent container.
SCORE_PROPAGATION_FACTOR = 0.6

# Minimum link count and link density for a list or layout element to be classified as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.8

HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


class ParsedPage:
    """A page's text runs and candidate containers, with their hashed ``paths`` and ``scores``."""

    def __init__(self, source: str):
        self.elements, runs = parse_html(source)
        is_boilerplate = self._clutter(runs)
        self.runs = [run for run in runs if not is_boilerplate[run.element]]
        self.steps = _build_path_segments(self.elements)

        self.paths, self.holder, hashes = {0: 0}, [0], [0]
        parents = {element.parent for element in self.elements}
        for idx, element in enumerate(self.elements[1:], 1):
            path_hash = xxhash.xxh64_intdigest(
                self.steps[idx].encode(), seed=hashes[element.parent]
            )
            hashes.append(path_hash >> 1)
            parent_container = self.holder[element.parent]
            # Never split an article, and treat an unnamed div with no child blocks as a paragraph.
            is_fragment = self.elements[parent_container].tag == "article" or (
                parent_container and self.steps[idx] == "div" and idx not in parents
            )
            if (
                element.tag in CONTAINER_WEIGHTS
                and not is_fragment
                and not is_boilerplate[idx]
            ):
                self.paths[idx] = hashes[idx]
            self.holder.append(idx if idx in self.paths else parent_container)
        self.scores = self._scores()

    def best(self) -> int:
        """Return the top-scoring container, or its parent container if that adds only headings."""
        best = max(self.scores, key=self.scores.get)
        if (
            best == 0
            or self.elements[best].tag == "article"
            or not (parent := self._around(best))
        ):
            return best
        in_best = self._within({best})
        in_parent = self._within({parent})
        extra_runs = [
            run for run in self.runs if in_parent[run.element] > in_best[run.element]
        ]
        tags = {
            self.elements[run.element].tag for run in extra_runs if run.text.strip()
        }
        return parent if tags and all(map(is_heading, tags)) else best

    def chosen(self, ranked_paths: Sequence[int]) -> int:
        """Return the best container on the first matching path, falling back to ``best()``."""
        for path in ranked_paths:
            if candidates := [
                idx for idx, path_hash in self.paths.items() if path_hash == path
            ]:
                return max(candidates, key=self.scores.get)
        return self.best()

    def text(self, container: int) -> str:
        """Return the text of all containers on this one's path, or only its own if an unnamed div/td."""
        same_path = {
            idx for idx, path in self.paths.items() if path == self.paths[container]
        }
        is_unnamed = self.steps[container] in ("div", "td")
        in_subtree = self._within({container} if is_unnamed else same_path)
        blocks = groupby(
            (run for run in self.runs if in_subtree[run.element]), attrgetter("block")
        )
        lines = (
            " ".join("".join(run.text for run in runs).split()) for _, runs in blocks
        )
        return "\n".join(filter(None, lines))

    def path(self, idx: int) -> str:
        segments = []
        while idx >= 0:
            segments.append(self.steps[idx])
            idx = self.elements[idx].parent
        return "/".join(reversed(segments))

    def _scores(self) -> dict[int, float]:
        """Score each container by its weighted count of non-link characters."""
        text_lengths = dict.fromkeys(self.paths, 0.0)
        for run in self.runs:
            text_lengths[self.holder[run.element]] += (
                0 if run.is_link else len(run.text.strip())
            )
        for idx in reversed(list(self.paths)[1:]):
            text_lengths[self._around(idx)] += (
                SCORE_PROPAGATION_FACTOR * text_lengths[idx]
            )
        h1_containers = {
            container
            for container, element in zip(self.holder, self.elements)
            if element.tag == "h1"
        }
        return {
            idx: length
            * CONTAINER_WEIGHTS[self.elements[idx].tag]
            * (HEADLINE_BONUS if idx and idx in h1_containers else 1)
            * (NAME_BONUS if self.elements[idx].sounds_like_text else 1)
            for idx, length in text_lengths.items()
        }

    def _around(self, container: int) -> int:
        return self.holder[self.elements[container].parent]

    def _within(self, roots: set[int]) -> list[bool]:
        in_subtree = [0 in roots]
        for idx, element in enumerate(self.elements[1:], 1):
            in_subtree.append(idx in roots or in_subtree[element.parent])
        return in_subtree

    def _clutter(self, runs: list[TextRun]) -> list[bool]:
        """Return a mask of the elements that belong to a menu or other boilerplate.

        A form, or an element with a boilerplate class or id, is kept as a page wrapper if it
        contains the article and most of the page's non-link text.
        """
        plain_chars, link_chars, link_counts = (
            [0] * len(self.elements) for _ in range(3)
        )
        for run in runs:
            length = len(run.text.strip(" \t\r\n|·»/"))
            (link_chars if run.is_link else plain_chars)[run.element] += length
            link_counts[run.element] += run.is_link and length > 0
        total_plain_chars = sum(plain_chars)
        boilerplate_roots = set()
        content_tags = [
            {element.tag} & {"main", "h1", "p"} for element in self.elements
        ]
        for idx in range(len(self.elements) - 1, 0, -1):
            element, subtree_tags = self.elements[idx], content_tags[idx]
            has_article = "main" in subtree_tags or {"h1", "p"} <= subtree_tags
            wraps_page = (
                element.may_wrap_page
                and has_article
                and 2 * plain_chars[idx] > total_plain_chars
            )
            is_menu = (
                link_counts[idx] >= MENU_LINKS
                and element.tag in ("ul", "ol", "div", "td", "table")
                and not has_article
                and link_chars[idx] >= MENU_SHARE * (link_chars[idx] + plain_chars[idx])
            )
            if is_menu or element.is_clutter and not wraps_page:
                boilerplate_roots.add(idx)
            else:
                link_chars[element.parent] += link_chars[idx]
                link_counts[element.parent] += link_counts[idx]
            plain_chars[element.parent] += plain_chars[idx]
            content_tags[element.parent] |= subtree_tags
        return self._within(boilerplate_roots)


def _build_path_segments(elements: list[Element]) -> list[str]:
    """Build each element's path segment from its tag and first class, minus page-specific digits.

    Siblings that would otherwise collide, such as "col-8" and "col-4", keep their full names.
    """
    full_segments = [
        f"{elem.tag}.{elem.name}" if elem.name else elem.tag for elem in elements
    ]
    normalized_segments = [
        (
            f"{elem.tag}.{re.sub('[0-9]+', '', elem.name.partition('.')[0])}"
            if elem.name
            else elem.tag
        )
        for elem in elements
    ]
    keys = [
        (elem.parent, segment) for elem, segment in zip(elements, normalized_segments)
    ]
    variant_counts = Counter(key for key, _ in set(zip(keys, full_segments)))
    return [
        full if variant_counts[key] > 1 else key[1]
        for key, full in zip(keys, full_segments)
    ]


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``), one line per block.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, and whitespace within a block is collapsed to a
    single space. A page with none of its host's winning paths (see ``winning_paths``) falls back to
    its own best container.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and the ``path`` of the source container.

    Every input row yields an output row, even with a null or duplicate id, and duplicate rows each
    cast a vote. Null HTML, or HTML without an article, yields empty text. Pages without a host do
    not vote. Ties between containers go to the first. Other columns are ignored.
    """
    url = col("url").cast("string")
    host = nullif(lower(regexp_extract(url, HOST_PATTERN, 1)), lit(""))
    pages = pages.select(
        col("page_id").cast("long"), url, sanitize_text("html"), host.alias("host")
    )
    host_paths = materialize(
        winning_paths(pages, min_pages, min_share), "winning-paths"
    )
    return (
        join_dimension(pages, host_paths, "host", spread_by="page_id", how="left")
        .mapInArrow(
            _extract_text_batches, "page_id long, url string, text string, path string"
        )
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            "path",
        )
    )


def winning_paths(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return the winning path hashes for each ``host``, ordered by descending vote count.

    A path wins if it ranks best on more than half of the pages containing it, on at least
    ``min_pages`` pages, and on at least ``min_share`` of the host's pages. A host therefore has at
    most ``1 / min_share`` winning paths.
    """
    pages_with_host = pages.filter(col("host").isNotNull()).select("host", "html")
    vote_counts = (
        pages_with_host.mapInArrow(
            _vote_on_paths, "host string, best long, paths array<long>"
        )
        .withColumn("path", explode("paths"))
        .groupBy("host", "path")
        .agg(
            count("*").alias("pages"),
            count_if(col("path") == col("best")).alias("votes"),
        )
    )
    is_body = col("path") == 0
    has_majority = (col("votes") >= min_pages) & (2 * col("votes") > col("pages"))
    vote_counts = materialize(vote_counts.filter(is_body | has_majority), "path-votes")
    host_totals = vote_counts.filter(is_body).select(
        "host", col("pages").alias("voters")
    )
    ranked_paths = sort_array(collect_list(struct("votes", "path")), asc=False)
    return (
        join_dimension(
            vote_counts.filter(has_majority), host_totals, "host", spread_by="path"
        )
        .filter(col("votes") >= min_share * col("voters"))
        .groupBy("host")
        .agg(ranked_paths["path"].alias("winners"))
    )


def _vote_on_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "html"):
        best_paths, candidate_paths = [], []
        for page in map(ParsedPage, batch["html"].to_pylist()):
            best = page.best()
            best_paths.append(page.paths[best])
            candidate_paths.append(
                list(set(page.paths.values())) if page.scores[best] else []
            )
        columns = [
            batch["host"],
            best_paths,
            pa.array(candidate_paths, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["host", "best", "paths"])


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "html"):
        texts, paths = [], []
        for source, ranked_paths in zip(
            batch["html"].to_pylist(), batch["winners"].to_pylist()
        ):
            page = ParsedPage(source)
            container = page.chosen(ranked_paths or ())
            texts.append(page.text(container))
            paths.append(page.path(container))
        columns = [batch["page_id"], batch["url"], texts, paths]
        yield pa.record_batch(columns, ["page_id", "url", "text", "path"])
