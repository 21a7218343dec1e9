"""Extract the main text of web pages by removing each site's template.

The first pass hashes every block-level subtree and counts the pages per host that contain each hash.
The second pass removes recurring subtrees and extracts the article (:mod:`tillstream.llm.articles`).
Markup heuristics cover what frequency counts miss: ads and comments that vary between pages, and hosts
with only a few crawled pages.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillstream.llm.articles import extract_article_text, extract_non_boilerplate_text
from tillstream.llm.html_outline import Outline
from tillstream.llm.tasks import map_batches
from tillstream.operators.aggregates import aggregate, count_by
from tillstream.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from tillstream.storage import materialize_to_parquet

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
PAGES_PER_TASK = 20_000
# Subtrees on at least this fraction of a host's pages are joined as one list per host, at most ``1 / _LISTED_SHARE``
# times the average page's subtree count. Rarer subtrees are joined per page. The cutoff does not affect the result.
_LISTED_SHARE = 0.02


@dataclass(frozen=True)
class TemplateThresholds:
    """Template detection thresholds. A subtree qualifies on at least ``min_pages`` pages of a host of any size.

    It is site-wide, and removed even from inside an article, if it appears on at least twice that many pages
    and on at least ``site_wide_share`` of the host's pages. Duplicate pages count once.
    """

    min_pages: int = 3
    site_wide_share: float = 0.8


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        url.alias("url"),
        F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias(
            "html"
        ),
        F.coalesce(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit("")).alias(
            "host"
        ),
    ).withColumn("version", F.xxhash64("html"))


def _hash_subtrees(batch: pa.RecordBatch) -> tuple:
    content_hashes, digests = [], []
    for page in map(Outline, batch["html"].to_pylist()):
        content_hashes.append(
            xxh3_64_intdigest(extract_non_boilerplate_text(page).encode()) >> 1
        )
        digests.append(sorted({element.digest for element in page.elements}))
    return batch["host"], batch["version"], content_hashes, digests


def _hash_pages(pages: DataFrame) -> DataFrame:
    pages_with_host = (
        _with_hosts(pages).where("host != ''").select("host", "version", "html")
    )
    return map_batches(
        pages_with_host,
        _hash_subtrees,
        "host string, version bigint, content bigint, digests array<bigint>",
    )


def _find_recurring_subtrees(
    page_hashes: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    unique_pages = materialize_to_parquet(
        aggregate(page_hashes, ["host", "content"], digests=F.min("digests"))
    )
    subtree_counts = count_by(
        unique_pages.select("host", F.explode("digests").alias("digest")),
        ["host", "digest"],
        "pages",
    )
    host_totals = count_by(unique_pages, ["host"], "total")
    recurring = join_lookup(
        subtree_counts.where(F.col("pages") >= thresholds.min_pages),
        host_totals,
        ["host"],
    )
    share = F.col("pages") / F.col("total")
    site_wide = (share >= thresholds.site_wide_share) & (
        F.col("pages") >= 2 * thresholds.min_pages
    )
    return recurring.select(
        "host", "digest", "pages", site_wide.alias("site_wide"), share.alias("share")
    )


def detect_site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the recurring subtrees per ``host``, each with its ``digest``, ``pages`` count and ``site_wide`` flag.

    Counts are partially aggregated before the shuffle, so the input may be arbitrarily skewed by host.
    """
    return _find_recurring_subtrees(_hash_pages(pages), thresholds).drop("share")


def _to_template_lookup(entries: pa.ListScalar) -> dict[int, bool]:
    return {entry["digest"]: entry["site_wide"] for entry in entries.as_py() or ()}


def _extract(batch: pa.RecordBatch) -> tuple:
    common_by_host, articles = {}, []
    for i, (host, html) in enumerate(
        zip(batch["host"].to_pylist(), batch["html"].to_pylist())
    ):
        if host not in common_by_host:
            common_by_host[host] = _to_template_lookup(batch["common"][i])
        articles.append(
            extract_article_text(
                Outline(html),
                common_by_host[host] | _to_template_lookup(batch["rare"][i]),
            )
        )
    return batch["page_id"], batch["url"], *map(list, zip(*articles))


def extract_articles(
    pages: DataFrame,
    templates: DataFrame | None = None,
    max_broadcast_subtrees: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, article ``text`` and removed subtree count, ``n_template_subtrees``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    Pages that are null, empty or have no article produce empty text. Pages without a host use markup heuristics
    only. Duplicate rows each produce a result, and other columns are ignored. By default, ``templates`` are
    detected from ``pages``. They are broadcast if small enough; otherwise a salted shuffle join is used.
    """

    def with_subtrees(
        df: DataFrame, subtrees: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        entries = F.sort_array(F.collect_set(F.struct("digest", "site_wide")))
        lookup = materialize_to_parquet(
            aggregate(subtrees, keys, **{output_col: entries})
        )
        n_subtrees = lookup.agg(F.zeroifnull(F.sum(F.size(output_col)))).first()[0]
        broadcast_limit = (
            max_broadcast_subtrees if n_subtrees <= max_broadcast_subtrees else 0
        )
        return join_lookup(
            df,
            lookup,
            keys,
            "left",
            max_broadcast_rows=broadcast_limit,
            rows_per_task=PAGES_PER_TASK,
        )

    join_keys = ["host", "digest"]
    page_hashes = materialize_to_parquet(_hash_pages(pages).distinct())
    recurring = materialize_to_parquet(
        _find_recurring_subtrees(page_hashes, TemplateThresholds())
    )
    templates = (
        recurring if templates is None else materialize_to_parquet(templates)
    ).select(*join_keys, "site_wide")
    common_subtrees = recurring.where(F.col("share") >= _LISTED_SHARE).select(
        *join_keys
    )
    page_subtrees = page_hashes.select(
        "host", "version", F.explode("digests").alias("digest")
    )
    rare_templates = templates.join(common_subtrees, join_keys, "left_anti")
    rare_matches = join_lookup(
        page_subtrees,
        rare_templates,
        join_keys,
        max_broadcast_rows=max_broadcast_subtrees,
    )

    joined = with_subtrees(
        _with_hosts(pages), rare_matches, ["host", "version"], "rare"
    )
    joined = with_subtrees(
        joined,
        templates.join(common_subtrees, join_keys, "left_semi"),
        ["host"],
        "common",
    )
    return map_batches(
        joined,
        _extract,
        "page_id bigint, url string, text string, n_template_subtrees int",
    )
