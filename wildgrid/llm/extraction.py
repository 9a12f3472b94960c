"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are hash-partitioned into cohorts of about a hundred, and a wrapper is induced
from all pages in each cohort. This uses every page, spreads large hosts across as many tasks as
needed, and shuffles and parses the HTML only once.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wildgrid.llm.batches import iter_batches, encode_utf8
from wildgrid.llm.corpus import url_host
from wildgrid.llm.dom import parse_page
from wildgrid.llm.wrappers import extract_articles
from wildgrid.operators.balance import adaptive_skew_join, target_partition_count
from wildgrid.sources.scratch import materialise

COHORT_PAGES = 128
MAX_BATCH_CHARS = 1 << 20
# Parsing is slow, so scale the number of tasks, rather than their size, with the page count.
PAGES_PER_TASK = 1500
MAX_TASKS = 200_000


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, parsed from its full ``html``.

    Removes the host's template, menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Whitespace within a block is collapsed, and blocks are
    joined by an empty line in document order. The result does not depend on cluster size.

    Null or empty HTML produces empty text. Duplicate rows are preserved, but copies of a page count
    once for wrapper induction. If a page has no host, or its host has fewer than three distinct
    pages, no template is inferred and only the page's own markup is used. A page truncated inside a
    tag or comment keeps the preceding text.
    """
    host = F.nullif(url_host("url"), F.lit("")).alias("host")
    pages_with_host = pages.select(
        "page_id", "url", host, encode_utf8("html").alias("html")
    )
    host_counts = pages_with_host.where("host IS NOT NULL").groupBy("host").count()
    large_hosts = materialise(host_counts.where(F.col("count") > cohort_pages))

    page_hash = F.col("ticket")
    num_cohorts = F.ceil(F.coalesce("count", F.lit(1)) / cohort_pages)
    pages_with_cohort = (
        adaptive_skew_join(pages_with_host, large_hosts, ["host"], "left")
        .withColumn("ticket", F.xxhash64("page_id", "url", "html"))
        .withColumn(
            "cohort",
            F.when(F.isnull("host"), page_hash).otherwise(
                F.pmod(page_hash, num_cohorts)
            ),
        )
    )
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_batches(batch)
            for row in chunk.to_pylist()
        )
        for results in _batch_rows(
            _extract_cohort_articles(rows), "text", MAX_BATCH_CHARS
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    num_partitions = max(
        target_partition_count(pages.sparkSession),
        min(pages.count() // PAGES_PER_TASK, MAX_TASKS),
    )
    partitioned = pages_with_cohort.repartition(num_partitions, "host", "cohort")
    return partitioned.sortWithinPartitions("host", "cohort", "ticket").mapInArrow(
        extract_partition, schema
    )


def _extract_cohort_articles(rows: Iterable[dict]) -> Iterator[dict]:
    """Extract articles one cohort at a time, holding its parsed trees but not their raw HTML.

    Duplicate rows share a single tree.
    """
    for _, cohort in groupby(rows, itemgetter("host", "cohort")):
        pages, trees = [], []
        for (page_id, url, html), duplicates in groupby(
            cohort, itemgetter("page_id", "url", "html")
        ):
            pages.append((page_id, url, sum(1 for _ in duplicates)))
            trees.append(parse_page(html.decode(errors="replace")))
        for (page_id, url, count), blocks in zip(
            pages, extract_articles(trees), strict=True
        ):
            yield from repeat(
                {"page_id": page_id, "url": url, "text": "\n\n".join(blocks)}, count
            )


def _batch_rows(
    rows: Iterable[dict], column: str, size_limit: int
) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing when the total length of ``column`` reaches ``size_limit``.

    Each row counts as at least 100 towards the limit.
    """
    batch, batch_size = [], 0
    for row in rows:
        batch.append(row)
        batch_size += max(len(row[column]), 100)
        if batch_size >= size_limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
