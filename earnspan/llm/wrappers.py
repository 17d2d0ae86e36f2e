"""Main-text extraction by wrapper induction.

Pages from the same host share a layout. They are grouped into cohorts, whose DOM trees are aligned
into one wrapper (`alignment`). Text that is constant at a wrapper node is template text, and the
article is selected from the slots whose text varies (`articles`). For hosts with several cohorts,
constants are first computed host-wide, so a layout is detected even if no two of its pages share
a cohort.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnspan.llm.alignment import (
    ANY_TEXT,
    MIN_CONSTANT_SHARE,
    Fingerprint,
    Node,
    align_pages,
    get_page_fingerprints,
)
from earnspan.llm.articles import find_articles, hash_page_content
from earnspan.llm.batches import apply_text_udf, iter_text_slices
from earnspan.llm.frames import stored, stored_briefly
from earnspan.llm.outlines import outline
from earnspan.operators.joins import lookup_join

_COHORTS_PER_GROUP = 8


def extract_main_text(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` for every row of ``pages``.

    ``text`` holds the article's blocks in page order, one per line. Every page is used for
    induction: a host's pages are split into cohorts of ``cohort_pages`` to twice that many, each
    with its own wrapper, so hosts of any size are supported. Template support is counted across
    the whole host. Only outlines and hashes are shuffled.

    Null or empty HTML yields empty text, and HTML is never truncated. A page has no template if
    its host cannot be parsed or has no other pages. Duplicate rows each get a result but count
    once towards support, so their article is never mistaken for template text. Ties go to the
    earlier text.
    """
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z]+:)?(?://)?(?:[^/@]*@)?([^/:?#]*)", 1
    )
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce(host, F.lit("")).alias("host"),
        F.col("html").alias("text"),
    )
    n_groups = F.ceil(F.count("*") / (cohort_pages * _COHORTS_PER_GROUP)).alias(
        "groups"
    )
    host_sizes = (
        pages_with_host.filter("host != ''")
        .groupBy("host")
        .agg(n_groups, F.count("*").alias("pages"))
    )
    large_hosts = stored(
        host_sizes.filter(F.col("pages") >= 2 * cohort_pages).drop("pages"), "hosts"
    )
    outlines = pages_with_host.withColumn(
        "text", apply_text_udf(_encode_outlines, "outline string")["outline"]
    )
    salted = (
        lookup_join(outlines, large_hosts, ["host"], keyed_like=pages_with_host)
        .withColumn("draw", F.xxhash64("page_id", "url", "text"))
        .withColumn("group", F.pmod("draw", F.coalesce("groups", F.lit(1))))
    )
    constants = _find_host_constants(salted.filter(F.col("groups").isNotNull()))
    return (
        salted.unionByName(constants, allowMissingColumns=True)
        .repartition("host", "group")
        .sortWithinPartitions("host", "group", F.asc_nulls_first("draw"))
        .mapInArrow(
            lambda batches: _extract_text_batches(batches, cohort_pages),
            "page_id long, url string, text string, n_template_blocks long",
        )
    )


def _find_host_constants(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` and ``group`` with the fingerprints that are constant host-wide.

    Each group gets only its own pages' fingerprints, so row size does not grow with the host.
    """
    features = apply_text_udf(
        _extract_fingerprints,
        "witness long, marks array<struct<path: long, text: long>>",
    )
    page_features = pages.select("host", "group", features.alias("own")).select(
        "host", "group", "own.*"
    )
    slot_key = ["host", "path"]
    fingerprint_key = ["host", "path", "text"]
    with stored_briefly(page_features, "marks") as page_features:
        fingerprints = page_features.select(
            "host", "group", "witness", F.inline("marks")
        )
        support = fingerprints.groupBy(*fingerprint_key).agg(
            F.count_distinct("witness").alias("witnesses")
        )
        with stored_briefly(support.filter("witnesses > 1"), "witnesses") as repeated:
            slots = repeated.filter(F.col("text") == ANY_TEXT)
            with_totals = lookup_join(
                repeated,
                slots.select(*slot_key, F.col("witnesses").alias("pages")),
                slot_key,
            )
            is_constant = F.col("witnesses") >= MIN_CONSTANT_SHARE * F.col("pages")
            template = stored(with_totals.filter(is_constant).drop("pages"), "template")
        group_constants = F.collect_set(F.struct("path", "text", "witnesses")).alias(
            "constants"
        )
        matched = lookup_join(
            fingerprints.drop("witness"), template, fingerprint_key, "inner"
        )
        return stored(
            matched.groupBy("host", "group").agg(group_constants), "constants"
        )


def _extract_fingerprints(outlines: pa.Array) -> tuple:
    pages = (Node(json.loads(source)) for source in outlines.to_pylist())
    return tuple(
        zip(
            *[
                (hash_page_content(page), sorted(get_page_fingerprints(page)))
                for page in pages
            ]
        )
    )


def _encode_outlines(pages: pa.Array) -> list[list[str]]:
    encoder = json.JSONEncoder(
        ensure_ascii=False, check_circular=False, separators=(",", ":")
    )
    return [[encoder.encode(outline(html)) for html in pages.to_pylist()]]


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch], cohort_pages: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
        for page in batch[row_slice].to_pylist()
    )
    for cohort, constants in _iter_cohorts(pages, cohort_pages):
        outlines = [json.loads(page["text"]) for page in cohort]
        texts, n_template_blocks = zip(*extract_cohort_text(outlines, constants))
        yield pa.record_batch(
            {
                "page_id": pa.array([page["page_id"] for page in cohort], pa.int64()),
                "url": pa.array([page["url"] for page in cohort], pa.string()),
                "text": texts,
                "n_template_blocks": n_template_blocks,
            }
        )


def _iter_cohorts(
    rows: Iterable[dict], cohort_size: int
) -> Iterator[tuple[list[dict], dict | None]]:
    """Split each group's pages into cohorts, merging any remainder into the last one.

    For large hosts, each cohort is yielded with the group's constants, whose row sorts first.
    """
    for (host, _), group_rows in groupby(rows, itemgetter("host", "group")):
        if not host:
            yield from (([page], None) for page in group_rows)
            continue
        buffer: list[dict] = []
        constants: dict[Fingerprint, int] = {}
        for row in group_rows:
            if fingerprints := row["constants"]:
                constants = {
                    (fp["path"], fp["text"]): fp["witnesses"] for fp in fingerprints
                }
                continue
            buffer.append(row)
            if len(buffer) == 2 * cohort_size:
                yield buffer[:cohort_size], constants
                del buffer[:cohort_size]
        yield buffer, constants if buffer[0]["groups"] else None


def extract_cohort_text(
    outlines: list[list], constants: Mapping[Fingerprint, int] | None = None
) -> list[tuple[str, int]]:
    """Induce a wrapper from ``outlines`` and return each page's text and template block count."""
    pages = [Node(source) for source in outlines]
    align_pages(pages)
    return [
        (
            "\n".join(block.text for block in article),
            sum(block.witnesses > 0 for block in page.blocks),
        )
        for page, article in zip(pages, find_articles(pages, constants))
    ]
