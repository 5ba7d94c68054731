"""Extract main text by diffing each page against the page with the nearest URL on the same host.

Neighbouring pages on a site are rendered from the same template, so the lines they share in the same order are
boilerplate and the remainder is the article.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    rtrim,
    size,
    struct,
    transform,
    trim,
)

from loanstrata.llm.alignment import longest_common_subsequence
from loanstrata.llm.batches import limit_arrow_batch_size, make_text_udf, text_slices
from loanstrata.llm.html_lines import Line, extract_text_lines
from loanstrata.llm.ordering import with_neighbours
from loanstrata.llm.row_keys import task_salt
from loanstrata.llm.scratch import ScratchDir, materialize
from loanstrata.operators.skew import HotKeys, lookup_join

_URL_PATTERN = (
    r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"
)
_EXTRACTION_TYPE = pa.struct(
    {
        "text": pa.string(),
        "partner_path": pa.string(),
        "n_shared_lines": pa.int64(),
        "n_marked_lines": pa.int64(),
    }
)


def _normalize_url(url_col: str) -> Column:
    """Return a struct of the lowercase host (no port) and the path (no trailing slash, query or fragment)."""
    trimmed = trim(coalesce(make_valid_utf8(url_col), lit("")))
    host = lower(regexp_extract(trimmed, _URL_PATTERN, 1))
    path = regexp_extract(trimmed, _URL_PATTERN, 2)
    return struct(host.alias("host"), rtrim(path, lit("/")).alias("path"))


def _line_fingerprints(lines: Sequence[Line]) -> list[int]:
    return [xxhash.xxh3_64_intdigest(line.text.encode()) - 2**63 for line in lines]


def _page_fingerprints(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_line_fingerprints(extract_text_lines(html)) for html in pages.to_pylist()],
        pa.list_(pa.int64()),
    )


def _packed_lines(pages: pa.Array) -> pa.Array:
    """Serialize and compress each page's lines ahead of the only shuffle that carries text."""
    serialized = (
        json.dumps(extract_text_lines(html), ensure_ascii=False)
        for html in pages.to_pylist()
    )
    return pa.array(
        [zstandard.compress(payload.encode(), 1) for payload in serialized], pa.binary()
    )


def _find_neighbour_pages(pages: DataFrame) -> DataFrame:
    """Return each address's previous and next paths on the same host, with line fingerprints for one page per path."""
    fingerprint_col = make_text_udf(_page_fingerprints, "ARRAY<BIGINT>")("html")
    with ScratchDir(pages.sparkSession, "outlines") as scratch:
        fingerprints = pages.filter(col("address.host") != "").select(
            "address.*", fingerprint_col.alias("outline")
        )
        fingerprints = fingerprints.groupBy("host", "path").agg(
            F.max("outline").alias("outline")
        )
        fingerprints = scratch.store(fingerprints).filter(size("outline") > 0)
        neighbours = F.filter(
            array("before", "after"), lambda neighbour: neighbour["host"] == col("host")
        )
        partners = transform(neighbours, lambda neighbour: neighbour.dropFields("host"))
        paired = with_neighbours(fingerprints, ["host", "path"])
        return materialize(
            paired.select(
                struct("host", "path").alias("address"), partners.alias("partners")
            ),
            "partners",
        )


def _remove_boilerplate(
    lines: list[Line], path: str, partners: list[dict], min_unique_ratio: float
) -> dict[str, object]:
    """Remove lines shared with the nearest non-duplicate partner page, then lines that markup flags as boilerplate."""
    fingerprints, shared_indices, partner_path = _line_fingerprints(lines), set(), None
    lengths = [0 if line.furniture else len(line.text) for line in lines]
    for partner in sorted(
        partners,
        key=lambda candidate: -len(os.path.commonprefix([path, candidate["path"]])),
    ):
        matched_indices = {
            i
            for i in longest_common_subsequence(fingerprints, partner["outline"])
            if not lines[i].article
        }
        if sum(lengths[i] for i in matched_indices) <= (1 - min_unique_ratio) * sum(
            lengths
        ):
            shared_indices, partner_path = matched_indices, partner["path"]
            break
    remaining = [line for i, line in enumerate(lines) if i not in shared_indices]
    content_lines = [line.text for line in remaining if not line.furniture]
    return {
        "text": "\n\n".join(content_lines),
        "partner_path": partner_path,
        "n_shared_lines": len(shared_indices),
        "n_marked_lines": len(remaining) - len(content_lines),
    }


def extract_main_text(pages: DataFrame, min_unique_ratio: float = 0.05) -> DataFrame:
    """Extract the main text from ``pages`` (page_id, url, html) as blocks separated by blank lines.

    Paths are sorted within each host, and a page's partner is the adjacent path with the longer common prefix;
    ties go to the earlier path. Lines in the two pages' longest common subsequence are removed. A partner that
    would leave less than ``min_unique_ratio`` of the text is a near-duplicate, so the other neighbour is tried.
    Markup overrides the diff: lines inside ``<article>`` are kept even if the partner also has them, and lines
    marked up as menus, ads or comments are removed even if they differ between pages.

    Returns page_id, url, text, partner_path, n_shared_lines (removed by the diff) and n_marked_lines (removed
    afterwards based on markup).

    Produces one output row per input row, regardless of id. Null or empty html yields empty text, and long or
    incomplete pages are parsed in full. A page has no partner if it has no host or is the only page on its host.
    Pages with the same path, including duplicate rows, are never paired with each other. Extra columns are
    ignored, and empty input returns an empty result.
    """
    limit_arrow_batch_size(pages)
    pages = pages.select(
        "page_id",
        "url",
        _normalize_url("url").alias("address"),
        make_valid_utf8("html").alias("html"),
    )

    @arrow_udf(
        "text STRING, partner_path STRING, n_shared_lines BIGINT, n_marked_lines BIGINT"
    )
    def extract(compressed: pa.Array, paths: pa.Array, partners: pa.Array) -> pa.Array:
        def extract_page(
            payload: bytes, path: str, page_partners: list[dict] | None
        ) -> dict[str, object]:
            lines = [Line(*line) for line in json.loads(zstandard.decompress(payload))]
            return _remove_boilerplate(
                lines, path, page_partners or [], min_unique_ratio
            )

        batches = (
            [column[span].to_pylist() for column in (compressed, paths, partners)]
            for span in text_slices(compressed)
        )
        return pa.chunked_array(
            (list(map(extract_page, *batch)) for batch in batches), _EXTRACTION_TYPE
        ).combine_chunks()

    parsed = pages.withColumn(
        "html", make_text_udf(_packed_lines, "BINARY")("html")
    ).withColumnRenamed("html", "lines")
    paired = lookup_join(
        parsed,
        _find_neighbour_pages(pages),
        HotKeys(pages, "address"),
        task_salt("page_id"),
        "left",
    )
    extracted = paired.select(
        "page_id", "url", extract("lines", "address.path", "partners").alias("extract")
    )
    return extracted.select("page_id", "url", "extract.*")
