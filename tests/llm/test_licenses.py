from __future__ import annotations

import pytest

from loanstrata.llm.license_notices import LICENSE_NOTICES, Template
from loanstrata.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows, prose, text
from tests.support.compare import assert_rows_equal

NOTICE = {
    template.label: template.text.split() for template in reversed(LICENSE_NOTICES)
}
ROWS = [
    (1, "MIT License"),
    (2, "cc by cc by, CC-BY; the Apache\nLICENSE and the GNU General Public License"),
    (3, "submit license, mit licenses, mit\u00a0license, gnu general license, by cc"),
    (4, text(prose(4, 30), NOTICE["mit"], prose("after", 30))),
    (
        5,
        text(
            NOTICE["mit"][:20],
            ["three", "more", "words"],
            NOTICE["mit"][20:45],
            NOTICE["mit"][47:],
        ),
    ),
    (6, text(NOTICE["mit"][:25])),
    (7, text(NOTICE["bsd"][20:], NOTICE["bsd"][:20])),
    (8, text(NOTICE["agpl"])),
    (9, "All rights reserved. All rights reserved."),
    (10, text(prose(10, 50_000), ["mit", "license"])),
    *[(11, "cc by cc by"), (12, "the MIT License"), (None, None)] * 7,
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def found(spark):
    return scan_licenses(documents(spark, ROWS)).collect()


def get_inexact_spans(rows, doc_id):
    return [
        span
        for row in rows
        if row.doc_id == doc_id
        for span in row.spans
        if not span.exact
    ]


def test_license_name_spans_match_brute_force_including_duplicate_rows(found):
    def summarize_exact_spans(row):
        exact_spans = [span for span in row.spans if span.exact]
        starts = [span.start for span in exact_spans]
        labels = ",".join(sorted({span.label for span in exact_spans}))
        return (
            row.doc_id,
            row.n_words,
            len(exact_spans),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    assert_rows_equal(
        map(summarize_exact_spans, found),
        [(doc_id, *brute_force.match_license_names(body)) for doc_id, body in ROWS],
    )


def test_locates_notice_without_license_name(found):
    (span,) = get_inexact_spans(found, 4)
    assert (span.label, span.start, span.stop, span.similarity) == (
        "mit",
        30,
        30 + len(NOTICE["mit"]) + 1,
        1.0,
    )


def test_alignment_diagonals_shifted_by_edits_merge_into_one_span(found):
    (span,) = get_inexact_spans(found, 5)
    assert (span.label, span.start) == ("mit", 0)
    assert span.similarity == pytest.approx(1 - 5 / span.stop)


def test_truncated_and_reordered_notices_fail_verification(found):
    assert get_inexact_spans(found, 6) == get_inexact_spans(found, 7) == []


def test_selects_best_match_among_similar_notices(found):
    assert [span.label for span in get_inexact_spans(found, 8)] == ["agpl"]


def test_repeated_short_notice_yields_separate_spans(found):
    assert [(span.start, span.stop) for span in get_inexact_spans(found, 9)] == [
        (0, 3),
        (3, 6),
    ]


def test_plan_avoids_python_udfs_and_cross_joins_and_empty_input_returns_no_rows(spark):
    plan = (
        scan_licenses(documents(spark, ROWS[:1]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), [Template("none", "...")])
