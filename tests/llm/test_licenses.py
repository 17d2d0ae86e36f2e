"""Tests for license scanning. The notices used here are deliberately altered."""

import random
import re

import pytest

from earnspan.llm.license_templates import NOTICES
from earnspan.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan

LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def scan_licenses_brute_force(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_matches_license_names_on_consecutive_words(spark):
    rng = random.Random(1)
    fragments = [
        *"CC by MIT mİt Apache License licenseé public 2".split(),
        "GNU General Public",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice("  -\n_\xa0")
            for _ in range(rng.randint(1, 40))
        )
        for _ in range(300)
    ]
    duplicate_row = (500, "cc by cc by", None, None)
    rows = (
        make_document_rows([*texts, generate_text(rng, 50_000) + " MIT License"])
        + make_edge_case_rows()
    )
    rows += [
        duplicate_row,
        duplicate_row,
        (500, "mit license", None, None),
        (None, "a cc-by", None, None),
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    expected = [(doc_id, *scan_licenses_brute_force(text)) for doc_id, text, *_ in rows]
    assert sorted((row[:6] for row in scanned_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert "Python" not in get_physical_plan(scanned_df)


def test_matches_edited_notice_as_one_span_and_ignores_fragment(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    edited = notice.replace("hereby ", "").replace(
        "any person", "any nice and kind person"
    )
    texts = [
        f"one two {notice} three",
        f"one {edited}",
        notice[:60],
        "Shared under CC BY-NC 4.0.",
    ]
    docs = documents(spark, make_document_rows(texts))
    spans = sorted(find_license_spans(docs).collect())
    assert [span[:4] for span in spans] == [
        (0, "mit", 2, 51),
        (1, "mit", 3, 52),
        (3, "cc-by", 2, 4),
        (3, "cc-by-nc", 2, 5),
    ]
    # The two words before the first edit are too few to seed a match, so the span omits them too.
    edit_distance = len("permission is hereby ") + len("nice and kind ")
    assert spans[0].similarity == 1
    assert spans[1].similarity == pytest.approx(1 - edit_distance / len(spans[0].span))
    scanned_df = scan_licenses(docs).select("doc_id", "base_labels", "labels", "score")
    assert sorted(scanned_df.collect()) == [
        (0, "", "mit", 1.0),
        (1, "", "mit", spans[1].similarity),
        (2, "", "", 0.0),
        (3, "cc-by", "cc-by,cc-by-nc", 1.0),
    ]


def test_long_insertion_or_deletion_does_not_split_span(spark):
    notice = next(template.text for template in NOTICES if template.label == "mit")
    insertions = [
        "at https www example org tools docs",
        "x " * 59 + "x",
        "x " * 79 + "x",
    ]
    texts = [
        notice.replace("documentation files", f"documentation files {x}")
        for x in insertions
    ]
    texts.append(
        notice.replace(
            "without restriction, including without limitation the rights", ""
        )
    )
    texts.append(f"{notice} {notice} {texts[0]}")
    docs = documents(spark, make_document_rows(texts))
    spans = sorted(find_license_spans(docs).collect())
    expected_spans = [
        (0, 0, 56),
        (1, 0, 109),
        (3, 0, 42),
        (4, 0, 49),
        (4, 49, 98),
        (4, 98, 154),
    ]
    assert [
        (span.doc_id, span.start_word, span.end_word) for span in spans
    ] == expected_spans
    assert spans[0].similarity == pytest.approx(
        1 - (len(insertions[0]) + 1) / len(spans[0].span)
    )
    low_threshold_spans = find_license_spans(
        docs.filter("doc_id = 2"), min_similarity=0.6
    ).collect()
    assert [span[:4] for span in low_threshold_spans] == [(2, "mit", 0, 129)]


def test_identifies_license_from_later_clause(spark):
    disclaimer = (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS {}BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
        "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE "
        "SOFTWARE."
    )
    clauses = [
        "This copyright notice shall be included in all copies or substantial portions of it.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        "PARTICULAR PURPOSE.",
        disclaimer.format("OR COPYRIGHT HOLDERS "),
        disclaimer.format(""),
    ]
    results = sorted(
        scan_licenses(documents(spark, make_document_rows(clauses))).collect()
    )
    assert [row.labels for row in results] == [
        "",
        "mit",
        "bsd",
        "gpl",
        "mit",
        "unlicense",
    ]
    assert not any(row.n_base for row in results)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
