"""Test licence spans against a naive search and a reference edit distance."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wordmill.llm.licenses import (
    LICENSE_TEMPLATES,
    LicenseTemplate,
    align_template,
    scan_licenses,
)

(BSD,) = (template.text for template in LICENSE_TEMPLATES if template.label == "bsd")


def tokenize_text(text):
    return LicenseTemplate("", text or "").words()


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@given(
    st.lists(st.sampled_from("abc"), max_size=6),
    st.lists(st.sampled_from("abcd"), max_size=9),
)
def test_alignment_finds_span_with_minimum_edit_distance(template, words):
    edits, start, stop = align_template(template, words)
    spans = [
        words[a:b] for a in range(len(words) + 1) for b in range(a, len(words) + 1)
    ]
    assert edits == edit_distance(template, words[start:stop])
    assert edits == min(edit_distance(template, span) for span in spans)


def test_finds_all_phrase_occurrences_including_overlaps(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["A ", "a-", "b_", "c\n", "é"], k=300)) for _ in range(20)
    ]
    templates = [
        LicenseTemplate("x", "a a a"),
        LicenseTemplate("y", "a b a b"),
        LicenseTemplate("z", "c a b"),
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)), templates)
    for doc_id, spans in result_df.select("doc_id", "spans").collect():
        words = tokenize_text(texts[doc_id])
        assert [(span.first_word, span.label) for span in spans] == [
            (start, template.label)
            for start in range(len(words))
            for template in templates
            if words[start : start + len(template.words())] == template.words()
        ]


def test_edited_notices_are_merged_across_diagonals(spark):
    edited = BSD.replace("binary forms", "binary or other forms").replace(
        " provided", ""
    )
    reordered = " ".join(tokenize_text(BSD)[11:] + tokenize_text(BSD)[:11])
    texts = [
        f"{generate_text(1, 24)} {notice} {generate_text(2)}"
        for notice in (BSD, edited, reordered, BSD[:60])
    ]
    texts += [f"{edited} {edited}", "Released UNDER the MIT-License; cc by nc."]
    results = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [[span[:2] for span in row.spans] for row in results] == [
        [(24, 44)],
        [(24, 45)],
        [],
        [],
        [(0, 21), (22, 43)],
        [(1, 4), (5, 7)],
    ]
    assert [row.score for row in results] == pytest.approx(
        [1, 18 / 21, 0, 0, 18 / 21, 1]
    )
    assert results[-1].labels == ["cc-by-nc", "mit"]


def test_edits_near_notice_boundaries_are_counted_once(spark):
    # The edited notices are synthetic test data.
    edit_positions = [(2, 5, 8), (12, 15, 18), (2, 5, 8, 11), (2, 5, 8, 11, 14)]
    notice = tokenize_text(BSD)
    edited = [
        ["x" if i in positions else word for i, word in enumerate(notice)]
        for positions in edit_positions
    ]
    texts = [
        f"{generate_text(1, 24)} {' '.join(words)} {generate_text(2)}"
        for words in edited
    ]
    results = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [[span[:2] for span in row.spans] for row in results] == [[(24, 44)]] * 3 + [
        []
    ]
    assert [row.score for row in results] == pytest.approx(
        [18 / 21, 18 / 21, 17 / 21, 0]
    )


def test_scores_match_full_text_alignment(spark):
    # The long template and all edits to the notices are synthetic test data.
    templates = [
        LicenseTemplate("bsd", BSD, 20),
        LicenseTemplate("long", generate_text(7, 60), 20),
    ]
    rng, texts, expected = random.Random(0), [], []
    for template in templates * 150:
        words = template.words()
        pos = rng.randrange(len(template.words()))
        for _ in range(rng.randint(0, template.max_edits() + 1)):
            pos = (pos + rng.randint(1, 4)) % len(words)
            words[pos : pos + 1] = rng.choice([[], ["x"], ["x", words[pos]]])
        texts.append(
            " ".join(
                [
                    generate_text(1, rng.randrange(20)),
                    *words,
                    generate_text(2, rng.randrange(20)),
                ]
            )
        )
        edits = align_template(template.words(), tokenize_text(texts[-1]))[0]
        expected.append(
            1 - edits / len(template.words()) if edits <= template.max_edits() else 0
        )
    results = sorted(
        scan_licenses(documents(spark, enumerate(texts)), templates).collect()
    )
    assert [row.score for row in results] == pytest.approx(expected)


def test_returns_one_result_per_edge_case_row(spark):
    input_rows = [
        *EDGE_CASE_ROWS,
        (None, "cc by nc"),
        (21, "cc by nc"),
        (50, "cc by nc"),
        (50, "cc by nc"),
    ]
    result_df = scan_licenses(documents(spark, input_rows))
    assert rows(result_df.selectExpr("doc_id", "n_words", "size(spans)")) == sort_rows(
        (doc_id, len(tokenize_text(text)), int(text == "cc by nc"))
        for doc_id, text in input_rows
    )


def test_handles_empty_input_and_rejects_short_templates(no_documents):
    assert scan_licenses(no_documents).collect() == []
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(no_documents, [LicenseTemplate("short", "two words")])
