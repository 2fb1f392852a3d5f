"""Test line rules on synthetic pages, and quality metrics against a pure-Python reference."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wordmill.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    clean_documents,
)

LINE_RULE_CASES = {
    "Home | News | Sport | Weather": "navigation",
    "« Previous page": "navigation",
    "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
    "buy$$$ now### and&&& win***.": "symbols",
    "CLICK HERE!! TO WIN!!": "capitals",
    "a heading without an end": "punctuation",
    "Dr. Who and then a long list of keywords that never comes to an end": "punctuation",
    "She went home.": None,
    "It costs $5 & no more, he said: “Take it!” ": None,
    "A full sentence that is followed by a note mark. [12]": None,
    "これは NASA の文です。": None,
    " \t": None,
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    freqs = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if freqs[trigram] > 1
        for n in range(3)
    }
    counts = len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated), failed


def test_line_failure_reports_expected_rule(spark):
    failure = QualityRules().line_failure(F.col("text"))
    assert (
        dict(
            documents(spark, enumerate(LINE_RULE_CASES))
            .select("text", failure)
            .collect()
        )
        == LINE_RULE_CASES
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "é\t", "<c> ", "\n", "\r\n", "😀 "]
    data = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=2 * n))) for n in range(60)
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert rows(
        apply_quality_rules(documents(spark, data)).select(columns)
    ) == sort_rows((doc_id, *reference_metrics(text or "")) for doc_id, text in data)


def test_drops_documents_only_when_too_little_text_remains(spark):
    body = generate_text(1)
    menu = "Home | News | Sport | Weather"
    junk = " ".join(f"{word}***" for word in generate_text(2).split())
    texts = [body, f"{menu}\n{body}", f"{body}\n{junk}", "Short.", None]
    docs_df = documents(spark, enumerate(texts))
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert rows(cleaned_df.select("doc_id", "text", "kept")) == [
        (n, body, "extra") for n in (0, 1)
    ]


def test_filtering_computes_metrics_once_in_jvm(odd_documents, no_documents, capsys):
    clean_documents(odd_documents).explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1 and not re.search(
        "Exchange|Python|Filter.*regexp", plan
    )
    assert clean_documents(no_documents).collect() == []
