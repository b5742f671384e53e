"""Tests that line deduplication drops template lines, keeps prose and matches a reference parser."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.line_dedup import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text
from tests.support.compare import sorted_rows


def test_masks_variable_fields_and_separates_templates_in_same_leaf(
    spark, like_a_cluster
):
    # Synthetic bylines and notices. The first two templates have the same length and leading tokens.
    def make_page_lines(n):
        name = generate_text(n, 2).replace(" ", "")
        return [
            f"Posted by {name} on 2024-05-{n} in the garden section",
            generate_text(n),
            f"Posted by mistake? Write to {name} at our desk",
            "",
            f"{n}  readers\tliked this\r",
            f"Posted by {generate_text(-n, 7)}",
        ]

    docs_df = documents(
        spark, [(n, "\n".join(make_page_lines(n))) for n in range(1, 13)]
    )
    assert sorted_rows(find_recurring_templates(docs_df)) == [
        ("<*> readers liked this", 12, 12),
        ("Posted by <*> on <*> in the garden section", 12, 12),
        ("Posted by mistake? Write to <*> at our desk", 12, 12),
    ]
    assert sorted_rows(drop_template_lines(docs_df)) == [
        (n, "\n".join(make_page_lines(n)[1::2]), 6, 3) for n in range(1, 13)
    ]


def test_enforces_min_docs_and_variable_field_limit(spark):
    def make_templated_line(n, seed, n_fields):
        words = generate_text(seed, 20).split()
        for field in range(n_fields):
            words[3 + 5 * field] = f"{'xyzwv'[n]}{'abcd'[field]}"
        return " ".join(words)

    def make_page_lines(n):
        return [
            "in five",
            make_templated_line(n, 1, 3),
            make_templated_line(n, 2, 4),
            *["in four"] * 3 * (n > 0),
        ]

    docs_df = documents(spark, [(n, "\n".join(make_page_lines(n))) for n in range(5)])
    actual = sorted_rows(drop_template_lines(docs_df).select("doc_id", "text"))
    assert actual == [(n, "\n".join(make_page_lines(n)[2:])) for n in range(5)]


def test_large_leaf_matches_reference_parser(spark):
    rng = random.Random(0)
    pages = [
        [("a", "b", *rng.choices("cdefgh", [9, 6, 4, 3, 2, 2], k=6)) for _ in range(4)]
        for _ in range(600)
    ]
    support = Counter(
        indexed_token
        for page in pages
        for line in page
        for indexed_token in enumerate(line)
    )

    def extract_template(line):
        min_support = sorted(
            (support[indexed_token] for indexed_token in enumerate(line)), reverse=True
        )[5]
        return tuple(
            indexed_token
            for indexed_token in enumerate(line)
            if support[indexed_token] >= min_support
        )

    doc_freq = Counter(
        template for page in pages for template in set(map(extract_template, page))
    )
    cleaned_pages = [
        [line for line in page if doc_freq[extract_template(line)] < 5]
        for page in pages
    ]
    assert 500 < sum(map(len, cleaned_pages)) < 2000
    texts, expected = (
        ["\n".join(map(" ".join, page)) for page in corpus]
        for corpus in (pages, cleaned_pages)
    )
    cleaned_df = drop_template_lines(documents(spark, enumerate(texts)))
    assert sorted_rows(cleaned_df.select("doc_id", "text")) == list(enumerate(expected))


def test_handles_edge_case_rows(odd_docs):
    docs_df = odd_docs.withColumn("n_lines", F.lit("stale"))
    cleaned_df = drop_template_lines(docs_df, TemplateTreeConfig(min_docs=2))
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    n_lines = {
        text: 0 if text is None else len(text.split("\n")) for _, text in EDGE_CASE_ROWS
    }
    assert to_row_multiset(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == Counter(
        (n, "", 1, 1) if text == generate_text(1) else (n, text, n_lines[text], 0)
        for n, text in EDGE_CASE_ROWS
    )


def test_handles_empty_input(no_docs):
    assert drop_template_lines(no_docs).isEmpty()


def test_boilerplate_lines_drops_common_lines_with_few_false_positives(
    spark, sample_dir
):
    texts = dict(
        list(
            to_row_multiset(
                queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
            )
        )
    )
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[line].add(doc_id)
    cleaned = dict(
        list(
            to_row_multiset(
                queries.boilerplate_lines(spark, sample_dir), "doc_id", "text"
            )
        )
    )
    assert cleaned.keys() == texts.keys()
    dropped_lines = doc_ids_by_line.keys() - {
        line for text in cleaned.values() for line in text.split("\n")
    }
    common_lines = {
        line
        for line, doc_ids in doc_ids_by_line.items()
        if len(doc_ids) >= 5 and line.strip()
    }
    assert common_lines and common_lines <= dropped_lines
    assert len(dropped_lines - common_lines) < 0.01 * len(doc_ids_by_line)
