"""Tests that the filtered join matches a brute-force comparison of passages and templates."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from quotemill.llm.licenses import WORD_PATTERN, containment_join, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
    table,
)
from tests.support.compare import collect_rows, sorted_rows


def extract_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def reference_license_findings(text, percent=90):
    words, findings = extract_words(text), []
    for template in LICENSE_TEMPLATES:
        template_words = extract_words(template.text)
        stride = len(template_words)
        for offset in range(0, len(words), 1 if template.phrase else stride):
            if template.phrase:
                overlap = len(set(template_words)) * (
                    words[offset : offset + len(template_words)] == template_words
                )
            else:
                overlap = len(
                    set(template_words) & set(words[offset : offset + 2 * stride])
                )
            if 100 * overlap >= percent * len(set(template_words)):
                findings.append(
                    (
                        offset,
                        template.label,
                        template.phrase,
                        overlap / len(set(template_words)),
                    )
                )
    return len(words), tuple(sorted(findings))


def run_license_scan(docs_df, **options):
    return Counter(
        (doc_id, n_words, tuple(tuple(finding.values()) for finding in findings))
        for doc_id, n_words, findings in collect_rows(scan_licenses(docs_df, **options))
    )


def test_containment_join_matches_brute_force_on_random_sets(spark):
    rng = random.Random(0)
    int_list_type = pa.list_(pa.int32())
    sets = [(n, sorted(rng.sample(range(20), rng.randrange(15)))) for n in range(300)]
    token_lists = [sorted(rng.sample(range(20), rng.randint(3, 9))) for _ in range(30)]
    patterns = [
        (n, tokens, rng.randint(2, len(tokens))) for n, tokens in enumerate(token_lists)
    ]
    joined_df = containment_join(
        table(spark, sets, n=pa.int32(), members=int_list_type),
        table(
            spark, patterns, pattern=pa.int32(), tokens=int_list_type, needed=pa.int32()
        ),
    )
    assert to_row_multiset(joined_df, "n", "pattern", "overlap") == Counter(
        (n, pattern_id, overlap)
        for n, members in sets
        for pattern_id, tokens, min_overlap in patterns
        if (overlap := len({*members} & {*tokens})) >= min_overlap
    )


@pytest.mark.parametrize("percent", [70, 90])
def test_detects_partial_notices_at_any_offset(spark, like_a_cluster, percent):
    rng, rows = random.Random(percent), []
    for doc_id in range(200):
        notice = [
            w for w in rng.choice(LICENSE_TEMPLATES).text.split() if rng.random() > 0.1
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, doc_id),
                        "\n".join(notice),
                        generate_text(0, 9),
                    ]
                ),
            )
        )
    expected = Counter(
        (doc_id, *reference_license_findings(text, percent)) for doc_id, text in rows
    )
    assert 60 < sum(bool(findings) for _, _, findings in expected) < 200
    assert run_license_scan(documents(spark, rows), threshold=percent / 100) == expected


def test_templates_do_not_match_other_license_labels():
    for template, other_template in permutations(LICENSE_TEMPLATES, 2):
        labels = {
            label for _, label, _, _ in reference_license_findings(template.text)[1]
        }
        assert (
            template.label == other_template.label or other_template.label not in labels
        )


def test_long_template_does_not_affect_other_matches(spark):
    long_license = generate_text(1, 3000, "de")
    scattered_phrase = (
        f"All {generate_text(2, 20)} rights {generate_text(3, 20)} reserved"
    )
    rows = list(
        enumerate(
            [
                scattered_phrase,
                f"{generate_text(4, 77)} All rights reserved.",
                "cc by nc",
            ]
        )
    )
    docs_df = documents(spark, [*rows, (3, f"{generate_text(5, 4000)} {long_license}")])
    actual = run_license_scan(
        docs_df, templates=[*LICENSE_TEMPLATES, LicenseTemplate("long", long_license)]
    )
    expected = Counter((n, *reference_license_findings(text)) for n, text in rows)
    assert actual == expected + Counter([(3, 7000, ((3000, "long", False, 1.0),))])
    assert (0, 43, ()) in actual


def test_handles_edge_case_rows(odd_docs):
    assert run_license_scan(odd_docs) == Counter(
        (n, *reference_license_findings(text)) for n, text in EDGE_CASE_ROWS
    )


def test_reports_findings_per_row_and_scans_long_texts_in_full(spark):
    rows = [
        (None, "cc by nc"),
        (None, "none"),
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "none"),
    ]
    rows.append((2, f"{generate_text(2, 30_000)} CC-BY-NC"))
    assert run_license_scan(documents(spark, rows)) == Counter(
        (n, *reference_license_findings(t)) for n, t in rows
    )


def test_handles_empty_input(no_docs):
    assert not run_license_scan(no_docs)


def test_license_mentions_matches_hand_computed_values(spark, tmp_path):
    texts = [
        "CC BY-NC cc_by_nc; Apache License, Version 2.0. All rights reserved",
        "the MIT license under écc by nc",
        "Released under the GNU General Public License.",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted_rows(queries.license_mentions(spark, str(tmp_path))) == [
        (
            0,
            14,
            3,
            0,
            6,
            "apache-2,cc-by-nc",
            "all-rights-reserved,apache-2,cc-by-nc",
            1.0,
        ),
        (1, 7, 0, None, None, "", "", 0.0),
        (2, 7, 0, None, None, "", "gpl", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
