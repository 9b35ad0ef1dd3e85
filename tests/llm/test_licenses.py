"""Test licence scanning against a pure-Python bigram-set reference. The copyright holders are fictional."""

from __future__ import annotations

import random
import re
from functools import cache
from itertools import combinations, pairwise

import pytest

from claimstrata.llm import queries
from claimstrata.llm.license_templates import standard_templates
from claimstrata.llm.licenses import read_templates, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    replace_random_words,
    prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import plan_of, rows_of

FULL_TEXTS = {
    name: template for name, template in standard_templates() if len(template) > 500
}


@cache
def bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def find_best_template(text: str) -> tuple[str | None, float | None]:
    text_bigrams = bigrams(text)
    candidates = [(name, bigrams(template)) for name, template in standard_templates()]
    neg_dice, name = min(
        (
            -2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams)),
            name,
        )
        for name, template_bigrams in candidates
    )
    return (name, -neg_dice) if -neg_dice >= 0.8 else (None, None)


def find_best_passage_match(text: str) -> tuple[str | None, float | None]:
    """Return the full-text match, falling back to the best match over all spans of consecutive sentences."""
    if (full_match := find_best_template(text))[0]:
        return full_match
    sentences = re.split(r"[.!?](?!\w)|\n", text)
    span_matches = [
        find_best_template(" ".join(sentences[start:stop]))
        for start, stop in combinations(range(len(sentences) + 1), 2)
    ]
    return min(
        (match for match in span_matches if match[0]),
        key=lambda match: (-match[1], match[0]),
        default=full_match,
    )


def test_size_pruning_preserves_all_matches(spark):
    rng, texts = random.Random(1), []
    for _, template in standard_templates()[::3] + list(FULL_TEXTS.items()) * 8:
        num_words = len(template.split())
        texts.append(
            replace_random_words(rng, template, rng.randrange(num_words // 6 + 1))
        )
        texts.append(
            " ".join(template.split()[: rng.randint(num_words // 2, num_words)])
        )
        texts.append(
            " ".join([*template.split(), prose(rng, rng.randrange(num_words))])
        )
    expected = [
        (doc_id, *find_best_passage_match(text)) for doc_id, text in enumerate(texts)
    ]
    assert 0.2 < sum(name is None for _, name, _ in expected) / len(texts) < 0.8
    assert (
        sorted(
            rows_of(
                scan_licenses(create_documents_df(spark, texts)).select(
                    "doc_id", "license", "dice"
                )
            )
        )
        == expected
    )


def test_file_paragraph_and_line_matches_report_line_ranges(spark):
    filler = prose(random.Random(2), 100_000)
    gpl_notice = dict(standard_templates())["GPL-3.0-or-later"].replace("\n", "\r\n# ")
    texts = [
        f"Copyright (c) 2031 Quill and Rook\nAll rights reserved.\n\n{FULL_TEXTS['BSD-3-Clause']}",
        f"{filler}\nRELEASED UNDER THE MIT LICENCE!\n{filler}\nLicensed under CC BY-NC 4.0.",
        f"{filler}\n#\n# {gpl_notice}\n#\nimport os",
    ]
    matches_per_doc = [
        row.matches
        for row in scan_licenses(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert [[tuple(match) for match in matches] for matches in matches_per_doc] == [
        [
            (
                "BSD-3-Clause",
                find_best_template(texts[0].partition("\n")[2])[1],
                1,
                texts[0].count("\n") + 1,
            )
        ],
        [("CC-BY-NC-4.0", 1.0, 4, 4), ("MIT", 1.0, 2, 2)],
        [("GPL-3.0-or-later", 1.0, 3, 5)],
    ]


@pytest.mark.parametrize("name", sorted(FULL_TEXTS))
def test_detects_multi_paragraph_license_in_long_text(spark, name):
    filler = prose(random.Random(3), 2000)
    template = FULL_TEXTS[name]
    header = (
        f"Copyright 2031 Quill and Rook\nAll rights reserved.\n\n{template}".replace(
            "\n", "\n * "
        )
    )
    texts = [
        f"{filler}\n{template}\n{filler}",
        f"{header}\n{filler}",
        f"{filler}. {' '.join(template.split())} {filler}",
    ]
    matches_per_doc = [
        row.matches
        for row in scan_licenses(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert [
        [tuple(match) for match in matches if match.license == name]
        for matches in matches_per_doc
    ] == [
        [(name, 1.0, 2, 2 + template.count("\n"))],
        [(name, 1.0, 4, 4 + template.count("\n"))],
        [(name, 1.0, 1, 1)],
    ]
    assert [len(matches) for matches in matches_per_doc] == [1, 2, 1]


def test_inline_notices_and_adjacent_licenses_each_match_once(spark):
    filler = prose(random.Random(4), 300)
    mit = FULL_TEXTS["MIT"]
    texts = [
        f"{filler}. Released under the MIT License. {filler} | Licensed under CC BY 4.0 | {filler}",
        "\n".join(
            [
                filler,
                mit,
                mit.replace("substantial", "large"),
                FULL_TEXTS["BSD-3-Clause"],
            ]
        ),
    ]
    matches_per_doc = [
        row.matches
        for row in scan_licenses(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert [
        [(match.license, match.first_line) for match in matches]
        for matches in matches_per_doc
    ] == [
        [("CC-BY-4.0", 1), ("MIT", 1)],
        [("BSD-3-Clause", 26), ("MIT", 2), ("MIT", 14)],
    ]


def test_scan_scales_to_many_notices_in_one_text(spark):
    text = (
        "All rights reserved.\nsome words\n\nReleased under\nthe MIT License.\n\n"
        * 20_000
    )
    counts = (
        scan_licenses(create_documents_df(spark, [text]))
        .selectExpr("inline(matches)")
        .groupBy("license")
        .count()
    )
    assert rows_of(counts) == [
        ("LicenseRef-All-Rights-Reserved", 20_000),
        ("MIT", 20_000),
    ]


def test_ties_break_by_name_and_short_templates_never_match(spark):
    templates = [
        ("b", "free for all"),
        ("a", "Free, for ALL"),
        ("c", "free"),
        ("d", ""),
    ]
    actual = scan_licenses(
        create_documents_df(spark, ["free for all", "free", ""]), templates
    )
    assert rows_of(actual.select("doc_id", "license")) == [
        (0, "a"),
        (1, None),
        (2, None),
    ]
    with pytest.raises(ValueError, match="at least one"):
        scan_licenses(actual, [])


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    actual = scan_licenses(docs.union(docs)).select(
        "license", "dice", "matches", "lines"
    )
    assert rows_of(actual) == [(None, None, [], "mine")] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_licenses(docs.limit(0)).collect() == []


def test_detects_all_notices_without_shuffle_or_python_udfs(spark, medium_book):
    actual = queries.license_scan(spark, medium_book)
    plan = plan_of(actual.filter("license IS NOT NULL"))
    assert (
        not re.findall("Exchange|Python|Arrow|from_json", plan)
        and plan.count("regexp_extract_all") == 1
    )
    expected_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, 'License|rights reserved')"
    assert rows_of(actual.filter("license IS NOT NULL").select("doc_id")) == rows_of(
        run_corpus_sql(expected_sql, medium_book)
    )


def test_reads_long_templates_from_directory(spark, tmp_path):
    # Both licences are made up for the test.
    rng = random.Random(7)
    license_texts = {"House-1.0": prose(rng, 1500), "House-2.0": prose(rng, 900)}
    for name, template in license_texts.items():
        (tmp_path / f"{name}.txt").write_text(template)
    templates = read_templates(spark, str(tmp_path))
    assert templates == list(license_texts.items())
    texts = [
        *(
            replace_random_words(rng, template, 20)
            for template in license_texts.values()
        ),
        prose(rng, 1500),
    ]
    actual = scan_licenses(create_documents_df(spark, texts), templates).select(
        "doc_id", "license"
    )
    assert rows_of(actual) == list(enumerate([*license_texts, None]))
    with pytest.raises(ValueError, match="one scan may have 10"):
        read_templates(spark, str(tmp_path), max_bytes=10)
