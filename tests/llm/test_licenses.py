import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import jobs
from quayside.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from quayside.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.corpus import make_edge_case_rows, make_dataframe, prose, read
from tests.support import collect_sorted_rows, sort_rows

TOKEN_SETS = st.sets(st.integers(0, 14), min_size=1)


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_mentions(text):
    tokens = words(text)
    return [
        (label, start)
        for start in range(len(tokens))
        for phrase, label in LICENSE_PHRASES.items()
        if " ".join(tokens[start : start + phrase.count(" ") + 1]) == phrase
    ]


def reference_notices(text, threshold):
    start = 0
    for block in map(
        words, re.split(r"""[.!?]["')]*[ \t\r]*\n|\n[ \t\r]*\n""", text or "")
    ):
        for template_id, template in enumerate(LICENSE_TEMPLATES):
            template_tokens = set(words(template.text))
            if (
                containment := len(template_tokens.intersection(block))
                / len(template_tokens)
            ) >= threshold:
                yield template_id, start, len(block), containment
        start += len(block)


@given(st.lists(TOKEN_SETS), TOKEN_SETS, st.sampled_from([0.1, 0.5, 0.7, 0.9, 1]))
def test_template_index_filters_have_no_false_negatives(templates, block, threshold):
    overlaps = [
        (template_id, len(tokens & block))
        for template_id, tokens in enumerate(templates)
    ]
    expected = [
        (n, overlap)
        for n, overlap in overlaps
        if overlap / len(templates[n]) >= threshold
    ]
    assert (
        sorted(TemplateIndex(templates, threshold).matches(sorted(block))) == expected
    )


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_scan_matches_brute_force(spark, threshold):
    rng = random.Random(12)

    def make_noisy_notice():
        sampled_words = [
            word
            for word in rng.choice(LICENSE_TEMPLATES).text.split()
            if rng.random() < 0.9
        ]
        return (
            " ".join(sampled_words)
            + rng.choice([".\n", "\n", "\r\n\r\n", " "])
            + prose(rng, 5)
        )

    texts = [" ".join(make_noisy_notice() for _ in range(3)) for _ in range(150)]
    rows = make_edge_case_rows(
        [*texts, "ends with MIT", "license starts", "cc cc.\nBY cc_by ccby écc by"]
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.mentions)),
            [notice[1:5] for notice in row.notices],
        )
        for row in scan_licenses(
            make_dataframe(spark, rows), min_containment=threshold
        ).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            len(words(text)),
            reference_mentions(text),
            list(reference_notices(text, threshold)),
        )
        for doc_id, text in rows
    )


def test_labels_use_mentions_and_best_notice_per_license_family(spark, tmp_path):
    modified_mit_notice = (
        "# Permission is hereby granted, free of charge, to any\n# human obtaining a copy of this "
        "software and associated documentation files."
    )
    texts = [
        None,
        modified_mit_notice,
        "Licensed under CC BY-NC-SA. Or: MIT license, CC BY",
    ]
    make_dataframe(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(jobs.detect_licenses(spark, str(tmp_path))) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 20, 0, None, None, "", "mit", 18 / 19),
        (2, 11, 3, 2, 9, "cc-by,mit", "cc-by,cc-by-nc-sa,mit", 1.0),
    ]


def test_empty_input(spark):
    assert scan_licenses(make_dataframe(spark, [])).collect() == []


def test_job_counts_all_license_mentions(spark, medium_dir):
    expected = [
        (doc_id, len(words(text)), len(reference_mentions(text)))
        for doc_id, text in read(medium_dir, "documents", "doc_id", "text")
    ]
    result_df = jobs.detect_licenses(spark, medium_dir)
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_base") == sorted(
        expected
    )
