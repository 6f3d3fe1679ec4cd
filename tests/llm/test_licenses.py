import random

import pytest

from lotline.llm.license_templates import TEMPLATES, LicenseTemplate
from lotline.llm.licenses import LicenseScanConfig, matching_blocks, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    ngrams,
    split_at_punctuation,
    words,
)
from tests.support import records, collect_sorted_tuples


def brute_force_matches(texts, config):
    bigram_sets = [
        set(ngrams(split_at_punctuation(template.text), 2))
        for template in config.templates
    ]
    for doc_id, text in enumerate(texts):
        doc_bigrams = ngrams(split_at_punctuation(text), 2)
        for start in range(0, len(doc_bigrams), config.stride):
            for template_index, template_bigrams in enumerate(bigram_sets):
                containment = len(
                    template_bigrams.intersection(
                        doc_bigrams[start : start + 2 * config.stride]
                    )
                ) / len(template_bigrams)
                if containment >= config.containment:
                    yield doc_id, start, template_index, containment


@pytest.mark.parametrize("containment", [0.5, 0.8])
def test_matching_blocks_equal_brute_force(spark, containment):
    # A six-word vocabulary puts many blocks just above or below the threshold.
    templates = [
        LicenseTemplate(f"t{seed}", "any", " ".join(words(seed, 3 + 2 * seed, 6)))
        for seed in range(8)
    ]
    config = LicenseScanConfig(templates, {}, containment)
    rng = random.Random(1)
    texts = [" ".join(words(seed, rng.randrange(90), 6)) for seed in range(100, 160)]
    expected = sorted(brute_force_matches(texts, config))
    assert (
        collect_sorted_tuples(
            matching_blocks(documents(spark, texts), config).drop("label")
        )
        == expected
    )
    assert len(expected) > 100


def test_labels_license_notices_at_any_position(spark):
    mit_text = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    texts = [
        f"{random_text(1, 5000)} {mit_text.replace('person', 'body').replace(', ', ',\n# ')} {random_text(2, 50)}",
        "CC BY-NC, or under the MIT license. cc by nc",
        "This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.",
        "Licensed under CC BY-SA 4.0",
        "The MIT campus is under the river, license or not: cc by",
        "nc",
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, texts, 1)).drop("n_words", "score")
    )
    assert actual == [
        (0, 0, None, None, "", "mit"),
        (1, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit"),
        (2, 0, None, None, "", "all-rights-reserved,gpl-3"),
        (3, 0, None, None, "", "cc-by-sa"),
        (4, 0, None, None, "", ""),
        (5, 0, None, None, "", ""),
    ]


def test_handles_edge_case_rows(spark):
    rows = records(scan_licenses(edge_case_documents(spark)))
    assert sorted(row["n_words"] for row in rows) == sorted(
        len(split_at_punctuation(row[1])) for row in EDGE_CASE_ROWS
    )
    assert {(row["labels"], row["score"]) for row in rows} == {("", 0)}
    assert records(scan_licenses(edge_case_documents(spark).limit(0))) == []
