import math
import re

import pytest

from strainline.llm.license_scan import Banding, scan_licenses
from strainline.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

PERMISSION_GRANT_TEMPLATE = next(
    template
    for template in LICENSE_TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def get_shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("stride, sizes", [(8, [1, 6]), (16, [7, 12]), (64, [30, 51])])
def test_banding_bounds_false_negative_rate_at_minimum_similarity(stride, sizes):
    banding = Banding.for_templates(stride, sizes, containment=0.8, miss_chance=1e-4)
    for size in sizes:
        overlap = math.ceil(0.8 * size)
        similarity = overlap / (2 * stride + size - overlap)
        assert (1 - similarity**banding.rows) ** banding.bands <= 1e-4


def test_each_template_matches_only_its_own_license_at_any_offset(spark):
    rows = [
        (n, f"{generate_text(n, n)}\n{template.text.upper()}! {generate_text(-n, 9)}")
        for n, template in enumerate(LICENSE_TEMPLATES)
    ]
    scan_df = scan_licenses(make_documents_df(spark, rows))
    assert {
        row.doc_id: [tuple(match) for match in row.licenses]
        for row in scan_df.collect()
    } == {
        n: [(template.license, 1.0, n, n + len(re.findall(r"[^\W_]+", template.text)))]
        for n, template in enumerate(LICENSE_TEMPLATES)
    }
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(scan_df))


def test_edited_fragmented_and_combined_notices_with_edge_case_rows(spark):
    words = PERMISSION_GRANT_TEMPLATE.text.split()
    edited = " ".join([*words[:20], "kindly", *words[21:]])
    rows = [
        (1, edited),
        (2, " ".join(words[:30])),
        (3, " ".join([*words[:25], generate_text(0, 300), *words[23:]])),
        (
            4,
            f"{generate_text(1, 30_000)} Licensed under CC BY-NC 4.0. All rights reserved.",
        ),
        (
            5,
            "GNU General Public License, version 2 or GNU General Public License, version 3",
        ),
        *[(None, "all rights reserved " * 300)] * 2,
    ]
    containment = len(
        get_shingles(edited) & get_shingles(PERMISSION_GRANT_TEMPLATE.text)
    ) / len(get_shingles(PERMISSION_GRANT_TEMPLATE.text))
    results = scan_licenses(
        make_documents_df(spark, [*rows, *make_edge_case_rows()])
    ).collect()
    assert to_multiset(
        (row.doc_id, *(match[:2] for match in row.licenses)) for row in results
    ) == to_multiset(
        [
            *[(1, ("MIT", containment)), (2,), (3,)],
            (4, ("All-Rights-Reserved", 1.0), ("CC-BY-NC-4.0", 1.0)),
            (5, ("GPL-2.0", 1.0), ("GPL-3.0", 1.0)),
            *[(None, ("All-Rights-Reserved", 1.0))] * 2,
            *(row[:1] for row in make_edge_case_rows()),
        ]
    )


def test_empty_input_and_template_shorter_than_shingle(spark):
    assert (
        scan_licenses(
            make_documents_df(spark, []), [PERMISSION_GRANT_TEMPLATE]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="shorter than a shingle"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("Short", "two words")]
        )
