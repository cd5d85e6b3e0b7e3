import math
import random
import re
from collections import defaultdict
from pathlib import Path

import pytest

from shelfwright.llm.license_notices import (
    STANDARD_NOTICES,
    SPDX_TAG,
    UNIDENTIFIED_LICENSE,
    load_notices,
)
from shelfwright.llm.licenses import BAND_ROWS, compute_num_bands, scan_licenses
from shelfwright.llm.queries import license_findings
from tests.llm.support import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_rows,
    assert_rows_equal,
    with_conflicting_columns,
)

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def detect_license_names(docs, notices=STANDARD_NOTICES):
    return scan_licenses(docs, notices).selectExpr(
        "doc_id", "array_sort(array_distinct(licenses.license))"
    )


def compute_max_containment(text, template):
    """Return the largest fraction of the template's shingles found in any text window 25% longer than the template."""
    text_shingles, template_shingles = (
        list(zip(w, w[1:], w[2:]))
        for w in (re.findall(r"\w+", s) for s in (text, template))
    )
    window_size = math.ceil(1.25 * len(template_shingles))
    return max(
        len(set(template_shingles).intersection(text_shingles[i : i + window_size]))
        for i in range(len(text_shingles))
    ) / len(set(template_shingles))


@pytest.mark.parametrize("similarity", [0.1, 0.2, 0.4])
def test_num_bands_is_minimal_for_target_miss_rate(similarity):
    num_bands = compute_num_bands(similarity, 1e-4)
    band_miss_rate = 1 - similarity**BAND_ROWS
    assert band_miss_rate**num_bands <= 1e-4 < band_miss_rate ** (num_bands - 1)


def test_each_standard_notice_matches_only_its_own_licenses(corpus):
    names_by_notice = defaultdict(set)
    for name, notice in STANDARD_NOTICES:
        names_by_notice[notice] |= {name} - {UNIDENTIFIED_LICENSE, SPDX_TAG}
    texts = [
        f"{generate_text(i, i % 70)}\n{notice.upper()}\n{generate_text(i, 9)}"
        for i, notice in enumerate(names_by_notice)
    ]
    result = scan_licenses(corpus(texts)).selectExpr(
        "doc_id", "licenses.license", "licenses.containment"
    )
    assert_rows_equal(
        result,
        [
            (i, sorted(names), [1.0] * len(names))
            for i, names in enumerate(names_by_notice.values())
        ],
    )


def test_realistic_notices_match_correct_license_or_none(corpus):
    gnu_preamble = "This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU"
    fsf_clause = "License as published by the Free Software\n * Foundation"
    # Some of the names and versions are made up for the test.
    cases = {
        f"{gnu_preamble} Lesser General Public {fsf_clause}; either version 2 of the License, or later.": [
            "LGPL-2.0"
        ],
        f"{gnu_preamble} Lesser General Public {fsf_clause}; either version 2.1 of the License, or later.": [
            "LGPL-2.1"
        ],
        f"{gnu_preamble} General Public {fsf_clause}; version 2 dated June, 1991.": [
            "GPL-2.0"
        ],
        f"All rights reserved. {gnu_preamble} General Public {fsf_clause}, either version 4 of the License.": [],
        f"{gnu_preamble} General Public {fsf_clause}, either version 2.5 of the License.": [],
        f"{gnu_preamble} Greater General Public {fsf_clause}, either version 3 of the License.": [],
        "This work is licensed under the GNU General Public License, version 1.": [
            "GPL-1.0"
        ],
        "Distributed under the GNU Affero General Public Licence v3.0 or under GPLv2.": [
            "AGPL-3.0",
            "GPL-2.0",
        ],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the Apache License, Version 2.5": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": [
            "MPL-2.0"
        ],
        "// Copyright 2020 The Authors. All rights reserved.\n// SPDX-License-Identifier: MIT": [
            "MIT"
        ],
        "# SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1"],
        "Photo: Ida Berg, CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "See <https://creativecommons.org/licenses/by-nc-sa/2.5/dk/>.": [
            "CC-BY-NC-SA-2.5"
        ],
        "Some prefer the GNU General Public License, version 3, to the Apache License 2.0.": [],
        "(c) 2024 Fjeld Press. All Rights Reserved.": ["Proprietary"],
    }
    assert_rows_equal(detect_license_names(corpus(cases)), enumerate(cases.values()))


def test_spdx_tag_yields_exactly_the_licenses_in_its_expression(corpus):
    # The LicenseRef identifier is made up for the test.
    cases = {
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
        "mit AND gpl-3.0-only */": ["GPL-3.0", "MIT"],
        "((GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause)": [
            "BSD-3-Clause",
            "GPL-2.0",
        ],
        "Apache-2.0 WITH LLVM-exception": ["Apache-2.0"],
        "Zlib AND (SSPL-1.0 OR LicenseRef-Fjeld)-->": [
            "LicenseRef-Fjeld",
            "SSPL-1.0",
            "Zlib",
        ],
        "MIT-CMU": ["MIT-CMU"],
        "BSD-3-Clause-Clear": ["BSD-3-Clause-Clear"],
        "Apache 2.0": ["Apache-2.0"],
        "GPL-3": ["GPL-3.0"],
        "MIT and third-party terms": ["MIT"],
        "MIT\nOR ISC": ["MIT"],
        "NOASSERTION. All rights reserved.": [],
        "tags belong in the first line": [],
        "": [],
    }
    texts = [
        *(f"# SPDX-License-Identifier: {expression}" for expression in cases),
        "ISC",
    ]
    assert_rows_equal(
        detect_license_names(corpus(texts).coalesce(1)),
        enumerate([*cases.values(), []]),
    )


def test_licenses_in_long_spdx_expression_have_adjacent_spans(corpus):
    parts = [
        "SPDX-License-Identifier: CC-BY-4.0",
        *["AND CC-BY-NC-4.0", "OR LGPL-2.1-or-later"] * 5_000,
    ]
    text = f"é😀 {' '.join(parts)}\n"
    [(_, matches)] = scan_licenses(corpus([text])).collect()
    assert [text[match.start : match.end] for match in matches] == parts
    assert [match.license for match in matches] == [
        "CC-BY-4.0",
        *["CC-BY-NC-4.0", "LGPL-2.1"] * 5_000,
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="This system keeps no licence texts."
)
def test_detects_full_license_texts_with_standard_notices_and_custom_templates(corpus):
    names, texts = zip(*load_notices(SYSTEM_LICENSES_DIR))
    spdx_ids = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}
    expected = (
        [spdx_ids.get(name, name if "." in name else f"{name}.0")] for name in names
    )
    assert_rows_equal(detect_license_names(corpus(texts)), enumerate(expected))
    reworded = corpus(
        f"{generate_text(i, 700)} {replace_random_words(text, i, len(text) // 400)}"
        for i, text in enumerate(texts)
    )
    assert_rows_equal(
        detect_license_names(reworded, load_notices(SYSTEM_LICENSES_DIR)),
        enumerate([name] for name in names),
    )


def test_distinguishes_similar_templates_without_key_phrases(corpus):
    first, second, unknown = (
        f"{generate_text(1, 30)} edition {edition} {generate_text(2, 30)}"
        for edition in (1, 2, 3)
    )
    result = detect_license_names(
        corpus([f"x {first[20:]}", second, unknown]),
        [("first", first), ("second", second)],
    )
    assert_rows_equal(result, [(0, ["first"]), (1, ["second"]), (2, [])])


def test_spans_use_code_point_offsets_and_edge_case_rows_have_no_matches(corpus):
    rows = [
        (1, "😀é All rights\n * reserved."),
        (2, "All rights"),
        (3, "reserved"),
        (4, "Å under the MPL v. 2.0."),
    ]
    expected = [
        (1, [("Proprietary", 1.0, 3, 25)]),
        (2, []),
        (3, []),
        (4, [("MPL-2.0", 1.0, 2, 22)]),
    ]
    result = scan_licenses(
        with_conflicting_columns(corpus([*rows, *make_edge_case_rows()]).coalesce(1))
    )
    assert_rows_equal(
        result, [*expected, *((doc_id, []) for doc_id, _ in make_edge_case_rows())]
    )
    assert_rows_equal(scan_licenses(corpus([])), [])


def test_reworded_notices_at_any_offset_match_brute_force(corpus):
    rng = random.Random(1)
    notices = [
        (f"made-up-{size}", generate_text(size, size, "north"))
        for size in (8, 15, 28, 54, 110)
    ]
    texts = []
    for seed in range(250):
        template = rng.choice(notices)[1]
        reworded = replace_random_words(
            template, seed, rng.randint(0, 1 + len(template) // 80)
        )
        texts.append(
            f"{generate_text(seed, rng.randint(0, 150))} {reworded} {generate_text(seed, rng.randint(0, 20))}"
        )
    scores = [
        [(name, compute_max_containment(text, template)) for name, template in notices]
        for text in texts
    ]
    expected = [
        (doc_id, [match for match in matches if match[1] >= 0.8])
        for doc_id, matches in enumerate(scores)
    ]
    assert 50 < sum(bool(matches) for _, matches in expected) < 230
    result = scan_licenses(corpus(texts), notices)
    assert_rows_equal(
        result.selectExpr(
            "doc_id", "arrays_zip(licenses.license, licenses.containment)"
        ),
        expected,
    )


def test_rejects_template_shorter_than_one_shingle(corpus):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(corpus([]), [("short", "MIT License")])


def test_license_findings_query_detects_verbatim_notices(spark, sample_dirs):
    result = dict(
        license_findings(spark, sample_dirs["medium"])
        .select("doc_id", "licenses")
        .collect()
    )
    rows = read_rows(sample_dirs["medium"], "documents", "doc_id", "text")
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    proprietary = {
        doc_id: {"Proprietary"}
        for doc_id, text in rows
        if "All rights reserved." in text
    }
    expected = {
        doc_id: {
            license_by_notice[notice] for notice in license_by_notice if notice in text
        }
        or proprietary.get(doc_id, set())
        for doc_id, text in rows
    }
    assert all(
        names <= set(result[doc_id].split(",")) for doc_id, names in expected.items()
    )
    assert (
        0 < sum(map(bool, result.values())) <= 1.2 * sum(map(bool, expected.values()))
    )
