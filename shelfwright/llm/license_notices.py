"""License notice templates, as `(license_id, template)` pairs.

Licenses use their SPDX identifiers, without '-only' or '-or-later'. Key phrases in [[double brackets]] distinguish
similar licenses and must match exactly. Versions are normalized, so 'version 2', 'v2' and '2.0' do not need separate
templates.
"""

from collections.abc import Iterator
from pathlib import Path

# Reported only if the text has no license grant, since many licenses also start with 'All rights reserved'.
PROPRIETARY_LICENSE = "Proprietary"
# Placeholder for a grant whose license no template identifies. Never reported.
UNIDENTIFIED_LICENSE = "NOASSERTION"
# Placeholder for an SPDX tag. The licenses in the expression after the tag are reported instead.
SPDX_TAG = "SPDX"

# Phrases before a license name that distinguish a declaration from a mere mention.
_LEAD_IN_PHRASES = ("under", "under the", "terms of the", "License:")

# Versioned license families: their names, and for each version the date in the heading of its full text.
_GNU_LICENSES = {
    "GPL": (
        ["GNU General Public License", "GNU GPL", "GPL"],
        {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"},
    ),
    "LGPL": (
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL",
        ],
        {"2.0": "June 1991", "2.1": "February 1999", "3.0": "29 June 2007"},
    ),
    "AGPL": (
        ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
        {"3.0": "19 November 2007"},
    ),
    "GFDL": (
        ["GNU Free Documentation License"],
        {"1.1": "March 2000", "1.2": "November 2002", "1.3": "3 November 2008"},
    ),
}
_VERSIONED_LICENSES = _GNU_LICENSES | {
    "Apache": (
        ["Apache License", "Apache Software License", "Apache"],
        {"1.1": "Copyright", "2.0": "January 2004"},
    ),
    "MPL": (
        ["Mozilla Public License", "MPL"],
        dict.fromkeys(["1.0", "1.1", "2.0"], "1. Definitions"),
    ),
    "EPL": (
        ["Eclipse Public License"],
        dict.fromkeys(["1.0", "2.0"], "The accompanying program"),
    ),
    "CDDL": (
        ["Common Development and Distribution License (CDDL)"],
        dict.fromkeys(["1.0", "1.1"], "1. Definitions"),
    ),
    "OFL": (["SIL Open Font License"], {"1.1": "26 February 2007"}),
    "BSL": (["Boost Software License"], {"1.0": "August 17th, 2003"}),
    "Artistic": (["Artistic License"], {"2.0": "Copyright"}),
    "PSF": (
        ["Python Software Foundation License"],
        {"2.0": "1. This License Agreement"},
    ),
}

# Creative Commons abbreviations mapped to their full names, and the versions of the license suite.
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-NC-SA": [
        "Attribution-NonCommercial-ShareAlike",
        "Attribution-NonCommercial-Share Alike",
    ],
    "BY-NC-ND": [
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ],
}
_CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# Clauses shared by the short permissive licenses.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to [[deal in the Software without restriction]], including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished"
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose [[with or without fee]]"
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, [[with or without modification]], are permitted provided that "
    "the following conditions are met:"
)
_BSD_NOTICES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. [[Redistributions in binary form]] must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the"
)
_BSD_ADVERTISING = "[[All advertising materials]] mentioning features or use of this software must display"
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to [[endorse or promote]] "
    "products derived from this software without specific prior written permission."
)

# Licenses identified by their terms rather than by a heading.
_TERMS_TEMPLATES = (
    ("MIT", f"{_MIT_GRANT} to do so, [[subject to the following conditions]]"),
    ("MIT-0", f"{_MIT_GRANT} [[to do so. The Software is provided]]"),
    (
        "ISC",
        f"{_ISC_GRANT} is hereby granted, [[provided that the above copyright notice]]",
    ),
    ("0BSD", f"{_ISC_GRANT} is [[hereby granted. The software is provided]]"),
    ("BSD", _BSD_GRANT),
    (
        "BSD-2-Clause",
        f"{_BSD_GRANT} {_BSD_NOTICES} [[distribution. This software is provided]]",
    ),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_NOTICES} distribution. {_BSD_ENDORSEMENT}"),
    (
        "BSD-4-Clause",
        f"{_BSD_GRANT} {_BSD_NOTICES} distribution. {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, [[including commercial applications]], "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of [[artistic control]]",
    ),
    (
        "Unlicense",
        "This is [[free and unencumbered software]] released into the public domain.",
    ),
)

# Phrases that require an exact match.
_PHRASES = {
    "MIT": [
        "under the MIT License",
        "under an MIT License",
        "terms of the MIT License",
        "The MIT License (MIT)",
    ],
    "ISC": ["under the ISC License"],
    "BSD": ["under the BSD License", "under a BSD License"],
    "BSD-2-Clause": ["under the BSD 2-Clause", "under the 2-clause BSD"],
    "BSD-3-Clause": ["under the BSD 3-Clause", "under the 3-clause BSD"],
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "under CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ],
    PROPRIETARY_LICENSE: ["All rights reserved"],
    UNIDENTIFIED_LICENSE: [
        "Permission is hereby granted",
        "Permission is granted",
        "Permission to use, copy",
        "Redistribution and use",
        "is free software",
        "is licensed under",
        "licensed under the",
        "released under the",
    ],
    SPDX_TAG: ["SPDX-License-Identifier"],
}


def load_notices(folder: str) -> list[tuple[str, str]]:
    """Load each full license text in a local folder as a template, using the file name without '.txt' as its ID."""
    paths = sorted(
        path
        for path in Path(folder).iterdir()
        if path.is_file() and not path.is_symlink()
    )
    return [
        (path.name.removesuffix(".txt"), path.read_text("utf-8", "replace"))
        for path in paths
    ]


def _generate_text_notices() -> Iterator[tuple[str, str]]:
    yield from _TERMS_TEMPLATES
    yield from (
        (license_id, f"[[{phrase}]]")
        for license_id, phrases in _PHRASES.items()
        for phrase in phrases
    )
    for family, (names, headings) in _VERSIONED_LICENSES.items():
        for name, (version, heading) in (
            (name, entry) for name in names for entry in headings.items()
        ):
            templates = [
                f"[[{lead_in} {name} {version}]]" for lead_in in _LEAD_IN_PHRASES
            ]
            templates += [
                f"[[terms of version {version} of the {name}]]",
                f"[[{name} {version}, {heading}]]",
            ]
            if family in _GNU_LICENSES and name.endswith("License"):
                publisher = "as published by the Free Software Foundation"
                templates.append(
                    f"under the terms of the [[{name}]] {publisher}, either version [[{version}]]"
                )
            yield from ((f"{family}-{version}", template) for template in templates)
    for abbreviation, names in _CREATIVE_COMMONS.items():
        patterns = [
            f"CC {abbreviation} %s",
            f"creativecommons.org/licenses/{abbreviation}/%s",
        ]
        for name in names:
            patterns += [
                f"{lead_in} Creative Commons {name} %s"
                for lead_in in (*_LEAD_IN_PHRASES, "under a")
            ]
            patterns += [
                f"{name} %s {scope}"
                for scope in ("International", "Unported", "Generic")
            ]
        for version in _CREATIVE_COMMONS_VERSIONS:
            yield from (
                (f"CC-{abbreviation}-{version}", f"[[{pattern % version}]]")
                for pattern in patterns
            )


def _build_standard_notices() -> tuple[tuple[str, str], ...]:
    text_notices = list(_generate_text_notices())
    license_ids = sorted(
        {name for name, _ in text_notices}
        - {PROPRIETARY_LICENSE, UNIDENTIFIED_LICENSE, SPDX_TAG}
    )
    # These templates also match tags with a non-canonical identifier, such as 'Apache 2.0'.
    return (
        *text_notices,
        *(
            (license_id, f"[[SPDX-License-Identifier: {license_id}]]")
            for license_id in license_ids
        ),
    )


STANDARD_NOTICES = _build_standard_notices()
