"""Parse the license expression after an 'SPDX-License-Identifier' tag. This runs inside Spark tasks."""

import re
from collections.abc import Iterator, Mapping

_IDENTIFIER = re.compile(rb"[a-z0-9]++(?:[.-][a-z0-9]++)*+", re.IGNORECASE)
_EXPRESSION = re.compile(
    rb"[ \t]*+:[ \t(]*+%(id)s(?:\+?[ \t)]++(?:and|or|with)[ \t(]++%(id)s)*+"
    % {b"id": _IDENTIFIER.pattern},
    re.IGNORECASE,
)
_VERSION_RANGE = re.compile(r"-(?:only|or-later)\Z", re.IGNORECASE)


def parse_spdx_expression(
    raw: bytes, start: int, end: int, known_ids: Mapping[str, str]
) -> Iterator[tuple[str, int]]:
    """Yield the identifier and end byte offset of each license in the expression at the start of `raw[start:end]`.

    `known_ids` maps lowercase identifiers to their canonical form. An unknown identifier is accepted as written if it
    contains a hyphen and an uppercase letter, which distinguishes it from prose. The operand after WITH is a license
    exception and is skipped.
    """
    if not (expression := _EXPRESSION.match(raw, start, end)):
        return
    tokens = list(_IDENTIFIER.finditer(raw, start, expression.end()))
    for operator, operand in zip(
        [b"", *(token[0].lower() for token in tokens[1::2])], tokens[::2]
    ):
        license_id = _VERSION_RANGE.sub("", operand[0].decode())
        canonical_id = known_ids.get(license_id.lower()) or known_ids.get(
            f"{license_id.lower()}.0"
        )
        if operator != b"with" and (
            canonical_id or ("-" in license_id and license_id != license_id.lower())
        ):
            yield canonical_id or license_id, operand.end()
