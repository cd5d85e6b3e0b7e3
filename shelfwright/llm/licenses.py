"""Detect exact and reworded license notices using MinHash LSH over sliding windows (Broder, 1997).

A template matches a span of text that contains enough of its word shingles and is at most 25% longer than the template.
Texts are split into half-overlapping windows wide enough that every such span fits inside one, with one window width
per template size class. A match therefore implies a lower bound on the Jaccard similarity of window and template, and
the number of bands is chosen so that even a pair at this bound collides with probability `1 - miss_rate`.

Every LSH candidate is verified against the actual words. Containment alone could ignore the one word that distinguishes
two licenses, so a match must also contain the template's key phrases or, if there are none, for each similar template a
shingle that it lacks.

The scan is a single pass without a shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.arrays import (
    GOLDEN_GAMMA,
    KeyHashTable,
    ngram_hashes,
    mix64,
    run_offsets,
    count_values,
)
from shelfwright.llm.license_notices import (
    PROPRIETARY_LICENSE,
    STANDARD_NOTICES,
    SPDX_TAG,
    UNIDENTIFIED_LICENSE,
)
from shelfwright.llm.license_tags import parse_spdx_expression
from shelfwright.llm.tasks import ID_COLUMNS, Columns, annotate
from shelfwright.llm.texts import ALPHANUMERIC, TextBuffer, TokenizedWords

SHINGLE_WORDS = 3
BAND_ROWS = 2
MAX_SPAN_RATIO = 1.25
# Limit the templates because every task holds the full index in memory.
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_BYTES = 8 << 20

_SKETCH_CELLS = 1 << 21
_KEY_PHRASE = re.compile(r"\[\[(.*?)\]\]", re.DOTALL)
_VERSION = re.compile(rb"[v0-9](?:(?<=v)\.? ?[0-9]|(?<!v))[0-9]*+(?:\.[0-9]++)*+")

Shingle = tuple[str, ...]


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = STANDARD_NOTICES,
    threshold: float = 0.8,
    miss_rate: float = 1e-4,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `licenses`, an array of `(license, containment, start, end)` matches sorted by start offset in code points.

    `notices` are `(license_id, template)` pairs. `containment` is the fraction of the template's three-word shingles
    found in the span and must be at least `threshold`; case, punctuation and version formatting are ignored. The span
    must contain every key phrase that the template marks with [[double brackets]]. If there are none, a partial match
    is dropped when another license's template also contains all the matched shingles. An unknown version therefore
    yields no license rather than a wrong one.

    Overlapping matches are resolved by best fit, keeping all tied licenses. 'All rights reserved' is reported only if
    the text has no license grant. A text without a notice gets an empty array.

    A matched SPDX tag yields every license in its expression, including those without a template. Each span continues
    from the previous one, so it includes the AND or OR operator between them.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    by_stride = defaultdict(list)
    for template in _parse_templates(notices, threshold):
        by_stride[1 << (template.reach - 1).bit_length()].append(template)
    indexes = [
        _BandIndex(templates, stride, threshold, miss_rate)
        for stride, templates in by_stride.items()
    ]
    template_hashes = KeyHashTable(
        np.unique([h for index in indexes for t in index.templates for h in t.hashes])
    )
    canonical_ids = {
        license_id.lower(): license_id
        for license_id, _ in notices
        if license_id != SPDX_TAG
    }

    def scan_batch(column: pa.Array) -> Columns:
        texts = TextBuffer(column)
        words = _words(texts)
        hashes = _shingle_hashes(words)
        hit_positions = np.flatnonzero(template_hashes.find(hashes) >= 0)
        matches_by_row = defaultdict(set)
        for index in indexes:
            for row, start, end, templates in index.collisions(
                hashes, hit_positions, words.offsets
            ):
                # A key phrase at the edge of a template may lie just outside the matched shingles.
                first, last = np.clip(
                    [start - SHINGLE_WORDS, end + 2 * SHINGLE_WORDS],
                    *words.offsets[row : row + 2],
                )
                context_words = words.strings(np.arange(first, last)).to_pylist()
                shingles = dict(
                    enumerate(
                        _shingles(context_words)[start - first : end - first],
                        start - first,
                    )
                )
                for template in templates:
                    matches_by_row[row].update(
                        template.matches(context_words, shingles, int(first), threshold)
                    )
        for row, row_matches in matches_by_row.items():
            for tag in [match for match in row_matches if match.license == SPDX_TAG]:
                row_matches.remove(tag)
                licenses = parse_spdx_expression(
                    texts.raw,
                    words.ends[tag.end - 1],
                    texts.offsets[row + 1],
                    canonical_ids,
                )
                row_matches.update(_build_tag_matches(tag, list(licenses), words))

        best = [
            _select_best_matches(_filter_declared_licenses(matches_by_row.get(i, ())))
            for i in range(len(column))
        ]
        starts, ends = (
            np.array([(match.first, match.end) for row in best for match in row], int)
            .reshape(-1, 2)
            .T
        )
        spans = zip(
            texts.code_points_at(words.starts[starts]),
            texts.code_points_at(words.ends[ends - 1]),
        )
        return [
            [
                [(match.license, match.containment, *next(spans)) for match in row]
                for row in best
            ]
        ]

    schema = "licenses array<struct<license: string, containment: double, start: bigint, end: bigint>>"
    return annotate(docs, scan_batch, schema, keep)


def compute_num_bands(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands for a false negative rate of at most `miss_rate` at this Jaccard similarity."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_ROWS)))


@dataclass(frozen=True)
class _Match:
    """A license match over a span of words. `fit` is the number of matched template shingles minus the missing ones."""

    license: str
    containment: float
    fit: int
    first: int
    end: int


@dataclass(frozen=True)
class _Template:
    """A parsed license template. `reach` is the maximum length of a match, in shingles.

    `siblings` are the shingle sets of other licenses' templates that contain enough of this one to be confused with it.
    """

    license: str
    shingles: frozenset[Shingle]
    hashes: np.ndarray
    reach: int
    key_phrases: list[str]
    siblings: list[frozenset[Shingle]]

    def matches(
        self,
        words: list[str],
        window: dict[int, Shingle],
        offset: int,
        threshold: float,
    ) -> Iterator[_Match]:
        """Yield the spans in a window that meet the containment threshold, trimming redundant leading shingles.

        `window` maps positions in `words` to shingles, and `offset` is the index of `words[0]` within the batch.
        """
        hits = [pos for pos, shingle in window.items() if shingle in self.shingles]
        counts = Counter()
        left = 0
        total = len(self.shingles)
        for pos in hits:
            counts[window[pos]] += 1
            while pos - hits[left] >= self.reach or counts[window[hits[left]]] > 1:
                counts[window[hits[left]]] -= 1
                if not counts[window[hits[left]]]:
                    del counts[window[hits[left]]]
                left += 1
            start = hits[left]
            end = pos + SHINGLE_WORDS
            matched = len(counts)
            if matched / total >= threshold and (
                matched == total or self._is_told_apart(counts, words, start, end)
            ):
                yield _Match(
                    self.license,
                    matched / total,
                    2 * matched - total,
                    offset + start,
                    offset + end,
                )

    def _is_told_apart(
        self,
        matched_shingles: Iterable[Shingle],
        words: list[str],
        start: int,
        end: int,
    ) -> bool:
        if not self.key_phrases:
            return not any(
                sibling.issuperset(matched_shingles) for sibling in self.siblings
            )
        padded_span = slice(max(start - SHINGLE_WORDS + 1, 0), end + SHINGLE_WORDS - 1)
        return all(
            phrase in _join_padded(words[padded_span]) for phrase in self.key_phrases
        )


class _BandIndex:
    """MinHash LSH index of the templates whose matches fit in windows of two strides."""

    def __init__(
        self,
        templates: list[_Template],
        stride: int,
        threshold: float,
        miss_rate: float,
    ):
        self.templates, self._stride = templates, stride
        min_size = min(len(template.shingles) for template in templates)
        self._fewest_shared = max(math.floor(threshold * min_size), 1)
        self._bands = compute_num_bands(
            threshold * min_size / (2 * stride + (1 - threshold) * min_size), miss_rate
        )
        self._multipliers = (
            mix64(np.arange(1, self._bands * BAND_ROWS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )

        keys = np.concatenate(
            [self._band_keys(template.hashes[None])[0] for template in templates]
        )
        order = np.argsort(keys)
        self._buckets = run_offsets(keys[order])
        self._keys = KeyHashTable(keys[order[self._buckets[:-1]]])
        self._members = order // self._bands

    def collisions(
        self, hashes: np.ndarray, hits: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, list[_Template]]]:
        """Yield the row, shingle range and candidate templates of each window with an LSH collision.

        Only windows around `hits`, the positions of shingles that occur in some template, are checked.
        """
        rows = np.searchsorted(offsets, hits, "right") - 1
        aligned = hits - (hits - offsets[rows]) % self._stride
        starts = count_values(
            np.concatenate([aligned, np.maximum(aligned - self._stride, offsets[rows])])
        )[0]
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            starts + 2 * self._stride, offsets[rows + 1] - SHINGLE_WORDS + 1
        )
        # A window with too few hits across all templates cannot match any of them, so skip its MinHash signature.
        has_enough_hits = (
            np.searchsorted(hits, ends) - np.searchsorted(hits, starts)
            >= self._fewest_shared
        )
        windows = np.column_stack([rows, starts, ends])[has_enough_hits]

        batch_size = max(
            1, _SKETCH_CELLS // (2 * self._stride * len(self._multipliers))
        )
        for batch in (
            windows[i : i + batch_size] for i in range(0, len(windows), batch_size)
        ):
            window_hashes = hashes[
                np.minimum(
                    batch[:, 1:2] + np.arange(2 * self._stride), batch[:, 2:] - 1
                )
            ]
            buckets = self._keys.find(self._band_keys(window_hashes).ravel()).reshape(
                len(batch), -1
            )
            for window_idx in np.flatnonzero((buckets >= 0).any(axis=1)):
                hit_buckets = buckets[window_idx][buckets[window_idx] >= 0]
                candidates = {
                    idx
                    for b in hit_buckets
                    for idx in self._members[self._buckets[b] : self._buckets[b + 1]]
                }
                yield *batch[window_idx].tolist(), [
                    self.templates[idx] for idx in candidates
                ]

    def _band_keys(self, shingle_hashes: np.ndarray) -> np.ndarray:
        """Compute one LSH key per band for each row of shingle hashes."""
        signatures = (
            shingle_hashes.astype(np.uint32)[:, :, None] * self._multipliers
        ).min(axis=1)
        keys = np.arange(self._bands, dtype=np.uint64)
        for row in range(BAND_ROWS):
            keys = keys * GOLDEN_GAMMA + signatures[:, row::BAND_ROWS]
        return (mix64(keys) >> 1).view(np.int64)


def _parse_templates(
    notices: Sequence[tuple[str, str]], threshold: float
) -> list[_Template]:
    if (
        len(notices) > MAX_TEMPLATES
        or sum(len(text.encode()) for _, text in notices) > MAX_TEMPLATE_BYTES
    ):
        raise ValueError(
            f"One scan takes at most {MAX_TEMPLATES} templates with {MAX_TEMPLATE_BYTES} bytes in all."
        )
    templates, inverted_index = [], defaultdict(list)
    for template_idx, (name, text) in enumerate(notices):
        words = _words(TextBuffer(pa.array([text, *_KEY_PHRASE.findall(text)])))
        template_words, *phrases = np.split(
            words.strings().to_numpy(zero_copy_only=False), words.offsets[1:-1]
        )
        if not (shingles := _shingles(template_words.tolist())):
            raise ValueError(
                f"A template of {name} has fewer than {SHINGLE_WORDS} words."
            )
        hashes = _shingle_hashes(words)[: len(shingles)]
        max_span = math.ceil(MAX_SPAN_RATIO * len(shingles))
        templates.append(
            _Template(
                name,
                frozenset(shingles),
                hashes,
                max_span,
                list(map(_join_padded, phrases)),
                [],
            )
        )
        for shingle in templates[-1].shingles:
            inverted_index[shingle].append(template_idx)
    for template in templates:
        overlaps = Counter(
            idx for shingle in template.shingles for idx in inverted_index[shingle]
        )
        similar = (
            templates[idx]
            for idx, count in overlaps.items()
            if count / len(template.shingles) >= threshold
        )
        template.siblings.extend(
            other.shingles for other in similar if other.license != template.license
        )
    return templates


def _build_tag_matches(
    tag: _Match, licenses: list[tuple[str, int]], words: TokenizedWords
) -> list[_Match]:
    """Build a match for each license after an SPDX tag, scored as if one template matched the whole expression."""
    if not licenses:
        return [replace(tag, license=UNIDENTIFIED_LICENSE)]
    license_ids, end_bytes = zip(*licenses)
    ends = np.searchsorted(
        words.starts, np.array(end_bytes, words.starts.dtype)
    ).tolist()
    fit = ends[-1] - tag.first - SHINGLE_WORDS + 1
    spans = zip(license_ids, [tag.first, *ends], ends)
    return [
        _Match(license_id, tag.containment, fit, start, end)
        for license_id, start, end in spans
        if start < end
    ]


def _filter_declared_licenses(matches: Collection[_Match]) -> list[_Match]:
    """Return the matches for identified licenses, or the proprietary matches if there is no license grant at all."""
    grants = [match for match in matches if match.license != PROPRIETARY_LICENSE]
    return [
        match for match in grants or matches if match.license != UNIDENTIFIED_LICENSE
    ]


def _select_best_matches(matches: Iterable[_Match]) -> list[_Match]:
    """Greedily select matches by descending fit, allowing overlaps only for ties between different licenses."""
    selected, selected_by_word = [], defaultdict(list)
    for match in sorted(
        matches, key=lambda m: (-m.fit, m.end - m.first, m.first, m.license)
    ):
        overlapping = (
            other
            for word_idx in range(match.first, match.end)
            for other in selected_by_word[word_idx]
        )
        if all(
            other.fit == match.fit and other.license != match.license
            for other in overlapping
        ):
            selected.append(match)
            for word_idx in range(match.first, match.end):
                selected_by_word[word_idx].append(match)
    return sorted(selected, key=lambda match: (match.first, match.license))


def _words(texts: TextBuffer) -> TokenizedWords:
    """Tokenize texts, normalizing 'licence' to 'license' and versions to one token without 'version', 'v' or a final '.0'."""

    def normalize_version(version: re.Match) -> bytes:
        return (
            version[0]
            .lstrip(b"v. ")
            .removesuffix(b".0")
            .replace(b".", b"p")
            .rjust(len(version[0]))
        )

    normalized = (
        texts.raw.lower()
        .replace(b"licence", b"license")
        .replace(b"version", b" " * len("version"))
    )
    return TokenizedWords(
        texts.rewritten(_VERSION.sub(normalize_version, normalized)), ALPHANUMERIC
    )


def _join_padded(words: Iterable[str]) -> str:
    return " ".join(["", *words, ""])


def _shingle_hashes(words: TokenizedWords) -> np.ndarray:
    return (ngram_hashes(words.hashes(), SHINGLE_WORDS) >> 1).view(np.int64)


def _shingles(words: list[str]) -> list[Shingle]:
    return list(zip(*(words[shift:] for shift in range(SHINGLE_WORDS))))
