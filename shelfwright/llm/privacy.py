"""Detect and redact personal data (PII) and the terms that could re-identify it, using only Spark expressions.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Masking them is not enough if the rest of a document still identifies them, as a surname can an email address. Following
Sánchez and Batet ("C-sanitized: a privacy model for document redaction and sanitization", 2016), the fraction of an
entity's information content that a term discloses is estimated from corpus-wide document frequencies:

    disclosure = PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

A term that reaches the disclosure threshold is generalised to its stem (its first letters), or fully redacted if the
stem is also unsafe. This applies to every document, since a name discloses the most where the address itself is absent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm.steps import CheckpointWorkspace, join_by_digest, deduplicate_texts
from shelfwright.llm.tasks import (
    ID_COLUMNS,
    passthrough_columns,
    text_digest,
    sanitize_text,
)
from shelfwright.primitives.frames import lookup_join

MAX_DISCLOSURE = 0.9
MIN_SUPPORT = 3
STEM_LETTERS = 2
TERM = "term"
# In texts with more entities than this, each term is first checked against a sample of this many entities.
FEW_ENTITIES = 8

_CHUNK_SIZE = 256
# Order-independent hash that identifies the set of texts in a group of rows.
_TEXT_SET_HASH_SQL = "bit_xor(xxhash64(node))"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_PHRASE_PATTERN = f"(?s).{{1,128}}+(?:{_TERM_PATTERN})?"
_BYTE_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    """Check that the match has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = F.transform(
        F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0), luhn_value
    )
    passes_luhn = F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(match)).between(16, 19), passes_luhn
    ).otherwise(False)


@dataclass(frozen=True)
class EntityType:
    """A PII type, defined by the matches of `pattern` that pass `valid`.

    `hint` is a cheaper prefilter regex that must match any text containing such an entity.
    """

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching time linear and stack
# depth constant on very long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    EntityType(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^{_BYTE_PATTERN}(\.{_BYTE_PATTERN}){{3}}$"),
    ),
    EntityType("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    EntityType(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
    ),
)


@dataclass(frozen=True)
class _DisclosureRule:
    """Criteria for whether a term discloses an entity in a corpus of `total` documents.

    Method arguments are the names of document count columns.
    """

    total: int
    threshold: float
    min_support: int

    def too_high(
        self, joint_col: str, term_col: str, entity_col: str = "with_entity"
    ) -> Column:
        return F.expr(
            f"ln({term_col} / {joint_col}) <= {1 - self.threshold}D * ln({self.total} / {entity_col})"
        )

    def stem_is_safe(self, entity_col: str = "with_entity") -> Column:
        """Check that the stem stays below the threshold even if it co-occurs with every mention of the entity.

        A stem that is safe for one entity is also safe for all rarer entities.
        """
        return (F.length("term") > STEM_LETTERS) & ~self.too_high(
            entity_col, "with_stem", entity_col
        )


def sanitize(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_support: int = MIN_SUPPORT,
    keep: Sequence[str] = ID_COLUMNS,
    few_entities: int = FEW_ENTITIES,
) -> DataFrame:
    """Add the sorted redaction `spans` `(start, end, kind)`, with offsets in code points, and the `sanitized` text.

    Each entity type is matched independently, left to right, and matches that fail validation are dropped. Spans of
    different types may therefore overlap; their union is masked with placeholders such as `[EMAIL]`.

    A term (a case-insensitive run of letters and digits) is redacted if its disclosure of any entity is at least
    `max_disclosure`. The two must co-occur in at least `min_support` distinct texts, because a single co-occurrence
    gives any rare word a high score. Every occurrence of such a term gets a span of kind `term` and is replaced with
    its stem (`Ab*`) or `[REDACTED]`.

    A text with nothing to redact has no spans and is returned unchanged, even if null. `few_entities` affects only
    performance.
    """
    if not 0 < max_disclosure <= 1:
        raise ValueError("The disclosure threshold must lie above 0 and be at most 1.")
    with CheckpointWorkspace(docs.sparkSession) as workspace:
        texts = workspace.store(deduplicate_texts(docs.filter(_has_entity())))
        entities = workspace.store(_entity_spans(texts))
        rule = _DisclosureRule(docs.count(), max_disclosure, min_support)
        postings = workspace.store(_build_entity_postings(entities, rule))
        candidates = _find_candidate_terms(
            docs, texts.join(postings, "node", "left_semi"), rule, workspace
        )
        disclosing_terms = workspace.store(
            _find_disclosing_terms(
                workspace.store(candidates), postings, rule, few_entities, workspace
            )
        )
        spans = entities.select("digest", "kind", "start", "end", "mask")
        if not disclosing_terms.isEmpty():
            spans = spans.unionByName(_term_spans(docs, disclosing_terms))
        # Force a sort-merge join: with one row per affected text, this grows with the corpus and must not be broadcast.
        edits = workspace.publish(_build_edits(spans)).hint("merge")

    row = F.struct(
        F.col("text").cast("string").alias("sanitized"),
        *passthrough_columns(keep, ["spans", "sanitized"]),
    )
    joined = join_by_digest(docs.select(row.alias("row"), "text"), edits, ["row"])
    text = F.col("row.sanitized")
    keep_cols = (
        F.col("row")[name].alias(name)
        for name in joined.schema["row"].dataType.names[1:]
    )
    sanitized = F.when(F.isnull("edits"), text).otherwise(
        _apply_edits(sanitize_text(text))
    )
    return joined.select(
        *keep_cols,
        F.expr("coalesce(spans, array()) AS spans"),
        sanitized.alias("sanitized"),
    )


def _has_entity() -> Column:
    text = sanitize_text()
    conditions = (
        F.when(
            text.rlike(kind.hint),
            F.exists(_extract_matches(text, kind.pattern), kind.valid),
        ).otherwise(False)
        for kind in ENTITY_TYPES
    )
    return F.when(text.rlike("[0-9@]"), reduce(or_, conditions)).otherwise(False)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _explode_terms(text: Column) -> Column:
    """Explode the text into one row per distinct lowercased term."""
    return F.explode(
        F.array_distinct(
            F.transform(
                _extract_matches(text, _TERM_PATTERN), lambda term: F.lower(term)
            )
        )
    )


def _locate_matches(pattern: str, has_gaps: bool = True) -> Column:
    """Return an array with each match's `value` and `end` offset, the cumulative length of the matches and gaps."""
    text = sanitize_text()

    def with_end_offsets(matches: Column) -> Column:
        count = F.size(matches)
        gaps = (
            F.slice(F.split(text, pattern), 1, count)
            if has_gaps
            else F.array_repeat(F.lit(""), count)
        )
        ends = _cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )

    return _evaluate_once(_extract_matches(text, pattern), with_end_offsets)


def _cumulative_sums(numbers: Column) -> Column:
    """Return an array's prefix sums using a Hillis-Steele scan, which avoids the shuffle a window would need."""

    def add_shifted(sums: Column, step: Column) -> Column:
        shifted = F.concat(F.array_repeat(F.lit(0), F.pow(2, step).cast("int")), sums)
        return F.zip_with(sums, F.slice(shifted, 1, F.size(sums)), lambda x, y: x + y)

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1),
            values,
            add_shifted,
        )

    return _evaluate_once(numbers, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def _entity_spans(texts: DataFrame) -> DataFrame:
    by_kind = (
        F.struct(
            F.lit(kind.name).alias("kind"), _locate_matches(kind.pattern).alias("found")
        )
        for kind in ENTITY_TYPES
    )
    matches = texts.select("*", F.inline(F.array(*by_kind))).select(
        "digest", "node", "copies", "kind", F.inline("found")
    )
    is_valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind.name, kind.valid(F.col("value")))
            for kind in ENTITY_TYPES
        )
    )
    return _with_start_offsets(matches.filter(is_valid)).withColumn(
        "mask", F.expr("concat('[', upper(kind), ']')")
    )


def _with_start_offsets(matches: DataFrame) -> DataFrame:
    return matches.withColumns(
        {"start": F.expr("bigint(end - length(value))"), "end": F.expr("bigint(end)")}
    )


def _term_frequencies(docs: DataFrame) -> DataFrame:
    return (
        docs.select(_explode_terms(sanitize_text()).alias("term"))
        .groupBy("term")
        .agg(F.expr("count(*) AS with_term"))
    )


def _find_candidate_terms(
    docs: DataFrame,
    pii_texts: DataFrame,
    rule: _DisclosureRule,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Return `(node, copies, term, with_term, with_stem, twin)` for terms in `pii_texts` that may disclose an entity.

    `twin` is the hash of the term's set of texts. It equals the id of the entity that occurs in exactly the same
    subset of `pii_texts`, if there is one.
    """
    frequencies = workspace.store(_term_frequencies(docs))
    terms = workspace.store(
        pii_texts.select("node", "copies", _explode_terms(F.col("text")).alias("term"))
    )
    # A stem's document frequency is at least that of its most frequent term.
    stem = F.left("term", F.lit(STEM_LETTERS)).alias("stem")
    stems = frequencies.groupBy(stem).agg(F.expr("max(with_term) AS with_stem"))
    # A term's co-occurrence count with one entity is at most its frequency among documents with any entity. This
    # upper bound prunes nearly all terms before the join with entities.
    candidates = (
        terms.groupBy("term")
        .agg(
            *map(
                F.expr,
                [
                    f"{_TEXT_SET_HASH_SQL} AS twin",
                    "sum(copies) AS near_entities",
                    "count(*) AS support",
                ],
            )
        )
        .filter(F.col("support") >= rule.min_support)
        .join(frequencies, "term")
        .filter(
            F.expr("with_term / near_entities")
            <= max(rule.total, 1) ** (1 - rule.threshold)
        )
        .select("term", "with_term", "twin", stem)
    )
    return lookup_join(
        terms, lookup_join(candidates, stems, "stem").drop("stem"), "term", "inner"
    )


def _find_disclosing_terms(
    candidates: DataFrame,
    postings: DataFrame,
    rule: _DisclosureRule,
    few_entities: int,
    workspace: CheckpointWorkspace,
) -> DataFrame:
    """Return `(term, stem_is_safe)` for the terms that reach the disclosure threshold for any entity.

    Joining every term with every entity is quadratic in entity-dense texts such as directories, and one disclosed
    entity is enough to flag a term. Terms in dense texts are therefore first checked only against their `twin` entity
    and a sample of the entities of one such text. A term is resolved if no other entity in its texts could change the
    result. Only unresolved terms are joined with all entities in their texts.
    """
    agg_exprs = [
        "count(*) AS entities",
        "max(with_entity) AS commonest",
        f"array_append(slice(sort_array(collect_list(entity)), 1, {few_entities}), max_by(entity, with_entity)) AS few",
    ]
    text_stats = workspace.store(postings.groupBy("node").agg(*map(F.expr, agg_exprs)))
    dense_texts = text_stats.filter(F.col("entities") > few_entities)
    if dense_texts.isEmpty():
        return _evaluate_disclosure(candidates.join(postings, "node"), rule)

    samples = (
        candidates.join(dense_texts, "node")
        .groupBy("term")
        .agg(F.expr("max_by(few, (entities, node)) AS few"))
    )
    first_pass_terms = workspace.store(
        lookup_join(candidates, samples, "term", "inner")
    )
    pairs = first_pass_terms.withColumn(
        "entity", F.expr("explode(array_union(few, array(twin)))")
    )
    safe_for_all = F.bool_and(rule.stem_is_safe("commonest"))
    worst_case = (
        first_pass_terms.join(text_stats, "node")
        .groupBy("term")
        .agg(safe_for_all.alias("worst"))
    )
    first_pass_results = _evaluate_disclosure(
        pairs.join(postings, ["node", "entity"]), rule
    ).join(worst_case, "term")
    resolved = workspace.store(
        first_pass_results.filter("stem_is_safe = worst").drop("worst")
    )
    return resolved.unionByName(
        _evaluate_disclosure(
            lookup_join(candidates, resolved, "term", "left_anti").join(
                postings, "node"
            ),
            rule,
        )
    )


def _evaluate_disclosure(cooccurrences: DataFrame, rule: _DisclosureRule) -> DataFrame:
    """Return `(term, stem_is_safe)` for the disclosing terms among the given term-entity pairs.

    For each pair it includes, `cooccurrences` must have a row for every text that contains both.
    """
    return (
        cooccurrences.filter(rule.too_high("with_entity", "with_term"))
        .groupBy("entity", "term", "with_entity", "with_term", "with_stem")
        .agg(F.expr("sum(copies) AS together"), F.expr("count(*) AS support"))
        .filter(
            (F.col("support") >= rule.min_support)
            & rule.too_high("together", "with_term")
        )
        .groupBy("term")
        .agg(F.bool_and(rule.stem_is_safe()).alias("stem_is_safe"))
    )


def _build_entity_postings(entities: DataFrame, rule: _DisclosureRule) -> DataFrame:
    """Return `(node, entity, with_entity)` for entities with enough support. `with_entity` is the document frequency.

    Different formats of the same address or number are normalised to one entity. Entities that occur in exactly the
    same texts, as in a copied directory, are also merged, since every term discloses them equally. Entities that occur
    in every document carry no information and are dropped.
    """
    normalized = F.when(
        F.col("kind").isin("card", "phone"), _extract_digits(F.col("value"))
    ).otherwise(F.lower("value"))
    mentions = entities.select(
        "node", "copies", F.concat_ws(":", "kind", normalized).alias("name")
    ).distinct()
    entity_stats = (
        mentions.groupBy("name")
        .agg(
            *map(
                F.expr,
                [
                    f"{_TEXT_SET_HASH_SQL} AS entity",
                    "sum(copies) AS with_entity",
                    "count(*) AS support",
                ],
            )
        )
        .filter(
            (F.col("support") >= rule.min_support) & (F.col("with_entity") < rule.total)
        )
    )
    return (
        lookup_join(mentions, entity_stats, "name", "inner")
        .select("node", "entity", "with_entity")
        .distinct()
    )


def _term_spans(docs: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return the spans of the disclosing terms, once per distinct text in the corpus.

    Computing offsets for every term would dominate the runtime. Instead, offsets are computed for short phrases, and a
    term's end is its phrase's end minus the length of the suffix that follows the term.
    """
    texts = docs.select(text_digest().alias("digest"), "text")
    phrases = texts.select(
        "digest",
        F.inline(_locate_matches(_PHRASE_PATTERN, has_gaps=False)).alias(
            "phrase", "phrase_end"
        ),
    )
    terms = phrases.select(
        "*",
        F.posexplode(_extract_matches(F.col("phrase"), _TERM_PATTERN)).alias(
            "place", "value"
        ),
    )
    suffix = F.element_at(F.split("phrase", _TERM_PATTERN, F.col("place") + 2), -1)
    end = (F.col("phrase_end") - F.length(suffix)).alias("end")
    term_offsets = terms.select("digest", "value", F.lower("value").alias("term"), end)
    matches = _with_start_offsets(
        lookup_join(term_offsets, disclosing_terms, "term", "inner")
    )
    mask_sql = f"if(stem_is_safe, concat(left(value, {STEM_LETTERS}), '*'), '[REDACTED]') AS mask"
    return matches.selectExpr(
        "digest", f"'{TERM}' AS kind", "start", "end", mask_sql
    ).distinct()


def _build_edits(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one `(digest, spans, edits, last_end)` row per text.

    Term spans nested in an entity are dropped. Other nested spans are reported but produce no edit.
    """
    window = Window.partitionBy("digest").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        spans.withColumn("covered", prev_max_end)
        .filter(f"kind <> '{TERM}' OR end > covered")
        .groupBy("digest")
        .agg(
            F.expr("sort_array(collect_list(struct(start, end, kind))) AS spans"),
            F.expr(
                "sort_array(collect_list(struct(start, covered, mask)) FILTER (WHERE end > covered)) AS edits"
            ),
            F.expr("int(max(end)) AS last_end"),
        )
    )


def _apply_edits(text: Column) -> Column:
    """Apply the row's `edits` to the text."""

    def build_edited_prefix(chunks: Column) -> Column:
        def concat_gap_and_mask(edit: Column) -> Column:
            # `substring` scans from the start of its input, so extract each gap from only the chunks that it spans.
            offset = edit.covered.cast("int")
            size = F.greatest(edit.start - edit.covered, F.lit(0)).cast("int")
            gap_chunks = F.slice(
                chunks,
                (offset / _CHUNK_SIZE).cast("int") + 1,
                (size / _CHUNK_SIZE).cast("int") + 2,
            )
            return F.concat(
                F.substring(
                    F.array_join(gap_chunks, ""), offset % _CHUNK_SIZE + 1, size
                ),
                edit.mask,
            )

        return F.array_join(F.transform("edits", concat_gap_and_mask), "")

    edited_prefix = _evaluate_once(
        _extract_matches(text, f"(?s).{{1,{_CHUNK_SIZE}}}+"), build_edited_prefix
    )
    return F.concat(edited_prefix, F.substr(text, F.col("last_end") + 1))
