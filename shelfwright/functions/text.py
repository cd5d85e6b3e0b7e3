"""String helpers for bibliographic data: delimited lists, titles, names, years and match keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

LIST_SEPARATOR = "; "


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or ''. Whitespace does not count as empty."""
    return null_to_empty(text) == ""


def join_list(items: ColumnOrName) -> Column:
    """Join an array into a delimited string, skipping null elements. A null array yields ''."""
    return F.concat_ws(LIST_SEPARATOR, items)


def split_list(delimited: ColumnOrName) -> Column:
    """Split a delimited string without trimming or dropping empty elements. Null and '' yield an empty array."""
    return F.when(is_empty(delimited), F.array()).otherwise(
        F.split(delimited, LIST_SEPARATOR)
    )


def split_non_empty(delimited: ColumnOrName) -> Column:
    """Split a delimited string and drop empty elements."""
    return F.array_remove(F.split(null_to_empty(delimited), LIST_SEPARATOR), "")


def decode_line(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 and strip trailing Unicode whitespace. Return null for invalid UTF-8."""
    # The lookbehind keeps matching linear-time on lines with long runs of internal whitespace.
    return F.regexp_replace(F.try_validate_utf8(payload), r"(?U)\s(?<!\s\s)\s*+\z", "")


def search_form(text: ColumnOrName) -> Column:
    """Normalize text to lowercase, single-spaced alphanumeric words so that matching ignores punctuation."""
    return F.trim(
        F.regexp_replace(F.lower(null_to_empty(text)), r"[^\p{L}\p{Nd}]+", " ")
    )


def distinct_words(normalized_text: ColumnOrName) -> Column:
    """Return the distinct words in text normalized by `search_form`."""
    return F.array_distinct(F.array_remove(F.split(normalized_text, " "), ""))


def book_key(
    title: ColumnOrName = "title", authors: ColumnOrName = "authors"
) -> Column:
    """Build a collision-free composite key from title and authors, treating null as ''."""
    title = null_to_empty(title)
    return F.concat_ws(":", F.octet_length(title), title, null_to_empty(authors))


def compose_title(title: ColumnOrName, subtitle: ColumnOrName) -> Column:
    """Remove the space before each colon in the title, then append ' - ' and the subtitle if there is one."""
    suffix = F.when(is_empty(subtitle), "").otherwise(F.concat(F.lit(" - "), subtitle))
    return F.concat(F.replace(title, F.lit(" :"), F.lit(":")), suffix)


def parse_author_names(legacy_text: ColumnOrName) -> Column:
    """The names in a legacy author text, first name first: 'Berg, Ida og Bo Dal' has Ida Berg and Bo Dal."""
    authors = F.split(null_to_empty(legacy_text), " (?:og|&) ")
    return F.transform(
        authors, lambda name: F.array_join(F.reverse(F.split(name, ", ")), " ")
    )


def extract_leading_year(date: ColumnOrName) -> Column:
    """Return the first four characters of a year-first date, or '' if it is too short."""
    return F.when(F.length(date) >= 4, F.substring(date, 1, 4)).otherwise("")


def extract_embedded_year(date: ColumnOrName) -> Column:
    """Return the first four consecutive digits of a free-form date, or '' if there are none."""
    return F.regexp_extract(null_to_empty(date), "[0-9]{4}", 0)


def is_year(text: ColumnOrName) -> Column:
    """Check whether a string is exactly four ASCII digits. Return null for null input."""
    return F.regexp_like(text, F.lit(r"\A[0-9]{4}\z"))
