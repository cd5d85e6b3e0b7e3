"""Reference data from the legacy database: languages, categories and regions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Danish language names and their English translations.
LANGUAGES = {
    "Fransk": "French",
    "Dansk": "Danish",
    "Engelsk": "English",
    "Tysk": "German",
    "Norsk": "Norwegian",
    "Svensk": "Swedish",
    "Spansk": "Spanish",
    "Tjekkisk": "Czech",
    "Slovensk": "Slovenian",
    "Italiensk": "Italian",
    "Engelsk++": "English",
    "Tysk/Fransk": "German/French",
    "Polsk": "Polish",
    "Portugisisk": "Portuguese",
    "Engelsk/japansk": "English/Japanese",
    "Islandsk": "Icelandic",
}

# Maps each category to its shelf label. The order determines shelf numbering in a new catalogue.
CATEGORIES = {
    "Biografi/Erindringer/Historie": "5",
    "Blandet indhold": "6",
    "Fiktion": "3",
    "Håndbog/Medicin/Sikkerhed": "4",
    "Lærebog/Instruktion": "1",
    "Område/Guide/Ekspedition": "2",
}

# Regions used to shelve guidebooks, spelt as in the legacy database. A region's code is its index.
REGIONS = (
    "Hele verden",
    "Europa",
    "Frankrig",
    "Schweiz",
    "Tyskland",
    "Østrig",
    "Italien",
    "Grønland/Island/Arktis",
    "Norge",
    "Sverige",
    "Storbritanien",
    "Spanien/Portugal",
    "Asien",
    "Australien/New Zealand/Antarktis",
    "Sydamerika",
    "Nordamerika",
    "Afrika",
    "Tatra",
    "Balkan",
    "Andre",
    "Everest",
)


@dataclass(frozen=True)
class CodeLists:
    """A library's code lists. Keep them small, as they are inlined as literals in the query plan."""

    languages: Mapping[str, str]
    categories: Mapping[str, str]
    regions: Sequence[str]
    guide_category: str

    @property
    def region_labels(self) -> dict[str, str]:
        """Mapping of region to shelf label, formatted as `<guide label>.<region code>`."""
        return {
            region: self._guide_label(code) for code, region in enumerate(self.regions)
        }

    @property
    def no_region_label(self) -> str:
        """Fallback shelf label for guidebooks without a region, which flags them as misplaced."""
        return self._guide_label(len(self.regions))

    @property
    def standard_shelves(self) -> list[tuple[str, str | None]]:
        """`(label, name)` pairs for all standard shelves: categories first, then regions."""
        name_label_pairs = [
            *self.categories.items(),
            *self.region_labels.items(),
            (None, self.no_region_label),
        ]
        return [(label, name) for name, label in name_label_pairs]

    def _guide_label(self, code: int) -> str:
        return f"{self.categories[self.guide_category]}.{code}"


STANDARD_CODES = CodeLists(
    LANGUAGES, CATEGORIES, REGIONS, guide_category="Område/Guide/Ekspedition"
)
