"""Tests that CSV parsing yields the same rows and errors regardless of input split boundaries."""

import random
from pathlib import Path

import pytest

from shelfwright import cli
from shelfwright.jobs import loading
from shelfwright.sources import csv_records, legacy_csv
from shelfwright.sources.catalog import REJECTS
from shelfwright.sources.tables import InputTables
from shelfwright.sources.versions import VersionedFolder
from tests.support import rows, settings

HEADER = ",".join(legacy_csv.HEADERS["legacy_titles"])
SPLIT_SIZES = [23, 200, 1 << 27]


def override_split_size(spark, size):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(size),
            "spark.sql.files.maxPartitionNum": "16",
        },
    )


def reference_parse_csv(text, separator):
    """Parse CSV with a sequential state machine, yielding `(start_line, fields, is_valid)` per record."""
    line = 1
    start_line = 1
    fields = []
    raw = ""
    state = "start"
    is_valid = True
    for character in [*text, None]:
        if character is None or (character in (separator, "\n") and state != "quoted"):
            is_valid &= state == "closed" or (state != "quoted" and "\n" not in raw)
            fields.append(
                raw[1:-1].replace('""', '"') if state == "closed" else raw or None
            )
            raw, state = "", "start"
            if character != separator:
                if fields != [None]:
                    yield start_line, fields, is_valid
                start_line, fields, is_valid = line + 1, [], True
        elif character == '"':
            raw = raw + character
            state = {"start": "quoted", "quoted": "closed", "closed": "quoted"}.get(
                state, state
            )
        else:
            raw = raw + character
            state = state if state == "quoted" else "plain"
        line += character == "\n"


def expected_rows(file_name, text, separator=","):
    for line, values, is_valid in list(reference_parse_csv(text, separator))[1:]:
        key = (values[0] or "0").strip()
        errors = {
            "bad_quoting": not is_valid,
            "wrong_field_count": len(values) != 6,
            "bad_key": not key.isdigit(),
        }
        reason = next((reason for reason, failed in errors.items() if failed), None)
        yield file_name, line, reason or (values[0] and int(key), *values[1:])


def generate_random_export(seed):
    """Generate mostly valid CSV text with randomly injected quotes, commas and line breaks."""
    rng = random.Random(seed)

    def random_field():
        text = "".join(
            rng.choices(
                ["a", "å", " ", '"', '"', ",", "\n", "7,b,c,d,e,f"], k=rng.randint(0, 4)
            )
        )
        choices = [
            text,
            "x" + text.replace(",", "").replace("\n", ""),
            '"' + text.replace('"', '""') + '"',
        ]
        return rng.choices(choices, [1, 12, 12])[0]

    lines = [
        ",".join(
            [rng.choice(["1", " 2", '"3"', ""]), *(random_field() for _ in range(5))]
        )
        for _ in range(25)
    ]
    return (
        "\n" * rng.choice([0, 1, 40])
        + "\n".join([HEADER, *lines])
        + rng.choice(["", "\n", "\n\n"])
    )


@pytest.mark.parametrize("size", SPLIT_SIZES)
def test_rows_and_errors_match_reference_parser(spark, tmp_path, size):
    expected = []
    for seed in range(30):
        (tmp_path / f"{seed}.csv").write_text(
            generate_random_export(seed), encoding="utf-8"
        )
        expected += expected_rows(f"{seed}.csv", generate_random_export(seed))
    with override_split_size(spark, size):
        actual = legacy_csv.validate_export(
            spark, "legacy_titles", str(tmp_path)
        ).collect()
    assert sorted(
        (Path(row.file).name, row.line, row.reason or row[:6]) for row in actual
    ) == sorted(expected)
    assert {row.reason for row in actual} >= {None, "bad_quoting", "wrong_field_count"}


@pytest.mark.parametrize(
    ("separator", "encoding", "letters", "size"),
    [
        (";", "windows-1252", "€,Ã¥–å", 23),
        ("|", "cp865", ",Øæ", 200),
        ("\t", "utf-8-sig", "😀,\ufffd", 1 << 27),
    ],
)
def test_other_dialects_match_reference_parser(
    spark, tmp_path, separator, encoding, letters, size
):
    expected = []
    for seed in range(8):
        header, _, body = (
            generate_random_export(seed).replace(",", separator).partition("Land")
        )
        text = f"{header}Land{body.replace('å', letters)}"
        (tmp_path / f"{seed}.csv").write_bytes(text.encode(encoding))
        expected += expected_rows(f"{seed}.csv", text, separator)
    with override_split_size(spark, size):
        actual = legacy_csv.validate_export(
            spark, "legacy_titles", str(tmp_path), "\n", separator, encoding
        ).collect()
    assert sorted(
        (Path(row.file).name, row.line, row.reason or row[:6]) for row in actual
    ) == sorted(expected)


@pytest.mark.parametrize(
    "dialect",
    [
        {"separator": '"'},
        {"separator": ";;"},
        {"separator": "§"},
        {"encoding": "utf-16"},
        {"encoding": "shift_jis"},
    ],
)
def test_rejects_non_splittable_dialect(spark, tmp_path, dialect):
    with pytest.raises(ValueError, match="ASCII"):
        legacy_csv.validate_export(spark, "legacy_titles", str(tmp_path), **dialect)


def test_cli_loads_semicolon_delimited_windows_1252_export(spark, tmp_path, folder):
    editions_header, titles_header = (
        ";".join(columns) for columns in legacy_csv.HEADERS.values()
    )
    (tmp_path / "e.csv").write_bytes(
        f'{editions_header}\r\n1;"Is; sne – og fjeld";;Høst, Søn;1998;\r\n'.encode(
            "cp1252"
        )
    )
    # The last title deliberately contains a byte that is undefined in Windows-1252.
    (tmp_path / "t.csv").write_bytes(
        f'{titles_header}\r\n1;"På\r\nski";Berg, Åse;;;\r\n'.encode("cp1252")
        + b"2;\xe5\x81;;;;"
    )
    cli_options = [
        "--crlf",
        "--separator",
        ";",
        "--encoding",
        "windows-1252",
        "--quarantine",
    ]
    cli.main(
        [
            "load-legacy",
            folder("e.csv"),
            folder("t.csv"),
            folder("input"),
            *cli_options,
        ],
        spark,
    )
    inputs = InputTables(spark, folder("input"))
    rejects_df = VersionedFolder(spark, folder("input")).read(REJECTS)
    assert rows(inputs.legacy_editions) == [
        (1, "Is; sne – og fjeld", None, "Høst, Søn", "1998", None)
    ]
    assert rows(inputs.legacy_titles, "titel", "forfatter") == [
        ("På\r\nski", "Berg, Åse")
    ]
    assert rows(rejects_df, "reason", "raw") == [("bad_encoding", "2;å\ufffd;;;;")]


@pytest.mark.parametrize("size", SPLIT_SIZES[::2])
def test_accepts_unescaped_quotes_blank_lines_and_padded_keys(spark, tmp_path, size):
    titles = ['The 12" rope', 'K2 "the" peak', '"Ice" and snow', 'ends in a quote"']
    lines = [
        "",
        HEADER,
        *(f" {key},{title},,,," for key, title in enumerate(titles)),
        '9,6" nail,"two\nlines",,,',
    ]
    (tmp_path / "titles.csv").write_text("\n".join(lines))
    with override_split_size(spark, size):
        actual = rows(
            legacy_csv.read_export(spark, "legacy_titles", str(tmp_path)),
            "title_key",
            "titel",
            "forfatter",
        )
    assert actual == [
        *((key, title, None) for key, title in enumerate(titles)),
        (9, '6" nail', "two\nlines"),
    ]


@pytest.mark.parametrize("size", SPLIT_SIZES[::2])
def test_unclosed_quote_raises_with_location_when_record_exceeds_line_limit(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 5)
    (tmp_path / "titles.csv").write_text(
        "\n".join([HEADER, "1,a,,,,", '2,"open', *["3,a,,,,"] * 9])
    )
    with override_split_size(spark, size), pytest.raises(
        Exception, match="Unclosed quote at line 3 of .*titles.csv"
    ):
        legacy_csv.validate_export(spark, "legacy_titles", str(tmp_path)).collect()


def test_malformed_rows_fail_load_or_are_quarantined_with_line_number(
    spark, tmp_path, folder
):
    (tmp_path / "e.csv").write_text(
        ",".join(legacy_csv.HEADERS["legacy_editions"]), encoding="utf-8"
    )
    # Deliberately written as Latin-1 so that the last title is invalid UTF-8.
    (tmp_path / "t.csv").write_text(
        f'{HEADER}\n1,"a\nb",,,,\nx,c,,,,\n3,d\n4,På ski,,,,\n', encoding="latin-1"
    )
    paths = folder("e.csv"), folder("t.csv"), folder("input")
    with pytest.raises(Exception, match="Broken row"):
        loading.load_legacy_exports(spark, *paths)
    assert VersionedFolder(spark, folder("input")).version == 0

    rejects_df = loading.load_legacy_exports(spark, *paths, quarantine=True).read(
        REJECTS
    )
    assert rows(
        InputTables(spark, folder("input")).legacy_titles, "title_key", "titel"
    ) == [(1, "a\nb")]
    assert [(ref[-7:], reason, raw) for _, ref, reason, raw in rows(rejects_df)] == [
        ("t.csv:4", "bad_key", "x,c,,,,"),
        ("t.csv:5", "wrong_field_count", "3,d"),
        ("t.csv:6", "bad_encoding", "4,P� ski,,,,"),
    ]
