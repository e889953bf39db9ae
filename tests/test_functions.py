import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from musterbook.functions import dates, handles, names, numbers, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``expected`` to its value."""

    def assert_mapping(column_fn, expected):
        df = spark.createDataFrame([(value,) for value in expected], "cell string")
        assert dict(df.select("cell", column_fn(F.col("cell"))).collect()) == expected

    return assert_mapping


def test_standardize_name(check):
    check(
        names.standardize_name,
        {
            "  Dr. TAVI o'brel-munt ": "Tavi O'Brel Munt",
            "Dr.Bo Élund": "Dr Bo élund",
            "MISS\u00a0Ana \t Vrend": "Ana Vrend",
            "Dr Ana Vrend": "Ana Vrend",
            "Dr Dr Vrend": "Dr Vrend",
            "Drew Missal": "Drew Missal",
            "Dr. ": "Dr",
            "Dr. ?": "",
            "Re\u0301mi O’Brel": "Re Mi O Brel",
            "ЖОРА d'éon ' x''y": "жора D'éon ' X''Y",
            "a_b 🏔": "A B",
            "Ana Vrend\n": "Ana Vrend",
            "??": "",
            "": "",
            None: None,
        },
    )


def reference_standardize_name(name):
    words = name.split()
    if len(words) > 1 and words[0].lower().removesuffix(".") in (
        "mr",
        "mrs",
        "ms",
        "miss",
        "mx",
        "dr",
    ):
        words = words[1:]
    cleaned = "".join(
        char if char.isalpha() or char == "'" else " " for char in " ".join(words)
    )
    lowercased = " ".join(cleaned.split()).lower()
    word_starts = [not prev_char.isalpha() for prev_char in " " + lowercased]
    return "".join(
        char.upper() if is_start and "a" <= char <= "z" else char
        for char, is_start in zip(lowercased, word_starts)
    )


def test_standardize_name_matches_reference_on_random_text(check):
    rng = random.Random(1)
    tokens = [
        "Dr",
        "mrs",
        "MX",
        ".",
        " ",
        " ",
        "\u2003",
        "\n",
        "'",
        "-",
        "Ana",
        "vrend",
        "É",
        "ß",
        "Ж",
        "7",
        "\u0308",
    ]
    raw_names = {
        "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)
    } | {"Ab " * 20_000 + "c"}
    check(
        names.standardize_name,
        {name: reference_standardize_name(name) for name in raw_names},
    )


def test_parse_free_date_accepts_column_or_name_across_dataframes(spark):
    for raw_date, year in (("7/16", 2030), ("1/2", 2030), ("1/2", 2031)):
        df = spark.createDataFrame([(raw_date,)], "cell string")
        by_name, by_column = df.select(
            *(dates.parse_free_date(col, year) for col in ("cell", df.cell))
        ).first()
        assert by_name == by_column and by_name.year == year


def test_name_parts(check):
    check(
        lambda name: F.array(*names.name_parts(name).values()),
        {
            "Dee Van Plok": ["Dee Van", "Plok"],
            " Pad  Ded ": ["Pad", "Ded"],
            "Solo": ["Solo", "Solo"],
            "": ["", None],
            None: [None, None],
        },
    )


def test_split_people(check):
    check(
        names.split_people,
        {
            "Al & Bo & Cy Vrend": ["Al Vrend", "Bo Vrend", "Cy Vrend"],
            "Al Snorb & Cy Vrend\u00a0;; Dee": [
                "Al Snorb Vrend",
                "Cy Vrend",
                "",
                "Dee",
            ],
            "Al & Bo": ["Al & Bo"],
            "Al & Bo V.(d)": ["Al V.(d)", "Bo V.(d)"],
            "": [""],
            None: None,
        },
    )


def test_drop_doctor_titles(check):
    no_titles = "éDr. Bo _Dr. dr. x"
    check(
        names.drop_doctor_titles,
        {"and Dr.\tDr.Bo": "and Bo", no_titles: no_titles, None: None},
    )


def test_plain_handle(check):
    check(
        lambda profile: handles.plain_handle(profile, "photos.example"),
        {
            "@Some_One": "some_one",
            "HTTPS://www.photos.example/some.one/?hl=en": "some.one",
            "photos.example/www.one//": "one/",
            "photosXexample/one": "photosxexample/one",
            "one/, two": "one/",
            " @one": "@one",
            "/": "",
            "": "",
            None: None,
        },
    )


def test_parse_free_date(check):
    july_16 = [
        *(
            "2025-07-16",
            "2025/7/16",
            "45854",
            "45854.00",
            "\u00a07/16/25 ",
            "7//16/2025",
            "7/16-7/18/2025",
        ),
        *(
            "7/16 - 7/18/25",
            "7/16/25-1/1/2026",
            "7/16,2019, 2025, 12345",
            "July 16, 2025",
            "jUL 16 2025",
        ),
    ]
    without_year = ["7/16", "7/16-7/18", "7/16, 7/23", "July 16"]
    unparseable = [
        *(
            None,
            "",
            "TBD",
            "2025-7-16",
            "2025-13-45",
            "2/30/2025",
            "45854.5",
            "2958466",
            "9" * 30,
            "7/16/202",
        ),
        *(
            "week of 7/16",
            "Sept 3",
            "July 16,2025",
            "July 123",
            "٧/١٦",
            "0000-01-01",
            "1/1/0000",
        ),
    ]
    check(
        lambda col: dates.parse_free_date(col, 2031),
        {
            **dict.fromkeys(july_16, date(2025, 7, 16)),
            **dict.fromkeys(without_year, date(2031, 7, 16)),
            **dict.fromkeys(unparseable),
            "December 2025": date(2025, 12, 1),
            "1/2/99": date(2099, 1, 2),
            "0": date(1899, 12, 30),
            "2958465": date(9999, 12, 31),
        },
    )


def test_strict_date_parsers(check):
    expected_date = date(2025, 7, 6)
    unparseable = dict.fromkeys(
        [None, "", "7/6", "7/6/2025\n", " 2025-07-06", "0-07-06", "2025"]
    )
    check(
        lambda col: dates.parse_month_day_year(col, short_years=True),
        {"7/6/25": expected_date, **unparseable},
    )
    check(
        lambda col: dates.parse_month_day_year(col, short_years=False),
        {"07/06/2025": expected_date, "7/6/25": None},
    )
    check(
        dates.parse_year_month_day,
        {"2025-7-6": expected_date, "2025-02-30": None, **unparseable},
    )
    check(
        lambda col: dates.quarter_label(col.cast("date")),
        {"2025-03-31": "Q1", "2025-10-01": "Q4", None: None},
    )


def test_numeric_parsing(check):
    non_numeric = dict.fromkeys(
        [None, "", "-", ".", "N/A", "1,2", "NaN", "inf", "1d", "0x1", "1\n", "1.2.3"]
    )
    check(
        numbers.to_number,
        {" -1.5e2 ": -150.0, "+.5": 0.5, "5.": 5.0, "5%": None, **non_numeric},
    )
    check(
        numbers.to_fraction,
        {"12.5%": 0.125, "12.5": 0.125, "250 %": 2.5, "5%%": None, **non_numeric},
    )
    check(
        numbers.to_count,
        {"12": 12, "12.0": 12, "12.00": None, "9" * 19: None, **non_numeric},
    )
    check(
        numbers.is_integer,
        {"-2147483647": True, "-2147483648": False, "0" * 30: True, "1.0": False},
    )


def test_text_cleaning(check):
    check(text.strip, {"\u3000\t a b\u00a0\n": "a b", "\u200ba": "\u200ba"})
    check(
        text.drop_notes,
        {"Ana (a\nb) Vrend\t(c)": "Ana Vrend", "Ana (open": "Ana (open"},
    )
    check(
        text.drop_label,
        {"A\nB:\u00a0 Day 2: Awards": "Day 2: Awards", "Supper": "Supper"},
    )
    check(text.unquote, {'""a""': '"a"', '"': "", 'a"\n': 'a"\n'})
    check(
        lambda col: text.replace_first(col, "a.", "$1"),
        {"ab a. a.": "ab $1 a.", "b": "b", None: None},
    )
    check(lambda col: text.is_none_of(col, "a"), {"a": False, "A": True, None: True})
    check(
        text.snake_case,
        {
            "Athlete(s)": "athlete_s",
            "MemberZIP": "member_zip",
            " 2025 Miles": "x2025_miles",
            "_↑": "",
            None: None,
        },
    )
