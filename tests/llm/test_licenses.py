"""Tests for exact and fuzzy matching of license notices."""

import random

import duckdb
import pytest

from counterfoil.llm import queries
from counterfoil.llm.licenses import LicenseTemplate, scan_licenses
from tests.llm.support import make_df, uses_python_udf

NOTICE = LicenseTemplate(
    "ten", "one two three four five six seven eight nine ten", 0.8, "nine"
)


def test_merges_nearby_alignment_diagonals_into_one_verified_span(spark):
    cases = {
        "so One, two; THREE four five six seven eight nine ten": [(1, 10, 1.0)],
        "one two three four five and also six seven eight nine ten": [(0, 11, 1.0)],
        "one two three four six seven eight nine ten": [(0, 8, 0.9)],
        "one two three four FUNF six seven eight nine ten": [(0, 9, 0.9)],
        f"{NOTICE.text} {NOTICE.text}": [(0, 9, 1.0), (10, 19, 1.0)],
        "one two three four five a b c d six seven eight nine ten": [],
        "six seven eight nine ten one two three four five": [],
        "one two three four five six seven eight": [],
        "": [],
    }
    scanned_df = scan_licenses(
        make_df(spark, list(enumerate(cases))), [NOTICE]
    ).orderBy("doc_id")
    actual = [
        [(span.first_word, span.last_word, span.coverage) for span in row.spans]
        for row in scanned_df.collect()
    ]
    assert actual == list(cases.values())


def test_handles_duplicate_rows_and_empty_input(spark):
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "no such thing"),
        (None, "MIT License"),
    ]
    actual = scan_licenses(make_df(spark, rows)).collect()
    assert sorted((row.n_words, len(row.spans)) for row in actual) == [(2, 1), (3, 0)]
    assert scan_licenses(make_df(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        scan_licenses(make_df(spark, []), [LicenseTemplate("none", "...")])


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    words = [
        "MIT",
        "mit",
        "license",
        "LICENSE",
        "apache",
        "general",
        "public",
        "licensé",
        "MİT",
    ]
    texts = [
        "Licensed under the Apache License, Version 2.0. All rights reserved.",
        None,
        "",
        "?!",
    ]
    texts += [
        "".join(rng.choice(words) + rng.choice(" _\n-") for _ in range(n))
        for n in range(60)
    ]
    texts += ["filler " * 100_000 + "mit license", "mit license " * 2000]
    make_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    for data_dir, glob_suffix in ((sample_dir, ""), (str(tmp_path), "/*.parquet")):
        connection = duckdb.connect()
        connection.read_parquet(
            f"{data_dir}/documents.parquet{glob_suffix}"
        ).create_view("documents")
        report_df = queries.license_scan(spark, data_dir)
        actual = sorted(report_df.collect())
        expected = connection.sql(queries.LICENSE_NAMES_SQL).fetchall()
        assert [row[:6] for row in actual] == sorted(expected)
    assert actual[0][6:] == ("all-rights-reserved,apache,apache-2.0", 1.0)
    assert actual[1][6:] == ("", 0.0)
    assert not uses_python_udf(report_df)
