"""Tests that license detection ignores formatting but does not match modified wording.

The copyright holders here are fictional, and the changes to the license texts are deliberate.
"""

from __future__ import annotations

import hashlib
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tests.builders import make_df, values
from tests.llm.corpora import (
    make_documents,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tillhouse.llm.license_catalogue import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENSE_DIGESTS,
    iter_license_texts,
)
from tillhouse.llm.licenses import scan_licenses

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def read_license_text(license_id: str) -> str:
    return (files("tillhouse.llm") / "license_texts" / f"{license_id}.txt").read_text()


def detect_license_ids(spark, texts) -> list[str | None]:
    scanned_df = scan_licenses(make_documents(spark, texts))
    return [license_id for _, license_id in values(scanned_df, "doc_id", "license")]


def test_catalogue_license_digests_are_unique(spark):
    license_ids, texts = zip(*iter_license_texts())
    assert detect_license_ids(spark, texts) == list(license_ids)


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    expected_by_text = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n\r\n{mit}": "MIT",
        textwrap.indent(textwrap.fill(mit.upper(), 30), " * "): "MIT",
        mit.replace('"', "”")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "): "MIT",
        "# © Nobody\n# All rights reserved.\n"
        + re.sub(r"\d\.", "*", bsd): "BSD-3-Clause",
        bsd.replace("1.", "(a)").replace(" HOLDER OR", "\nOWNER OR"): "BSD-3-Clause",
        "Copyright [yyyy] [name]\n"
        + read_license_text("Apache-2.0").replace("http", "https"): "Apache-2.0",
    }
    assert detect_license_ids(spark, expected_by_text) == list(
        expected_by_text.values()
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence texts"
)
def test_long_licenses_match_by_digest_with_or_without_appendix(spark):
    full_texts = [path.read_text() for path in SYSTEM_LICENSES.iterdir()]
    terms_only = [
        "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        for text in full_texts
    ]
    scanned_df = scan_licenses(make_documents(spark, full_texts + terms_only))
    assert set(LONG_LICENSE_DIGESTS) <= set(values(scanned_df, "license", "digest"))

    apache = (SYSTEM_LICENSES / "Apache-2.0").read_text()
    filled_in = apache.replace("[yyyy] [name of copyright owner]", "2031 Nobody Ltd")
    texts = [
        textwrap.indent(filled_in, "# "),
        apache.replace("irrevocable", "revocable"),
    ]
    assert detect_license_ids(spark, texts) == ["Apache-2.0", None]


def test_modified_wording_does_not_match(spark):
    mit = read_license_text("MIT")
    texts = [
        mit + "Not for sale.",
        mit.replace("free of", "for a"),
        mit[:-30],
        mit + "漢",
    ]
    assert detect_license_ids(spark, texts) == [None] * 4


def test_detects_notices_anywhere_in_long_text(spark):
    text = "Licensed under CC BY-NC 4.0.\n" + "some words here\n" * 100_000
    text += (
        "// SPDX-License-Identifier: MIT\nIt is not licensed under the ISC License.\n"
    )
    scanned_df = scan_licenses(make_documents(spark, [text + "All rights reserved."]))
    assert values(scanned_df, "license", "notices") == [
        (None, ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "MIT"])
    ]


def test_custom_catalogue_with_null_empty_and_duplicate_rows(spark):
    catalogue_rows = [
        ("B", "Do as you like."),
        ("A", "do as\nyou like"),
        ("Blank", " - "),
        (None, None),
    ]
    catalogue_df = with_conflicting_columns(
        make_df(spark, "license_id string, text string", catalogue_rows)
    )
    rows = [(None, "DO AS YOU LIKE"), (1, None), (1, None), (2, "")]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_with_ids(spark, rows)), catalogue_df
    )
    empty_digest, custom_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"doasyoulike")
    )
    assert values(scanned_df) == [
        (None, custom_digest, "A", ["A"]),
        *[(i, empty_digest, None, []) for i in (1, 2)],
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_plan_normalizes_text_once_without_python_udfs(spark, tiny_data, capsys):
    scan_licenses(spark.read.parquet(f"{tiny_data}/documents.parquet")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("whilst") == 1
    assert "BroadcastHashJoin" in plan and not re.search("Python|Pandas|Arrow", plan)
