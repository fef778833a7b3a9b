"""Built-in licence catalogue: full texts of short licences, digests of long ones, and notices.

Files in ``license_texts`` are named by SPDX id and contain the published text of a licence or its
standard notice. To detect other licences, pass a custom table to `scan_licenses`.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Aliases for each licence, keyed by SPDX id.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": ["zlib License"],
}
# Prefixes that precede the licence name in a one-line notice.
NOTICE_OPENINGS = ("Licensed under", "Released under", "This work is licensed under")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Canonical digests of long licences. Where a licence has two, the second excludes the appendix and
# covers the text up to "END OF TERMS AND CONDITIONS". Regenerate these whenever the canonical form
# changes; `scan_licenses` reports the digest of any text.
LONG_LICENSE_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "d2c0620f3da5f8181335afc3fb633b9e18cb7d6c146a4a0864cd484228aebabf"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text``, with one row per text or notice variant of a licence."""
    return _pairs_to_dataframe(spark, iter_license_texts(), "text")


def known_digests(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and canonical ``digest`` for licences whose text is not bundled."""
    return _pairs_to_dataframe(spark, LONG_LICENSE_DIGESTS, "digest")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, aliases in LICENSE_NAMES.items():
        titles = [
            f"{article}{name}"
            for name in (license_id, *aliases)
            for article in ("", "the ")
        ]
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for title in titles:
            yield from (
                (license_id, f"{prefix} {title}.") for prefix in NOTICE_OPENINGS
            )
        license_file = files(__package__) / "license_texts" / f"{license_id}.txt"
        if license_file.is_file():
            text = license_file.read_text(encoding="utf-8")
            yield from ((license_id, f"{title}\n{text}") for title in ("", *titles))


def _pairs_to_dataframe(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], value_col: str
) -> DataFrame:
    entries = F.from_json(F.lit(json.dumps(list(pairs))), "array<array<string>>")
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(entries).alias("entry"))
        .selectExpr("entry[0] AS license_id", f"entry[1] AS {value_col}")
    )
