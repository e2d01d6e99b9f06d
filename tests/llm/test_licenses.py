"""The copyright holders in these license notices are fictional."""

import random

import pytest

from cohortlens.llm.license_rules import LICENSE_NAMES
from cohortlens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_documents,
    extra_columns_preserved,
    generate_prose,
    with_extra_columns,
)
from tests.rows import collect_row_counts

BSD_GRANT = """/* Copyright (c) 2020 Example Co. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\r\n *    copyright notice.\n"
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must display a credit.\n"
NAME = " * 3. No name may be used to endorse or promote products derived from this software without permission.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software:\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

CASES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + NAME: (["BSD-3-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ADVERTISING_CLAUSE
    + NAME: (["BSD-4-Clause"], "permissive"),
    BSD_GRANT
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: (["LicenseRef-All-Rights-Reserved"], "reserved"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_GRANT + "No license is given for weapons. " + MIT_NOTICE: ([], None),
    GPL_HEADER: (["GPL-2.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Distributed under the GNU Lesser General Public Licence v2.1": (
        ["LGPL-2.1-only"],
        "weak-copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "no full stop\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0. Code: released under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    "Available under the Creative Commons Attribution-ShareAlike License 3.0": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR AGPL-3.0+": (
        ["AGPL-3.0-or-later", "MIT"],
        "copyleft",
    ),
    "Released under the MIT License. " * 2: (["MIT"], "permissive"),
    "This photo is in the public\ndomain.": (
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    "© 2021 Example. All rights reserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "This is not licensed under the MIT License. It isn't released under the GPL.": (
        [],
        None,
    ),
    "They studied at MIT and like the Apache License, Version 2.0.": ([], None),
    generate_prose(random.Random(1), 100_000)
    + "\nReleased under the MIT License.": (["MIT"], "permissive"),
    "Text is available under the GFDL.": (["GFDL"], "copyleft"),
    "Released under the MPL 2.0.": (["MPL-2.0"], "weak-copyleft"),
    "Distributed under EPL-2.0.": (["EPL-2.0"], "weak-copyleft"),
    "# Released\n# under: ISC.": (["ISC"], "permissive"),
    "Subject to the terms of the EPL 1.0. Its use is governed by Zlib.": (
        ["EPL-1.0", "Zlib"],
        "weak-copyleft",
    ),
    "All  rights  reserved.": (["LicenseRef-All-Rights-Reserved"], "reserved"),
    "Released into the public-domain.": (["LicenseRef-Public-Domain"], "public-domain"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + NAME.replace("permission", "consent"): (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + 'The software is provided "as is".': (["MIT-0"], "permissive"),
    MIT_GRANT
    + "Help is available under the first menu. "
    + MIT_NOTICE: (["MIT"], "permissive"),
    "This is not released under ISC.": ([], None),
    "": ([], None),
    None: ([], None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row for row in scan_licenses(make_documents(spark, CASES)).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_most_restrictive_category(scanned, text):
    assert (scanned[text].licenses, scanned[text].license_category) == CASES[text]


def test_maps_sentences_to_identifiers_in_order(scanned):
    expected = [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
        "AsIs",
    ]
    assert (
        scanned[
            BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + WARRANTY_DISCLAIMER
        ].license_sentences
        == expected
    )
    assert scanned[
        "They studied at MIT and like the Apache License, Version 2.0."
    ].license_sentences == ["Unknown"]
    assert scanned[None].license_sentences == []


def test_detects_license_names_without_license_keyword(spark):
    # "Apache" only identifies a license when it appears with a version or the word "license".
    names = [name.license for name in LICENSE_NAMES if name.license != "Apache"]
    result = scan_licenses(
        make_documents(spark, [f"Released under {name}." for name in names])
    ).orderBy("doc_id")
    assert [row.licenses for row in result.collect()] == [[name] for name in names]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    extra_columns = ("lower_text", "matched_rules", "rule", "state", "phrase")
    result = scan_licenses(
        with_extra_columns(
            make_documents(spark, ["License: MIT"] * 2, [None, None]),
            *extra_columns,
            "licenses",
        )
    )
    assert extra_columns_preserved(result, *extra_columns)
    assert collect_row_counts(result.selectExpr("doc_id", "licenses[0]")) == {
        (None, "MIT"): 2
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
