"""Tests for license detection, using public license texts with fictional holders and edits."""

from shelfmark.llm.licenses import scan_licenses
from shelfmark.llm.queries import license_findings
from tests.llm.samples import as_multiset, create_documents_df, make_documents
from tests.support import get_physical_plan

BSD = """Copyright (c) 2020 Example Inc. All rights reserved.

 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * {}
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
ENDORSEMENT = """3. Neither the name of the holder nor the names of its contributors may be used
 * to endorse or promote products derived from this software without permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it without restriction, subject to the following conditions:

{}

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""

CASES = {
    BSD.format(""): ("BSD-2-Clause", "permissive"),
    BSD.format(ENDORSEMENT): ("BSD-3-Clause", "permissive"),
    BSD.format("3. No distribution on Sundays.").partition("\n")[2]: ("", "unknown"),
    MIT.format(NOTICE): ("MIT", "permissive"),
    MIT.format(""): ("MIT-0", "permissive"),
    "\n\n".join(reversed(MIT.format(NOTICE).split("\n\n"))): ("", "unknown"),
    GNU.format("", 2): ("GPL-2.0-or-later", "copyleft"),
    GNU.format("Lesser ", 2.1): ("LGPL-2.1-or-later", "copyleft"),
    "Released under AGPLv3+": ("AGPL-3.0-or-later", "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0,MIT", "permissive"),
    "It is subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "Available under CC BY 4.0": ("CC-BY-4.0", "permissive"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": (
        "CC-BY-NC-SA-3.0",
        "restricted",
    ),
    "Licensed under the MIT license\nAll rights reserved": (
        "MIT,proprietary",
        "proprietary",
    ),
    "This file is not licensed under the MIT License.": ("", "unknown"),
    "Licensed under terms of our own.": ("", "unknown"),
    "They studied at MIT and saw an Apache helicopter.": ("", "none"),
    "The normal distribution needs no permission or advertising.": ("", "none"),
    "Words. " * 200_000
    + "This work is in the public domain.": ("public-domain", "permissive"),
    "": ("", "none"),
    None: ("", "none"),
}

CORPUS_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


def test_detects_license_from_sentence_content_and_order(spark):
    scanned_df = scan_licenses(create_documents_df(spark, make_documents(CASES))).sort(
        "doc_id"
    )
    rows = scanned_df.selectExpr(
        "array_join(licenses, ',')", "license_category"
    ).collect()
    assert list(map(tuple, rows)) == list(CASES.values())


def test_corpus_licenses_match_embedded_notices(spark, data_dir, corpus):
    expected = [
        (
            doc_id,
            ",".join(
                license_id
                for notice, license_id in CORPUS_NOTICES.items()
                if notice in (text or "")
            ),
        )
        for doc_id, text, *_ in corpus
    ]
    assert {license_ids for _, license_ids in expected} >= set(CORPUS_NOTICES.values())
    assert as_multiset(
        license_findings(spark, data_dir).select("doc_id", "licenses")
    ) == as_multiset(expected)


def test_scan_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(1).selectExpr("string(id) AS text"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
