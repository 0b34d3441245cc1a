"""Test license detection on notices with known licenses. The copyright holders are fictional."""

from __future__ import annotations

from tests.llm.support import to_multiset, create_documents_df
from threadloom.llm.licenses import scan_licenses

BSD_HEADER = """/* Copyright (c) 2001 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above
 *    copyright notice, this list of conditions and the following disclaimer.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of Example Works nor the names of its contributors may be used
 *    to endorse or promote products derived from this software without specific prior written permission.
"""
BSD_ADVERTISING = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement:
 *    This product includes software developed by Example Works.
"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
WARRANTY_DISCLAIMER = (
    '.\n\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
)
BOOST = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software to use and reproduce it, all subject to the following:

The copyright notices in the Software and this entire statement must be included in all copies.
"""
ZLIB = """This software is provided 'as-is', without any express or implied warranty.

Permission is granted to anyone to use this software for any purpose, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote it.
2. Altered source versions must be plainly marked as such, and must not be
   misrepresented as being the original software.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
(the "Software"), to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies of the Software.
"""
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version.
"""

# Test cases as (text, expected licenses, expected category).
NOTICES = [
    ("Some words.\nReleased under the MIT License.", ["MIT"], "permissive"),
    (
        "junk$$$\nLicensed under the Apache License, Version 2.0. More words",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        "LICENCED  UNDER a Creative Commons Attribution-ShareAlike 3.0 Licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1+\nint x;",
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    ("Distributed under GPLv3.", ["GPL-3.0-only"], "copyleft"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "© 2020 Example Works. All rights reserved.\nLicensed under the MIT license.",
        ["MIT"],
        "permissive",
    ),
    (
        "Released under the MIT License. Images are licensed under CC BY-ND.",
        ["MIT", "CC-BY-ND"],
        "no_derivatives",
    ),
    (
        BSD_HEADER + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_HEADER + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (
        (BSD_HEADER + BSD_SOURCE + BSD_BINARY).replace("1.", "-").replace("2.", "-"),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_BINARY + BSD_SOURCE, [], "unknown"),
    (
        BSD_HEADER + BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING + BSD_ENDORSEMENT,
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        ISC_GRANT
        + ", provided that this permission notice appear in all copies"
        + WARRANTY_DISCLAIMER,
        ["ISC"],
        "permissive",
    ),
    (ISC_GRANT + WARRANTY_DISCLAIMER, ["0BSD"], "permissive"),
    (BOOST, ["BSL-1.0"], "permissive"),
    (ZLIB, ["Zlib"], "permissive"),
    ("SPDX-License-Identifier: MIT-0", ["MIT-0"], "permissive"),
    (
        "SPDX-License-Identifier: MIT AND GPL-3.0-only",
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: (GPL-2.0+ OR Zlib OR MIT)",
        ["GPL-2.0-or-later", "Zlib", "MIT"],
        "copyleft",
    ),
    (
        "Licensed under the Apache License 2.0 or, at your option, the MIT license.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("This is not licensed under the MIT License or the GPL.", [], "unknown"),
    ("We compared the MIT license and the GPL.", [], "unknown"),
    (MIT + MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Copyright 2020 Example Works", [], "none"),
    ("She got her driving licence at MIT, under the Apache helicopter.", [], "unknown"),
    ("It is licensed under mitigating conditions.", [], "unknown"),
    ("filler words. " * 100_000 + "Released under CC0.", ["CC0-1.0"], "public_domain"),
    ("license " * 50_000 + "\n" * 50_000 + " " * 50_000, [], "unknown"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_and_categories(spark):
    result_df = scan_licenses(
        create_documents_df(
            spark, [(i, text) for i, (text, _, _) in enumerate(NOTICES)]
        )
    ).orderBy("doc_id")
    assert [(row.licenses, row.category) for row in result_df.collect()] == [
        notice[1:] for notice in NOTICES
    ]


def test_sentence_ids_follow_text_order_and_ties_resolve_to_first_license(spark):
    text = "Released under the MIT License.\n\n" + BSD_HEADER + BSD_SOURCE + BSD_BINARY
    row = scan_licenses(create_documents_df(spark, [(1, text)])).first()
    assert row.sentence_ids == [
        "under:MIT",
        "copyright",
        "rights-reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
    ]
    assert (row.licenses, row.license) == (["MIT", "BSD-2-Clause"], "MIT")


def test_handles_null_ids_duplicate_ids_and_empty_table(spark):
    result_df = scan_licenses(
        create_documents_df(spark, [(None, MIT), (1, None), (1, None)])
    ).select("doc_id", "license")
    assert to_multiset(result_df) == to_multiset([(None, "MIT"), (1, None), (1, None)])
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_physical_plan_has_no_python_udfs(spark, sample_dir, capsys):
    scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
