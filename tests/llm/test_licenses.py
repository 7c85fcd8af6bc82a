import pytest

from statframe.llm.licenses import HINTS, RULES, SENTENCES, licences, normalised, scan_licenses, sentence_identifiers

from .rows import documents, texts

APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GPL = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
#: The notice that each licence's publisher gives for use in files.
PUBLISHED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "BSD-2-Clause": BSD_2,
    "BSD-3-Clause": f"""{BSD_2}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": APACHE,
    "GPL-3.0-or-later": GPL,
    "GPL-2.0-or-later": """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "LGPL-2.1-or-later": """    This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU Lesser General Public
    License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.""",
    "GPL-3.0-only": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}


@pytest.mark.parametrize("licence", dict(RULES))
def test_published_notices(licence):
    assert licences(sentence_identifiers(f"Some text.\n{PUBLISHED[licence]}\nMore text.")[0]) == [licence]


def test_notices(spark):
    given = [APACHE, GPL, "Text before.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.", "Their license plate was lost.", *texts()]
    rows = scan_licenses(documents(spark, given)).orderBy("doc_id").collect()
    assert [r.licenses for r in rows[:4]] == [["Apache-2.0"], ["GPL-3.0-or-later"], ["MIT", "CC-BY-NC-4.0"], []]
    assert [r.unknown_sentences for r in rows[1:4]] == [0, 0, 1]
    assert len(rows) == len(given) and not any(r.licenses for r in rows[4:])
    assert scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize("sentence", SENTENCES)
def test_sentences_are_normalised_and_hinted(sentence):
    assert normalised(sentence) == sentence and HINTS.search(sentence)
    assert sentence_identifiers(f"Before.\n{sentence.capitalize()}.\nAfter.")[0] == [SENTENCES[sentence]]


def test_rules_name_known_sentences():
    known = set(SENTENCES.values())
    assert all(set(rule) <= known for _, rule in RULES)


@pytest.mark.parametrize("owner", ["the University of Example", "Example, Inc.", "ACME\n# e.V.", "the copyright holder"])
def test_name_clause_with_any_organisation(owner):
    """Made-up organisations, with stops and line breaks inside."""
    notice = PUBLISHED["BSD-3-Clause"].replace("the copyright holder", owner)
    assert licences(sentence_identifiers(notice)[0]) == ["BSD-3-Clause"]


def test_standard_tags():
    text = "// SPDX-License-Identifier: MIT\nint x;\n# SPDX-License-Identifier: GPL-2.0-or-later\nDistributed under the MIT License."
    assert licences(sentence_identifiers(text)[0]) == ["MIT", "GPL-2.0-or-later", "MIT"]
