"""Finding licences in texts by their sentences.

A text is cut into sentences, each normalised sentence that belongs to a known
licence text becomes an identifier, and ordered rules turn sequences of
identifiers into licences. A rule of several sentences comes before the shorter
ones that it contains.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence notices, normalised, with their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "distributed under the mit license": "mit-notice",
    "available under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    "licensed under the apache license version 2.0": "apache-2-notice",
    "licensed under the apache license version 2.0 the license": "apache-2-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "this work is licensed under the gnu general public license version 2": "gpl-2-notice",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 3": "gpl-3-notice",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2": "gpl-2-notice",
    "this program is free software": "gnu-free",
    "this library is free software": "gnu-free",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl-3-later",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl-2-later",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version": "lgpl-3-later",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2.1 of the license or at your option any later version": "lgpl-2.1-later",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version": "agpl-3-later",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl-2-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4.0": "cc-by-4",
    "licensed under cc by sa 4.0": "cc-by-sa-4",
    "licensed under cc by nc 4.0": "cc-by-nc-4",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-4",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "cc-by-sa-4",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "cc-by-nc-4",
}
#: Licences by the sentences that state them; the first rule that fits wins.
RULES = [
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-notice", "apache-compliance", "apache-copy")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("GPL-3.0-or-later", ("gnu-free", "gpl-3-later")),
    ("GPL-2.0-or-later", ("gnu-free", "gpl-2-later")),
    ("LGPL-3.0-or-later", ("gnu-free", "lgpl-3-later")),
    ("LGPL-2.1-or-later", ("gnu-free", "lgpl-2.1-later")),
    ("AGPL-3.0-or-later", ("gnu-free", "agpl-3-later")),
    ("GPL-3.0-only", ("gpl-3-notice",)),
    ("GPL-2.0-only", ("gpl-2-notice",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense",)),
    ("MIT", ("mit-notice",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
]
#: Standard tags ("SPDX-License-Identifier: MIT") state a licence by its name.
for _name in dict(RULES):
    SENTENCES[f"spdx license identifier {' '.join(_name.lower().split('-'))}"] = f"spdx-{_name}"
    RULES.append((_name, (f"spdx-{_name}",)))
#: The organisation in "Neither the name of Example, Inc. nor the names of its contributors", which may have stops inside.
ORGANISATION = re.compile(r"\b(neither\W+the\W+name\W+of)\b.{1,300}?\b(nor\W+the\W+names\W+of\W+its\W+contributors)\b", re.I | re.S)
#: Every known sentence has one of these, so other texts need no closer look.
HINTS = re.compile(r"licen[sc]|permission|copyright|free software|redistribut|public domain|without warranty|creative commons", re.I)
STOP = re.compile(r"[.;:!?]+(?=\s|$)")
MARKS = re.compile(r"[^\w.]+|(?<!\d)\.|\.(?!\d)|_+")
#: The first words of every known sentence, for each number of words.
STARTS = {" ".join(words[:n]) for words in map(str.split, SENTENCES) for n in range(1, len(words) + 1)}


def normalised(sentence: str) -> str:
    """Lower case, words and version numbers only, single blanks. Comment marks at line starts go as well."""
    return " ".join(MARKS.sub(" ", sentence.lower()).split())


def sentence_identifiers(text: str) -> tuple[list[str], int]:
    """Identifiers of the known sentences in order, and how many others mention a licence.

    The text is cut at stops and line ends. Pieces are put together again as
    long as a known sentence begins with them, since notices run on over line
    breaks and have stops inside ("Foundation; either version 2", "v. 2.0").
    """
    found, unknown = [], 0
    text = ORGANISATION.sub(r"\1 the copyright holder \2", text)
    pieces = [piece for block in STOP.split(text) for piece in map(normalised, block.split("\n")) if piece]
    at = 0
    while at < len(pieces):
        joined, end, name, after = pieces[at], at + 1, None, at + 1
        while joined in STARTS:
            if joined in SENTENCES:
                name, after = SENTENCES[joined], end
            if end == len(pieces):
                break
            joined, end = f"{joined} {pieces[end]}", end + 1
        if name is not None:
            found.append(name)
        else:
            unknown += "license" in pieces[at] or "licence" in pieces[at]
        at = after
    return found, unknown


def licences(identifiers: list[str]) -> list[str]:
    """Licences that a sequence of identifiers states, in order."""
    out, at = [], 0
    while at < len(identifiers):
        name, used = next(((name, len(rule)) for name, rule in RULES if tuple(identifiers[at : at + len(rule)]) == rule), (None, 1))
        if name:
            out.append(name)
        at += used
    return out


def scan_column(text: Column) -> Column:
    @F.arrow_udf("licenses array<string>, sentences array<string>, unknown_sentences int")
    def scan(texts: pa.Array) -> pa.Array:
        read = [sentence_identifiers(t) if t and HINTS.search(t) else ([], 0) for t in texts.to_pylist()]
        names = pa.list_(pa.string())
        columns = [pa.array([list(dict.fromkeys(licences(x))) for x, _ in read], names), pa.array([x for x, _ in read], names), pa.array([n for _, n in read], pa.int32())]
        return pa.StructArray.from_arrays(columns, names=["licenses", "sentences", "unknown_sentences"])

    return scan.asNondeterministic()(text)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentences, unknown_sentences) for every row of ``documents`` (doc_id, text).

    ``licenses`` are distinct SPDX identifiers in order of appearance,
    ``sentences`` the licence sentences found, and ``unknown_sentences`` counts
    others that mention a licence, for review. Null and empty texts have none;
    repeated rows are scanned each.
    """
    return documents.select("doc_id", scan_column(F.col("text")).alias("s")).select("doc_id", "s.*")
