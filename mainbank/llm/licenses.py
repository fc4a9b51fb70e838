"""Licence scan by sentences: known sentences get identifiers, sequences of them name licences.

Texts are compared in lower case, by their letters and digits. A known sentence is found wherever it
stands alone between sentence ends or line ends, however its own lines are wrapped, and the
identifiers of those found are read in order. A rule names a licence and the
identifiers that must follow one another; unknown sentences in between don't matter. Rules are
tried in their order, and a sentence that one rule has used is not used again, so a full licence
text is not reported a second time by its shorter notice. SPDX licence lines name their licences
themselves.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, as far as they tell licences apart. A star stands for a name.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions"
    ),
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-terms": "you may not use this file except in compliance with the License",
    "gpl-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl-3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version"
    ),
    "gpl-2-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 2 of the License, or (at your option) any later version"
    ),
    "gpl-published": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    ),
    "lgpl-free": "This library is free software",
    "lgpl-published": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"
    ),
    "lgpl-3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version"
    ),
    "later-than-2": "either version 2 of the License, or (at your option) any later version",
    "later-than-2.1": "either version 2.1 of the License, or (at your option) any later version",
    "later-than-3": "either version 3 of the License, or (at your option) any later version",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-2": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution"
    ),
    "bsd-names": (
        "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ),
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
}
#: Licence and the sentences that state it, longer statements first.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-header", "apache-terms")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-3-terms")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-2-terms")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-published", "later-than-3")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-published", "later-than-2")),
    ("LGPL-3.0-or-later", ("lgpl-free", "lgpl-3-terms")),
    ("LGPL-3.0-or-later", ("lgpl-free", "lgpl-published", "later-than-3")),
    ("LGPL-2.1-or-later", ("lgpl-free", "lgpl-published", "later-than-2.1")),
    ("MPL-2.0", ("mpl-terms", "mpl-copy")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("Unlicense", ("unlicense",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-only", ("gpl-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
)
#: Ends of sentences and of numbered list items.
_ENDS = r"[.;:!?]+(?=\s|$)"
#: Each known sentence has one of these words.
_HINT = "licens|permi|redistribut|software|copyright|mpl"
#: A name in place of a star: 20 words at most, with abbreviations that look like sentence ends.
_NAME = r"[a-z0-9]+(?:[ \n]+[a-z0-9]+){0,19}?[ \n]?"
#: An SPDX licence line, and the licences in it; exceptions after WITH are none.
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+\-]*[A-Za-z0-9+])?"
_SPDX = rf"SPDX-License-Identifier:[ \t]*(\(*{_SPDX_ID}\)*(?: +(?:AND|OR|WITH) +\(*{_SPDX_ID}\)*)*)"


def _plain(sentence: str) -> str:
    return re.sub(r"[^a-z0-9*]+", " ", sentence.lower()).strip()


def _pattern(sentence: str) -> str:
    """Finds the sentence, whose own lines may be wrapped, in a plain text."""
    return sentence.replace(" ", r"[ \n]").replace("*", _NAME)


def _spdx(text: Column) -> Column:
    """The licences that SPDX lines name."""
    lines = F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1))
    named = F.transform(lines, lambda line: F.regexp_extract_all(F.regexp_replace(line, r" WITH +\S+", ""), F.lit(rf"(?<![A-Za-z0-9.+\-])(?!(?:AND|OR)\b){_SPDX_ID}"), F.lit(0)))
    return F.flatten(named)


def licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) for every document.

    licences are the distinct names found, in the order of the rules, then those of SPDX lines; sentences the identifiers of all
    known sentences, in the order of the text. Both are empty for a null text and for most others.
    Repeated rows stay repeated; other columns are not read.
    """
    names = {_plain(text): name for name, text in SENTENCES.items()}
    known = F.create_map(*(F.lit(x) for text, name in names.items() if "*" not in text for x in (text, name)))
    with_names = {text: name for text, name in names.items() if "*" in text}

    def identified(sentence: Column) -> Column:
        fitting = (F.when(sentence.rlike(f"^{_pattern(text)}$"), name) for text, name in with_names.items())
        return F.coalesce(F.element_at(known, sentence), *fitting)

    # One line end may stand for a space within a sentence; two of them, an empty line or a sentence end, may not.
    text = F.regexp_replace(F.lower("text"), _ENDS, "\n\n")
    text = F.regexp_replace(F.trim(F.regexp_replace(text, r"[^a-z0-9\n]+", " ")), " ?\n ?", "\n")
    longest = sorted(names, key=len, reverse=True)
    pattern = r"(?<![^\n])(?:" + "|".join(map(_pattern, longest)) + r")(?![^\n])"
    stated = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda s: identified(F.translate(s, "\n", " ")))
    none = F.array().cast("array<string>")
    hinted = F.lower("text").rlike(_HINT)
    spdx = F.when(F.contains("text", F.lit("SPDX-License-Identifier:")), _spdx(F.col("text"))).otherwise(none)
    found = docs.select("doc_id", F.when(hinted, stated).otherwise(none).alias("sentences"), spdx.alias("spdx"))

    rules = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit("".join(f"<{s}>" for s in order)).alias("order")) for licence, order in RULES))
    sequence = F.concat_ws("", F.transform("sentences", lambda name: F.concat(F.lit("<"), name, F.lit(">"))))
    start = F.struct(sequence.alias("left"), none.alias("names"))

    def applied(state, rule):
        fits = F.contains(state["left"], rule["order"])
        return F.struct(
            F.when(fits, F.replace(state["left"], rule["order"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["names"], rule["licence"])).otherwise(state["names"]).alias("names"),
        )

    stated = F.array_distinct(F.aggregate(rules, start, applied, lambda state: state["names"]))
    stated = F.when(F.size("sentences") > 0, stated).otherwise(none)
    return found.select("doc_id", F.array_union(stated, "spdx").alias("licences"), "sentences")
