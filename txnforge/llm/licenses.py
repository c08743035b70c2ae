"""Licences named in texts, recognised by their sentences.

The known licence sentences are looked up in the normalised words of a text,
however its lines are wrapped or commented out, and mapped to identifiers. The identifiers of a text, in order, are then matched against
rules, each of which is an ordered run of identifiers that stands for a licence.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences by identifier. Case, punctuation and spacing don't matter.
SENTENCES = {
    "apache-2-short": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": 'Licensed under the Apache License, Version 2.0 (the "License");'
                       " you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
                 ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
                 " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
                 " permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
                  " of the Software.",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
                " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
                " later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
                    " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
                  " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
                  " later version.",
    "gpl-2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
                  " License version 2 as published by the Free Software Foundation.",
    "lgpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
                   " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
                   " any later version.",
    "lgpl-2-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
                   " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your"
                   " option) any later version.",
    "lgpl-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
                     " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "agpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
                   " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
                   " any later version.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
                 " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
                      " following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
                  " disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
                  " disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
                 " derived from this software without specific prior written permission.",
}

# Rules: the licence that an ordered run of sentences stands for.
RULES = [
    ("Apache-2.0", ["apache-2-short"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-copy"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-only", ["gpl-3-short"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("GPL-2.0-only", ["gpl-2-only", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-free", "gpl-warranty"]),
    ("LGPL-2.1-or-later", ["lgpl-2-free", "lgpl-warranty"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free", "gpl-warranty"]),
    ("AGPL-3.0-or-later", ["agpl-3-free", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-2"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("BSD-3-Clause", ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-conditions", "bsd-source", "bsd-binary"]),
]


def _words(text: Column) -> Column:
    """The words of a text in lower case, parted by a line break where a sentence may begin or end and by a space elsewhere.

    That is at every line break, and after a mark that follows a letter, digit or bracket and precedes a space. A break
    before a lower-case letter or a bracket ends no sentence, nor does one before "or", "and" or "with" in a comment.
    """
    bracket = r"\((?![cC]\))"
    wrapped = rf"(?<=[^\s.:;!?])[ \t]*\r?\n[ \t]*(?:(?=\p{{Ll}}|{bracket})|[#*;%>/]+[ \t]*(?=(?:or|and|with)\b|{bracket}))"
    parted = F.regexp_replace(F.regexp_replace(text, wrapped, " "), r"(?<=[\p{L}\p{N})])[.!?:]\s+", "\n")
    plain = F.regexp_replace(F.lower(parted), r"[^a-z0-9\n]+", " ")
    return F.concat(F.lit("\n"), F.regexp_replace(plain, r" ?\n[ \n]*|^ | $", "\n"), F.lit("\n"))


def _marks(sentences: Sequence[str]) -> list[str]:
    """A few words, long and so rare ones, such that each of the normalised sentences contains at least one."""
    marks, left = [], list(sentences)
    while left:
        marks.append(max({w for s in left for w in s.split()}, key=lambda w: (min(len(w), 7), sum(w in s for s in left), w)))
        left = [s for s in left if marks[-1] not in s]
    return marks


def scan_licenses(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """The licences that every whole text names.

    ``docs`` needs the columns doc_id and text; others are ignored. Returns one row per row of ``docs``: doc_id,
    licenses (distinct names in the order of ``rules``) and sentences (identifiers of the known sentences, in the
    order of the text). A rule applies where its sentences follow each other with no other known sentence between;
    a rule that is part of a longer one that applies is left out. A null or empty text names no licence.
    """
    known = {" ".join(re.findall("[a-z0-9]+", text.lower())): name for name, text in sentences.items()}
    by_text = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    text = F.coalesce(F.col("text"), F.lit(""))
    # A known sentence may be wrapped anywhere, or hold a mark that ends others. The longest one counts.
    any_known = "|".join(s.replace(" ", r"[ \n]") for s in sorted(known, key=len, reverse=True))
    runs = F.regexp_extract_all(_words(text), F.lit(rf"(?<=\n)(?:{any_known})(?=\n)"), F.lit(0))
    found = F.transform(runs, lambda s: F.element_at(by_text, F.translate(s, "\n", " ")))
    # Only texts with a word of a known sentence are worth searching.
    found = F.when(F.lower(text).rlike("|".join(_marks(list(known)))), found).otherwise(F.array().cast("array<string>"))
    run = lambda ids: "\n" + "\n".join(ids) + "\n"
    in_order = F.concat(F.lit("\n"), F.array_join("sentences", "\n"), F.lit("\n"))
    names = []
    for name, ids in rules:
        longer = [run(other) for _, other in rules if len(other) > len(ids) and run(ids) in run(other)]
        rest = in_order
        for text in longer:
            rest = F.replace(rest, F.lit(text), F.lit("\n\n"))
        names.append(F.when(F.contains(rest, F.lit(run(ids))), F.lit(name)))
    return docs.select("doc_id", found.alias("sentences")).select("doc_id", F.array_distinct(F.array_compact(F.array(*names))).alias("licenses"), "sentences")
