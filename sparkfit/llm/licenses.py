"""License notices in texts, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices as projects print them, by their usual short names. The words in braces decide which license it is.
TEMPLATES = {
    "Apache-2.0": "Licensed under the {Apache License, Version 2.0}",
    "Apache-2.0-notice": (
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "MIT": "Released under the {MIT License}",
    "MIT-permission": (
        "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "GPL-2.0": "This work is licensed under the {GNU General Public License, version 2}",
    "GPL-3.0": "This work is licensed under the {GNU General Public License, version 3}",
    "LGPL-2.1": "This work is licensed under the {GNU Lesser General Public License, version 2.1}",
    "LGPL-3.0": "This work is licensed under the {GNU Lesser General Public License, version 3}",
    "AGPL-3.0": "This work is licensed under the {GNU Affero General Public License, version 3}",
    "GPL-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU "
        "General Public License} as published by the Free Software Foundation"),
    "LGPL-notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the {GNU "
        "Lesser General Public License} as published by the Free Software Foundation"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
    "CC-BY-4.0": "Licensed under {CC BY 4.0}",
    "CC-BY-SA-4.0": "Licensed under {CC BY-SA 4.0}",
    "CC-BY-ND-4.0": "Licensed under {CC BY-ND 4.0}",
    "CC-BY-NC-4.0": "Licensed under {CC BY-NC 4.0}",
    "BSD-name": "Released under the {BSD License}",
    "BSD": "Redistribution and use in {source and binary forms}, with or without modification, are permitted provided",
}
#: Share of a template's words that must be found in order.
COVERED = 0.8
_WORD = re.compile(r"[^\W_]+")


class Template(NamedTuple):
    """A notice's words in lower case, and the places of those that decide which license it is."""
    words: list[str]
    deciding: range


def template(notice: str) -> Template:
    """Reads a notice whose deciding words stand in braces, or all decide if there are no braces."""
    before, _, rest = notice.lower().rpartition("{")
    inside, _, after = rest.partition("}")
    parts = [_WORD.findall(part) for part in (before, inside, after)]
    return Template(sum(parts, []), range(len(parts[0]), len(parts[0]) + len(parts[1])))


def _anchors(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Words that occur once in both, as the longest run of places that rises in both."""
    once, there = Counter(text), Counter(template)
    where = {w: i for i, w in enumerate(template) if there[w] == 1}
    ends, links, chain = [], [], []
    for i, word in enumerate(text):
        if word in where and once[word] == 1:
            at = bisect_left(ends, where[word])
            links.append((i, where[word], chain[at - 1] if at else -1))
            if at == len(ends):
                ends.append(where[word])
                chain.append(len(links) - 1)
            else:
                ends[at], chain[at] = where[word], len(links) - 1
    found, k = [], chain[-1] if chain else -1
    while k >= 0:
        i, j, k = links[k]
        found.append((i, j))
    return found[::-1]


def align(text: list[str], template: list[str], at: int = 0, to: int = 0) -> list[tuple[int, int]]:
    """Pairs of places whose words match: anchors first, then the same within every gap between them.

    A gap without anchors is matched word by word from its start and from its end.
    """
    if not text or not template:
        return []
    anchors = _anchors(text, template)
    if not anchors:
        head = 0
        while head < min(len(text), len(template)) and text[head] == template[head]:
            head += 1
        tail = 0
        while tail < min(len(text), len(template)) - head and text[-1 - tail] == template[-1 - tail]:
            tail += 1
        return [(at + i, to + i) for i in range(head)] + [(at + len(text) - i, to + len(template) - i) for i in range(tail, 0, -1)]
    found, i, j = [], 0, 0
    for x, y in [*anchors, (len(text), len(template))]:
        found += align(text[i:x], template[j:y], at + i, to + j)
        if x < len(text):
            found.append((at + x, to + y))
        i, j = x + 1, y + 1
    return found


def key_words(templates: dict[str, Template]) -> dict[str, str]:
    """For every template the rarest of its deciding words, which every such notice holds."""
    spread = Counter(word for words, _ in templates.values() for word in set(words))
    return {name: min((words[i] for i in deciding), key=lambda w: (spread[w], -len(w), w)) for name, (words, deciding) in templates.items()}


def find_notices(text: str | None, templates: dict[str, Template]) -> list[tuple[str, int, int, float]]:
    """``(template, start, end, coverage)`` in characters for every notice in a text.

    Each place of a template's key word opens a stretch of up to twice the template's length,
    which is aligned. The deciding words must all be there and follow each other, so that "version 2" is no
    "version 3" and a "Lesser" in between makes another license. Where notices overlap, the one with most matched words stays.
    """
    text = text or ""
    keys = key_words(templates)
    listed = "|".join(map(re.escape, sorted(set(keys.values()))))
    spots = [(m.start(), m[0].lower()) for m in re.finditer(rf"(?<![^\W_])(?:{listed})(?![^\W_])", text, re.I)]
    found = []
    for name, (words, deciding) in templates.items():
        reach, extra, whole = 12 * len(words) + 40, len(words) // 4, 0
        for start, word in spots:
            if word != keys[name] or start < whole:
                continue
            tokens = list(_WORD.finditer(text, max(0, start - reach), start + reach))
            key = next((i for i, m in enumerate(tokens) if m.start() == start), None)
            if key is None:
                continue
            for place in (i for i in deciding if words[i] == word):
                first = key - place + deciding.start  # where the deciding words must begin
                if first < 0 or [m[0].lower() for m in tokens[first:first + len(deciding)]] != words[deciding.start:deciding.stop]:
                    continue
                head, tail = tokens[max(0, first - deciding.start - extra):first], tokens[first + len(deciding):first - deciding.start + len(words) + extra]
                part = [*head, *tokens[first:first + len(deciding)], *tail]
                lowered = [m[0].lower() for m in part]
                pairs = (align(lowered[:len(head)], words[:deciding.start]) + [(len(head) + i, at) for i, at in enumerate(deciding)]
                         + align(lowered[len(head) + len(deciding):], words[deciding.stop:], len(head) + len(deciding), deciding.stop))
                if len(pairs) >= COVERED * len(words):
                    found.append((len(pairs), name, part[pairs[0][0]].start(), part[pairs[-1][0]].end(), len(pairs) / len(words)))
                if len(pairs) == len(words):
                    whole = part[pairs[-1][0]].end()
    kept: list[tuple[str, int, int, float]] = []
    for _, name, start, end, share in sorted(found, key=lambda x: (-x[0], -x[4], x[2], x[1])):
        if all(end <= a or b <= start for _, a, b, _ in kept):
            kept.append((name, start, end, share))
    return sorted(kept, key=lambda x: x[1])


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per license notice: the id, ``license``, ``start`` and ``stop`` (characters), ``coverage`` of the template.

    In a template, braces enclose the words that decide the license. Texts are scanned whole. Null and empty texts have no notice and so no row. Repeated rows are reported
    each; other columns are ignored.
    """
    read = {name: template(notice) for name, notice in templates.items()}
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *notice) for key, text in zip(batch["id"], batch["text"]) for notice in find_notices(text, read)]
            yield pd.DataFrame(rows, columns=["id", "license", "start", "stop", "coverage"]).convert_dtypes(convert_floating=False)

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(scan, f"id {kind}, license string, start long, stop long, coverage double").withColumnRenamed("id", id_col))
