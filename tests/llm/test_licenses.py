import re
import string
from random import Random

import pytest

from subtally.llm.licenses import BASE_PHRASES, scan_licenses, load_default_rules
from subtally.llm.queries import license_statements
from tests.llm.support import collect_by_id, documents, with_conflicting_columns
from tests.support import read_tables

LICENSE_CASES = {
    "Nothing to see here; we met at MIT by the Apache trail.": "",
    "Released under the MIT License.": "mit",
    "This is NOT licensed under the MIT license.": "",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "CC BY-NC-SA": "cc-by,cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "the GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version": "gpl,gpl-2.0+",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0+",
    "/* SPDX-License-Identifier: MIT-0 */": "mit-0",
    "Copyright (c) 2020 Example. All\n * rights reserved. BSD 3-Clause": (
        "bsd-3-clause,copyright,reserved"
    ),
    "Tous droits réservés.": "reserved",
    "This text is not in the public domain.": "",
}


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def assert_base_columns(row: dict, text: str | None) -> None:
    words = split_words(text)
    matches = [
        (pos, label)
        for phrase, label in BASE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
    assert row["first_word"] == min(starts, default=None)
    assert row["last_word"] == max(starts, default=None)
    assert row["base_labels"] == ",".join(labels) and set(labels) <= set(
        row["labels"].split(",")
    )
    assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def detect_without_prefilter(text: str) -> list[tuple]:
    normalized = f" {' '.join(split_words(text))} "
    rules = [(rule.pattern, rule.priority, rule.label) for rule in load_default_rules()]
    rules += [(phrase, 0, label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
            i,
            label,
        )
        for i, (pattern, priority, label) in enumerate(rules)
        for match in re.finditer(f" (?:{pattern})(?= )", normalized)
    ]

    def suppresses(match: tuple, other: tuple) -> bool:
        if match[2] != other[2]:
            return match[2] > other[2] and match[0] < other[1] and other[0] < match[1]
        if match[:2] == other[:2]:
            return match[3] < other[3]
        return match[0] <= other[0] and other[1] <= match[1]

    unsuppressed = [
        match
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]
    return sorted(
        (start, end, label) for start, end, _, _, label in unsuppressed if label
    )


def test_most_specific_match_takes_precedence(spark):
    result = collect_by_id(scan_licenses(documents(spark, enumerate(LICENSE_CASES))))
    assert {
        text: result[doc_id]["labels"] for doc_id, text in enumerate(LICENSE_CASES)
    } == LICENSE_CASES


def test_matches_brute_force(spark):
    rng = Random(1)
    parts = [
        *LICENSE_CASES,
        *BASE_PHRASES,
        "cc",
        "BY",
        "écc by",
        "CC_by",
        "gnu",
        "İ",
        "cc by",
        "2",
    ]
    texts = [
        "".join(
            rng.choice(parts) + rng.choice(["", " ", " - ", "\n", "\0"])
            for _ in range(size)
        )
        for size in rng.choices(range(9), k=200)
    ]
    result = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert_base_columns(result[doc_id], text)
        detections = [
            tuple(detection.values()) for detection in result[doc_id]["detections"]
        ]
        assert detections == detect_without_prefilter(text)


def expand_pattern(pattern: str) -> set[str]:
    """Expand a rule's regex into the strings it matches, using one placeholder per wildcard."""
    pattern = (
        re.sub(r"\{[01],\d}", "?", pattern)
        .replace("[^ ]+", "word")
        .replace("[0-9]", "9")
    )
    if group := re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)]|([^()])\?", pattern):
        choices, optional, char_class, optional_char = group.groups()
        options = (
            choices.split("|") + [""] * len(optional)
            if choices
            else char_class or [optional_char, ""]
        )
        prefix = pattern[: group.start()]
        suffix = pattern[group.end() :]
        return {
            text
            for option in options
            for text in expand_pattern(prefix + option + suffix)
        }
    return set(pattern.split("|"))


@pytest.mark.parametrize("priority", {rule.priority for rule in load_default_rules()})
def test_every_rule_match_contains_prefilter_keyword(priority):
    for rule in (rule for rule in load_default_rules() if rule.priority == priority):
        matches = [
            text
            for text in expand_pattern(rule.pattern)
            if re.fullmatch(rule.pattern, text)
        ]
        assert matches, rule
        for text in matches:
            assert text.split(" ") == split_words(text)
            assert set(rule.keywords) & set(text.split()), text


def test_scans_sample_corpus_without_python_udfs(spark, small):
    result_df = license_statements(spark, small)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().sparkPlan().toString()
    )
    result = collect_by_id(result_df)
    for row in read_tables(small, "documents")["documents"]:
        assert_base_columns(result[row["doc_id"]], row["text"])


def test_handles_edge_case_rows(spark):
    texts = {
        1: None,
        2: "",
        3: "...",
        4: "cc by",
        5: "CC-BY, " * 40_000 + "x" * 10**6 + " cc by",
    }
    docs = documents(spark, [*texts.items(), (4, "cc by"), (None, "cc by")])
    result = collect_by_id(
        scan_licenses(
            with_conflicting_columns(docs, "plain rule label labels score n_words")
        )
    )
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert_base_columns(result[doc_id], text)


def test_handles_empty_input(spark):
    assert collect_by_id(scan_licenses(documents(spark, []))) == {}
