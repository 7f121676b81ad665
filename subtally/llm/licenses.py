"""Detect license statements in a corpus with prioritized regex rules. Runs entirely in the JVM."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from importlib.resources import files
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode_outer,
    flatten,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from subtally.llm.frames import ascii_lower, nested_literal, prepare_docs

# Phrases that are always reported regardless of context, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_PRIORITY, BASE_CONFIDENCE = 0, 0.6

PATTERN_MACROS = {
    "<L>": "licen[sc]e",
    "<V>": "(?:version |v ?)?",
    "<+>": "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer)",
}

# Any non-alphanumeric ASCII character is a word separator. Single spaces need no replacement.
PUNCTUATION = r"\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F"
SEPARATOR_PATTERN = rf"[ {PUNCTUATION}](?:[ {PUNCTUATION}]+|(?<! ))"

SIGNATURES_SCHEMA = (
    "array<struct<label: string, pattern: string, priority: int, confidence: double>>"
)


class LicenseRule(NamedTuple):
    """A whole-word regex ``pattern``, applied only to texts containing one of its ``keywords``."""

    label: str | None
    keywords: Sequence[str]
    pattern: str
    priority: int
    confidence: float


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt``. See that file for the rule syntax."""
    rules = []
    lines = (files(__package__) / "license_rules.txt").read_text("utf-8").splitlines()
    priority = sum(line.startswith("[") for line in lines) + 1
    for line in lines:
        if section := re.fullmatch(r"\[\w+ ([\d.]+)]", line):
            priority = priority - 1
            confidence = float(section[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub("<.>", lambda macro: PATTERN_MACROS[macro[0]], pattern)
            label = None if label == "-" else label
            rules.append(
                LicenseRule(label, keywords.split("|"), pattern, priority, confidence)
            )
    return rules


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full text of ``docs`` (``doc_id``, ``text``) for license statements.

    A detection is suppressed if it overlaps a higher-priority match or is contained in a match of
    equal priority. Priorities start at 1; ``base_phrases`` rank below all rules but are always
    reported.

    Returns ``doc_id``; ``n_words``; ``n_base``, the number of base phrase matches; ``first_word``
    and ``last_word``, the zero-based start offsets of the first and last of those matches (null if
    there are none); ``base_labels`` and all ``labels``, sorted and comma-separated; ``score``,
    their maximum confidence; and the unsuppressed ``detections``, each spanning ``start_word``
    (inclusive) to ``end_word`` (exclusive).

    Null or empty text yields zero words, empty labels and a score of 0. Rows with a null id are
    dropped and duplicate ids are counted once. Other columns are ignored.
    """
    rules = list(load_default_rules() if rules is None else rules) + [
        LicenseRule(
            label,
            [max(phrase.split(), key=len)],
            phrase,
            BASE_PRIORITY,
            BASE_CONFIDENCE,
        )
        for phrase, label in base_phrases.items()
    ]
    matches = _find_matches(prepare_docs(docs), rules)
    matches = matches.withColumn(
        "stands", ~_is_suppressed({rule.priority for rule in rules})
    )

    is_base = col("priority") == BASE_PRIORITY
    is_detection = col("stands") & col("label").isNotNull()

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    detections = collect_list(
        when(is_detection, struct("start_word", "end_word", "label"))
    )
    return matches.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("start_word"))).alias("first_word"),
        F.max(when(is_base, col("start_word"))).alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_base | is_detection).alias("labels"),
        F.max(when(is_base | is_detection, col("confidence")).otherwise(0.0)).alias(
            "score"
        ),
        sort_array(detections).alias("detections"),
    )


def _find_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, and at least one per document, without shuffling the text.

    After normalization, exactly one space precedes each word, so space counts give word counts.
    """
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[keyword].append(rule_id)
    signatures = [
        rule._replace(pattern=f" (?:{rule.pattern})(?= )")._asdict() for rule in rules
    ]
    signature = get(nested_literal(signatures, SIGNATURES_SCHEMA), col("rule"))

    padded_text = concat(lit(" "), ascii_lower(col("text")), lit(" "))
    keywords = array_intersect(
        split("plain", " "), nested_literal(list(rule_ids_by_keyword), "array<string>")
    )
    rule_lookup = nested_literal(rule_ids_by_keyword, "map<string, array<int>>")
    candidate_rules = array_distinct(
        flatten(transform(keywords, lambda word: rule_lookup[word]))
    )
    pattern = col("signature.pattern")
    word_counts = arrays_zip(
        transform(split("plain", pattern), _count_spaces).alias("gap"),
        transform(regexp_extract_all("plain", pattern, 0), _count_spaces).alias("size"),
    )
    cumulative_window = Window.partitionBy("doc_id", "rule").orderBy("match")
    return (
        docs.select(
            "doc_id", regexp_replace(padded_text, SEPARATOR_PATTERN, " ").alias("plain")
        )
        .withColumn("n_words", _count_spaces(col("plain")) - 1)
        .withColumn("rule", explode_outer(candidate_rules))
        .withColumn("signature", signature)
        .select(
            "doc_id",
            "n_words",
            "rule",
            posexplode_outer(word_counts).alias("match", "words"),
        )
        .repartition("doc_id")
        .withColumn(
            "end_word",
            F.sum(col("words.gap") + col("words.size")).over(cumulative_window),
        )
        .withColumn("start_word", col("end_word") - col("words.size"))
        .withColumn("signature", when(col("start_word").isNotNull(), signature))
        .select("doc_id", "n_words", "rule", "start_word", "end_word", "signature.*")
    )


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed matches, using two window passes per document to find overlaps by priority."""
    sort_keys = [col("start_word"), -col("end_word"), col("rule")]
    preceding_window, following_window = (
        Window.partitionBy("doc_id")
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys in (sort_keys, [key.desc() for key in sort_keys])
    )
    start = col("start_word")
    end = col("end_word")
    match_priority = col("priority")
    conditions = []
    for priority in sorted(priorities):
        max_prev_end = F.max(when(match_priority == priority, end)).over(
            preceding_window
        )
        next_start = F.min(when(match_priority == priority, start)).over(
            following_window
        )
        conditions.append((match_priority == priority) & (max_prev_end >= end))
        conditions.append(
            (match_priority < priority) & ((max_prev_end > start) | (next_start < end))
        )
    return coalesce(reduce(or_, conditions), lit(False))
