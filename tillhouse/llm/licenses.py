"""License detection in text using prioritized signature rules."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    lit,
    sort_array,
)

from tillhouse.llm.corpus import text_or_empty, with_computed_columns
from tillhouse.llm.license_rules import RULES, Rule

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_MATCHES_SCHEMA = "array<struct<start: long, end: long, label: string, priority: int, is_base: boolean, stands: boolean>>"
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "priority": pa.int32(),
        "is_base": pa.bool_(),
        "stands": pa.bool_(),
    }
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Annotate each document with the license statements detected in its text.

    Rules match consecutive words: sequences of letters, digits and non-ASCII characters, with A-Z
    lowercased. A rule only runs on texts that contain one of its keywords. Matches are processed by
    descending priority, descending length and then rule order. A match is suppressed if it is contained
    in an accepted match or overlaps an accepted match of higher priority. The output columns are:

    - `n_words`: the word count
    - `matches`: all matches, sorted by `start` and `end` word offset, with `label`, `priority`,
      `is_base` and `stands` (true if accepted)
    - `labels`: the sorted labels of accepted matches and all base matches
    - `score`: the highest priority among accepted labeled matches divided by 100, or 0 if there are none

    Each row is scanned independently and in full, regardless of id or length, without a shuffle. Null
    text is treated as empty and has no words or matches. Empty input returns an empty DataFrame. Input
    columns are preserved, but those named like an output column, such as `labels` or `score`, are overwritten.
    """
    rules = tuple(rules)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        n_words, matches = zip(*map(_get_scanner(rules).scan, texts.to_pylist()))
        return [pa.array(n_words, pa.int64()), pa.array(matches, pa.list_(_MATCH_TYPE))]

    scanned = with_computed_columns(
        docs,
        text_or_empty().cast("binary"),
        scan_batch,
        f"n_words long, matches {_MATCHES_SCHEMA}",
    )
    accepted_matches = F.filter(
        "matches", lambda match: match["stands"] & match["label"].isNotNull()
    )
    return scanned.withColumns(
        {
            "labels": distinct_labels(
                F.filter("matches", lambda match: match["stands"] | match["is_base"])
            ),
            "score": coalesce(array_max(accepted_matches["priority"]) / 100, lit(0.0)),
        }
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct non-null labels from an array of matches."""
    return sort_array(array_distinct(array_compact(matches["label"])))


class Match(NamedTuple):
    start: int
    end: int
    label: str | None
    priority: int
    is_base: bool
    stands: bool = False


class Scanner:
    """License scanner with precompiled rules indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern}) ".encode()) for rule in rules
        ]
        self._by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._by_keyword[keyword].append(rule_id)
        self._keywords = frozenset(self._by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[Match]]:
        """Return the word count and all rule matches for the text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_ids = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._by_keyword[keyword]
        }
        if not candidate_ids:
            return len(words), []
        normalized = b" ".join([b"", *words, b""])
        return len(words), resolve_overlaps(
            [
                match
                for rule_id in sorted(candidate_ids)
                for match in self._matches(rule_id, normalized)
            ]
        )

    def _matches(self, rule_id: int, normalized: bytes) -> Iterator[Match]:
        rule = self._rules[rule_id]
        byte_offset = 0
        word_offset = 0
        while regex_match := self._patterns[rule_id].search(normalized, byte_offset):
            start = word_offset + normalized.count(
                b" ", byte_offset, regex_match.start()
            )
            yield Match(
                start,
                start + regex_match[0].count(b" ") - 1,
                rule.label,
                rule.priority,
                rule.is_base,
            )
            byte_offset = regex_match.start() + 1
            word_offset = start + 1


def resolve_overlaps(matches: list[Match]) -> list[Match]:
    """Mark matches as accepted or suppressed and return them in text order. The input must be in rule order."""
    accepted_by_position = defaultdict(list)
    resolved = []
    for match in sorted(
        matches, key=lambda match: (-match.priority, match.start - match.end)
    ):
        positions = range(match.start, match.end)
        is_accepted = not any(
            other.priority > match.priority
            or (other.start <= match.start and match.end <= other.end)
            for position in positions
            for other in accepted_by_position[position]
        )
        for position in positions if is_accepted else ():
            accepted_by_position[position].append(match)
        resolved.append(match._replace(stands=is_accepted))
    return sorted(resolved, key=lambda match: (match.start, match.end))


@lru_cache(maxsize=2)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)
