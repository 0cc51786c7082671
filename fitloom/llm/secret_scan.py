"""Detect secrets in text using regex rules and sliding-window Shannon entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.batches import SLICE_BYTES, lengths_to_offsets, slice_text_batches
from fitloom.llm.rows import select_texts


class PatternRule(NamedTuple):
    """Regex rule that flags leftmost non-overlapping matches whose last group has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 0


class CharacterClass(NamedTuple):
    """Entropy rule that flags `window` consecutive `alphabet` characters with at least `min_bits` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{12,}"),
    PatternRule("hex", "[0-9a-f]{32,}"),
)

# Each threshold is two to three standard deviations below the entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.7),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_digits", "0-9", 24, 2.6),
)

# Known high-entropy false positives: plain words and paths made of them, camel-case names,
# UUIDs, sequential letters or digits, and documentation placeholders.
ALLOW_LIST = (
    r"^[/_+-]*+(?:(?>[A-Z]?[a-z]{1,36}|[A-Z]{1,36}|[0-9]{1,8})(?:[/_+-]++|$))++$",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++$",
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)abcdefgh|01234567|example|placeholder|changeme|xxxxxx",
)

_FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[PatternRule] = PATTERN_RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan each document without a shuffle and return its `doc_id` and `findings` (kind, start, end).

    Offsets are in code points and `end` is exclusive. Findings are sorted by start, then by kind in the
    order of `rules` and `classes`. Each candidate string is searched for the `allow_list` patterns,
    and only windows that overlap a match are suppressed. Findings from `rules` are never suppressed.

    Each input row produces one output row, including rows with a null or duplicate `doc_id`. Null or
    empty texts have no findings, and long texts are not truncated. Other columns are ignored, and
    empty input produces empty output.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules, classes, allow_list)
        for batch in slice_text_batches(batches):
            findings = pa.array(
                scanner.findings(batch["text"].to_pylist()), _FINDINGS_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    return select_texts(docs).mapInArrow(
        scan_partition,
        "doc_id long, findings array<struct<kind: string, start: int, end: int>>",
    )


def window_entropies(text: str, window: int) -> np.ndarray:
    """Incrementally compute the entropy in bits of each sliding window of `window` characters.

    Entropy is `log2(window) - sum(c * log2(c)) / window` over the character counts, and each step
    updates two counts. The running sum uses fixed-point arithmetic to avoid drift on long texts.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    scale = 2**48
    increments = np.diff(
        [
            0,
            *(
                round(scale * count * math.log2(count))
                for count in range(1, window + 1)
            ),
        ]
    )
    # Number of other occurrences of each character in the window when it enters and when it exits.
    entry_counts, exit_counts = np.zeros((2, len(code_points)), np.uint16)
    for distance in range(1, window):
        is_same = code_points[distance:] == code_points[:-distance]
        entry_counts[distance:] += is_same
        exit_counts[:-distance] += is_same
    deltas = increments[entry_counts]
    deltas[window:] -= increments[exit_counts[:-window]]
    return math.log2(window) - np.cumsum(deltas)[window - 1 :] / (scale * window)


class _Scanner:
    def __init__(
        self,
        rules: Sequence[PatternRule],
        classes: Sequence[CharacterClass],
        allow_list: Sequence[str],
    ):
        self._rules = [(rule, re.compile(rule.pattern)) for rule in rules]
        self._classes = [
            (rule, re.compile(f"[{rule.alphabet}]{{{rule.window},}}"))
            for rule in classes
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]

    def findings(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        results = [
            [
                (rule.kind, *match.span())
                for rule, pattern in self._rules
                for match in pattern.finditer(text)
                if len(match[pattern.groups] or "") >= rule.min_length
            ]
            for text in texts
        ]
        for rule, pattern in self._classes:
            candidates = [
                (findings, match)
                for findings, text in zip(results, texts)
                for match in pattern.finditer(text)
            ]
            for index, start, end in self._random_spans(
                [match[0] for _, match in candidates], rule
            ):
                findings, match = candidates[index]
                findings.append((rule.kind, match.start() + start, match.start() + end))
        return [
            sorted(findings, key=lambda finding: finding[1]) for findings in results
        ]

    def _random_spans(
        self, candidates: list[str], rule: CharacterClass
    ) -> Iterator[tuple[int, int, int]]:
        """Return (candidate index, start, end) for high-entropy windows, merging overlapping or adjacent ones.

        Candidates are concatenated with a one-character separator so they can be scanned in one pass.
        """
        text = "\n".join(candidates)
        offsets = lengths_to_offsets([len(candidate) + 1 for candidate in candidates])
        is_flagged = np.zeros(len(text), bool)
        for start in range(0, len(text), SLICE_BYTES):
            entropies = window_entropies(
                text[start : start + SLICE_BYTES + rule.window - 1], rule.window
            )
            is_flagged[start : start + len(entropies)] = entropies >= rule.min_bits
        for offset, candidate in zip(offsets.tolist(), candidates):
            excluded_spans = [(len(candidate), len(candidate) + 1)]
            if is_flagged[offset : offset + len(candidate) - rule.window + 1].any():
                excluded_spans += [
                    match.span()
                    for pattern in self._allowed
                    for match in pattern.finditer(candidate)
                ]
            for start, end in excluded_spans:
                is_flagged[max(0, offset + start - rule.window + 1) : offset + end] = (
                    False
                )

        starts, stops = (
            np.flatnonzero(np.diff(is_flagged, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        ends = stops - 1 + rule.window
        merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_indices + 1)
        ends = np.delete(ends, merge_indices)
        indices = np.searchsorted(offsets, starts, "right") - 1
        return zip(
            indices.tolist(),
            (starts - offsets[indices]).tolist(),
            (ends - offsets[indices]).tolist(),
        )
