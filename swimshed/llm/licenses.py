"""Detect short licence notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds all seeds in one pass, and the `regex` library computes the edit distance only around those matches.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from swimshed.llm.batches import map_texts
from swimshed.llm.frames import with_struct_fields


class Notice(NamedTuple):
    """A phrase that identifies a licence, and the maximum Levenshtein distance allowed when matching it."""

    label: str
    phrase: str
    max_edits: int = 0


# Common licence names and opening phrases. Each edit limit is too small to turn one licence's name into another's.
NOTICES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
    Notice("mit", "under the MIT License", 2),
    Notice("mit", "Permission is hereby granted, free of charge", 3),
    Notice("apache", "Apache License, Version 2.0", 3),
    Notice("apache", "under the Apache License", 2),
    Notice("gpl", "GNU General Public License", 2),
    Notice("lgpl", "Lesser General Public License", 3),
    Notice("agpl", "Affero General Public License", 3),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "BSD 3-Clause License", 2),
    Notice("bsd", "Redistribution and use in source and binary forms", 3),
    Notice("cc-by", "Creative Commons Attribution 4.0", 2),
    Notice("cc-by", "under CC BY 4.0", 1),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nc", "under CC BY-NC", 1),
    Notice("cc-by-nd", "Attribution-NoDerivatives", 2),
    Notice("cc-by-nd", "under CC BY-ND", 1),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc-by-sa", "under CC BY-SA", 1),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "All rights reserved", 2),
)

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_NOTICE_SCHEMA = "label: string, start: int, `end`: int, first_word: long, edits: int, similarity: double, literal: boolean"


class _NoticeMatch(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice

    @property
    def similarity(self) -> float:
        return 1 - self.edits / len(self.notice.phrase.strip())


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add `n_words` and the matched `notices` (label, start, end, first_word, edits, similarity, literal).

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case and differences in
    word separators. Spans cover whole words, with offsets in code points. Notices that allow no edits are `literal`,
    and every occurrence is reported. When fuzzy matches overlap, the most similar is kept, with ties going to the
    first. Null or empty text has no words and no notices. Long text is never truncated.
    """
    notices_by_seed = defaultdict(list)
    for raw_notice in dict.fromkeys(notices):
        notice = raw_notice._replace(phrase=_normalize_text(raw_notice.phrase)[0])
        n_seeds = notice.max_edits + 1
        if len(notice.phrase.strip()) < n_seeds:
            raise ValueError(
                f"{raw_notice.phrase!r} is too short for {raw_notice.max_edits} edits"
            )
        for start, end in pairwise(
            len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            notices_by_seed[notice.phrase[start:end]].append((notice, end))
    if not notices_by_seed:
        raise ValueError("there are no notices to look for")
    automaton = ahocorasick.Automaton()
    for seed, entries in notices_by_seed.items():
        automaton.add_word(seed, entries)
    automaton.make_automaton()
    return with_struct_fields(
        docs,
        map_texts(
            partial(_scan_notices, automaton),
            f"n_words long, notices array<struct<{_NOTICE_SCHEMA}>>",
        ),
    )


def _normalize_text(text: str) -> tuple[str, int]:
    """Return the ASCII-lowercased words, joined and padded with single spaces, and the word count."""
    words = text.encode().translate(_NORMALIZATION_TABLE).split()
    return f" {b' '.join(words).decode()} ", len(words)


def _scan_notices(
    automaton: ahocorasick.Automaton, text: str
) -> tuple[int, list[tuple]]:
    normalized, n_words = _normalize_text(text)
    candidates = {
        (last + 1 - end, notice)
        for last, entries in automaton.iter(normalized)
        for notice, end in entries
    }
    matches = sorted(
        {
            match
            for start, notice in candidates
            if (match := _verify_candidate(normalized, start, notice))
        }
    )
    if not matches:
        return n_words, []
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    normalized_starts = list(
        accumulate((end - start + 1 for start, end in word_spans[:-1]), initial=1)
    )
    results = []
    for match in _resolve_competing_matches(matches):
        first, last = (
            max(bisect_right(normalized_starts, offset) - 1, 0)
            for offset in (match.start + 1, match.end - 2)
        )
        is_literal = match.notice.max_edits == 0
        results.append(
            (
                match.notice.label,
                word_spans[first][0],
                word_spans[last][1],
                first,
                match.edits,
                match.similarity,
                is_literal,
            )
        )
    return n_words, results


def _verify_candidate(
    normalized: str, start: int, notice: Notice
) -> _NoticeMatch | None:
    """Return the match with the fewest edits near the start offset implied by a seed, or None if there is none."""
    low = max(start - notice.max_edits, 0)
    high = start + len(notice.phrase) + notice.max_edits
    best_match, max_edits = None, notice.max_edits
    phrase = re.escape(notice.phrase)
    while max_edits >= 0 and (
        match := regex.search(f"(?:{phrase}){{e<={max_edits}}}", normalized[low:high])
    ):
        best_match = _NoticeMatch(
            low + match.start(), low + match.end(), sum(match.fuzzy_counts), notice
        )
        max_edits = best_match.edits - 1
    return best_match


def _resolve_competing_matches(matches: list[_NoticeMatch]) -> list[_NoticeMatch]:
    fuzzy_matches: list[_NoticeMatch] = []
    for match in (match for match in matches if match.notice.max_edits):
        # Adjacent notices share the space between them, which does not count as an overlap.
        if not fuzzy_matches or match.start >= fuzzy_matches[-1].end - 1:
            fuzzy_matches.append(match)
        elif match.similarity > fuzzy_matches[-1].similarity:
            fuzzy_matches[-1] = match
    return sorted(
        fuzzy_matches + [match for match in matches if not match.notice.max_edits]
    )
