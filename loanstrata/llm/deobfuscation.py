"""Noisy-channel decoding of words obfuscated with leetspeak, separators or repeated letters.

Each suspected span is expanded into a lattice of candidates for its characters. Viterbi decoding finds the
path with the lowest combined cost under the channel model and the character language model.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from loanstrata.llm.character_model import GAP, N_CONTEXTS, N_SYMBOLS, symbol_of

# Candidate letters for each leetspeak character.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "*": "aeiou",
}
# Separators inserted between letters: space, punctuation, soft hyphen and zero-width characters.
SPACERS = " ._-*\u00ad\u200b\u200c\u200d"

# Channel costs in nats for substituting a letter, keeping a non-letter as is, and dropping repeated characters.
_REPLACED, _LITERAL, _SHORTENED = 1.0, 6.0, 1.0
# Prune paths whose cost exceeds the best path's by more than this.
_BEAM_THRESHOLD = 20.0

_WORD_CHAR_PATTERN = r"(?:[^\W_]|[@$+]|[!|](?=[^\W_]))"
_SEPARATOR_PATTERN = f"[{re.escape(SPACERS[1:])}]"
_OBFUSCATION_PATTERN = re.compile(
    rf"""(?<![\w@$+]) (?=\S)
    (?: [\w@$+!|] (?: [ ] [\w@$+!|] (?![\w@$+]) ){{2,}}
      | (?= [^\W\d_]*+ (?: [\d@$+] | (?: [!|] | {_SEPARATOR_PATTERN} ){{1,3}} [^\W_] )
          | [^\W\d_]*? ([^\W\d_]) \1 (?: \1 | ([^\W\d_]) \2 ([^\W\d_]) \3 ) )
        {_WORD_CHAR_PATTERN}++ (?: {_SEPARATOR_PATTERN}{{1,3}} {_WORD_CHAR_PATTERN}++ )*+
    )""",
    re.VERBOSE,
)

DecodingCandidate = tuple[str, float]


def build_lattice(span: str) -> Iterator[list[DecodingCandidate]]:
    """Yield the decoding candidates and their channel costs for each run of identical characters."""
    for character, run in itertools.groupby(span):
        count = len(list(run))
        letters, cost = (
            (character, 0.0)
            if character.isalpha()
            else (LEETSPEAK.get(character, ""), _REPLACED)
        )
        lengths = range(1, min(count, 2) + 1)
        candidates = [
            (letter * n, cost + _SHORTENED * (n < count))
            for letter in letters
            for n in lengths
        ]
        if character in SPACERS:
            candidates.append(("", 0.0))
        if not character.isalpha():
            candidates.append((character * count, _LITERAL))
        elif count == 3:
            candidates.append((character * count, 0.0))
        yield candidates


class Deobfuscator:
    """Deobfuscates text using the cost table from ``fit_character_model``."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._decode = lru_cache(maxsize=1 << 16)(self._best_path)

    def restore(self, text: str) -> str:
        """Lowercase the text and replace each potentially obfuscated span with its most likely decoding."""
        return _OBFUSCATION_PATTERN.sub(
            lambda match: self._decode(match[0]), text.lower()
        )

    def _read(self, context: int, candidate: str) -> tuple[int, float]:
        """Score a candidate with the language model and return the updated context and the cost."""
        cost = 0.0
        for character in candidate:
            symbol = symbol_of(character)
            ngram = context * N_SYMBOLS + symbol
            if ngram:
                cost += self._costs[ngram]
            context = 0 if symbol == GAP else ngram % N_CONTEXTS
        return context, cost

    def _best_path(self, span: str) -> str:
        if not any(map(str.isalpha, span)):
            return span
        # Map each context to its lowest cost and the corresponding path, stored as a linked list of candidates.
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in build_lattice(span):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            beam_cutoff = min(cost for cost, _ in paths.values()) + _BEAM_THRESHOLD
            for context, (cost, path) in paths.items():
                for candidate, channel_cost in (
                    candidates if cost <= beam_cutoff else ()
                ):
                    next_context, model_cost = self._read(context, candidate)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = (total_cost, (path, candidate))
            paths = next_paths
        _, path = paths[
            min(
                paths,
                key=lambda context: paths[context][0] + self._read(context, " ")[1],
            )
        ]
        backtrace = []
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return "".join(reversed(backtrace))
