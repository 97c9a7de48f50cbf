"""Name the runs and pairs of a word sequence round by round, so that equal passages share inner names.

A name depends only on the words below it, and whether two neighbours join
depends only on their names.  Equal passages therefore get equal names except
close to their ends, wherever they stand and whichever task reads them.  Each
symbol carries the range of words that decides it: any passage that contains
this range contains the symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hourbook.llm.words import BASE, mix

OUTSIDE = 1 << 20


@dataclass
class Symbols:
    """Names with the word range [low, high) that decides each, and the text they stand in."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray
    texts: np.ndarray


def word_symbols(hashes: np.ndarray, bounds: np.ndarray) -> Symbols:
    places = np.arange(len(hashes))
    return Symbols(hashes, places, places + 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))


def neighbours(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Lowest word that decides each symbol's left neighbour and highest of its right one; far outside at a text's end."""
    apart = symbols.texts[1:] != symbols.texts[:-1]
    low = np.append(-OUTSIDE, np.where(apart, -OUTSIDE, symbols.low[:-1]))
    high = np.append(np.where(apart, symbols.high[:-1] + OUTSIDE, symbols.high[1:]), OUTSIDE)
    high[-1:] = symbols.high[-1:] + OUTSIDE
    return low, high


def name_runs(symbols: Symbols) -> Symbols:
    """One symbol for each run of equal neighbours, named by what repeats and how often."""
    if not len(symbols.names):
        return symbols
    new = np.append(True, (symbols.names[1:] != symbols.names[:-1]) | (symbols.texts[1:] != symbols.texts[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new)) - 1
    length = (last - first + 1).astype(np.uint64)
    names = symbols.names[first]
    low, high = neighbours(symbols)
    return Symbols(np.where(length > 1, mix(names * BASE + length), names), low[first], high[last], symbols.texts[first])


def name_pairs(symbols: Symbols, level: int) -> Symbols:
    """Join each left symbol with a right one that follows it; a bit drawn from the name and level makes it left or right."""
    if not len(symbols.names):
        return symbols
    right = (mix(symbols.names + np.uint64(level)) & np.uint64(1)).astype(bool)
    joins = np.append(~right[:-1] & right[1:] & (symbols.texts[1:] == symbols.texts[:-1]), False)
    joined = np.append(False, joins[:-1])
    low, high = neighbours(symbols)
    # A left symbol stays alone because of what follows it, a right one because of what precedes it.
    low = np.where(right & ~joined, low, symbols.low)
    high = np.where(right | joins, symbols.high, high)
    following = np.append(symbols.names[1:], symbols.names[:1])
    names = np.where(joins, mix(symbols.names * BASE + mix(following)), symbols.names)
    high = np.where(joins, np.append(symbols.high[1:], 0), high)
    kept = ~joined
    return Symbols(names[kept], low[kept], high[kept], symbols.texts[kept])


def parse(hashes: np.ndarray, bounds: np.ndarray, rounds: int) -> Symbols:
    """The symbols that `rounds` rounds leave of texts whose words have these hashes."""
    symbols = name_runs(word_symbols(hashes, bounds))
    for level in range(rounds):
        symbols = name_pairs(symbols, level)
    return symbols
